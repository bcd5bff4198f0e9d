"""Per-client features and the feature table on hand-computed cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.operators import assemble, features
from tests import cases
from tests.helpers import close, rows_match


def _blocks(spark):
    t = cases.warehouse(spark)
    return t, features.history_blocks(t)


def test_previous_block(spark):
    _, b = _blocks(spark)
    got = {r[0]: tuple(r[1:]) for r in b["agg_previous"].collect()}
    assert got[1] == (2, 1, 200.0, 300.0, 12.0, -5, None, 20.0)
    assert got[2] == (1, 0, None, None, None, -7, 5.0, None)
    assert got[99] == (1, 1, 50.0, 50.0, 6.0, -1, 0.0, 5.0)
    assert got[3][:2] == (2, 0)  # 'approved' and ' Approved' are not approvals


def test_bureau_block(spark):
    _, b = _blocks(spark)
    got = {r[0]: tuple(r[1:]) for r in b["agg_bureau"].collect()}
    assert got[1] == (2, 1, 2000.0, 20.0, -200.0, 400.0)
    assert got[4] == (1, 1, None, None, -50.0, None)


def test_bureau_balance_block_counts_pairs(spark):
    _, b = _blocks(spark)
    got = {r[0]: tuple(r[1:]) for r in b["agg_bureau_balance"].collect()}
    assert set(got) == {1}  # months of loan 77 have no bureau row
    months, closed, overdue, ratio = got[1]
    assert (months, closed, overdue) == (7, 1, 2)
    assert close(ratio, 2 / 7)


def test_pre_aggregated_bridge_equals_plain_join(spark):
    t = cases.warehouse(spark)
    # A repeated bureau row must multiply its months in both forms.
    bureau = t["bureau"].unionByName(t["bureau"].where(F.col("SK_ID_BUREAU") == 10))
    fast = features.agg_bureau_balance(bureau, t["bureau_balance"])
    status = F.col("STATUS")
    plain = (
        t["bureau_balance"].join(bureau, "SK_ID_BUREAU")
        .groupBy("SK_ID_CURR")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.count_if(status == "C").alias("c"),
            F.count_if(status.isin("1", "2", "3", "4", "5")).alias("o"),
        )
        .select("SK_ID_CURR", "m", "c", "o", (F.col("o") / F.col("m")).alias("r"))
    )
    assert rows_match(fast.collect(), plain.collect())


def test_card_installment_pos_blocks(spark):
    _, b = _blocks(spark)
    cc = {r[0]: tuple(r[1:]) for r in b["agg_credit_card"].collect()}
    assert cc[1] == (2, 200.0, 200, 0.25, 20.0)
    assert cc[2] == (1, -20.0, 0, None, 0.0)
    inst = {r[0]: tuple(r[1:]) for r in b["agg_installments"].collect()}
    assert inst[1] == (3, 100.0, 150.0, -3.0, 1)
    assert inst[2] == (1, 80.0, 80.0, 0.0, 0)
    pos = {r[0]: tuple(r[1:]) for r in b["agg_pos_cash"].collect()}
    assert pos[1] == (2, 1, -1.5)
    assert pos[4] == (1, 0, -6.0)


def test_master_features_zero_fill_and_row_count(spark):
    t, b = _blocks(spark)
    fact = assemble.fact_application(t["application_train"], t["application_test"])
    master = assemble.master_features(fact, b)
    assert master.columns[: len(fact.columns) - 1] == [c for c in fact.columns if c != "dataset"]
    rows = master.select("SK_ID_CURR", "TARGET", *P.MASTER_FEATURE_NAMES).collect()
    assert len(rows) == fact.count() == 4
    for r in rows:
        expected = cases.EXPECTED_MASTER[r[0]]
        assert all(close(a, e) for a, e in zip(r[2:], expected)), (r, expected)
        assert all(v is not None for v in r[2:])
    assert [r[1] for r in sorted(rows)] == [0, 1, 0, None]


def test_fact_keeps_repeats_and_tags(spark):
    t = cases.warehouse(spark)
    train = t["application_train"].unionByName(t["application_train"].where(F.col("SK_ID_CURR") == 1))
    fact = assemble.fact_application(train, t["application_test"])
    tags = {(r.SK_ID_CURR, r.dataset, r.TARGET) for r in fact.collect()}
    assert fact.count() == 5
    assert (4, "test", None) in tags and (1, "train", 0) in tags


def test_dim_client_distinct_tuples(spark):
    rows = [(1, "F", "N", "Y", 0, "W", "E", "S", "Driver", "G1")] * 2 + [
        (1, "F", "N", "Y", 0, "W", "E", "S", "driver", "G1"),
        (2, "M", "N", "Y", 0, "W", "E", "S", None, "G1"),
        (2, "M", "N", "Y", 0, "W", "E", "S", None, "G1"),
    ]
    schema = ", ".join(
        f"{c} {'long' if c in ('SK_ID_CURR', 'CNT_CHILDREN') else 'string'}" for c in P.DIM_CLIENT_COLUMNS
    )
    fact = spark.createDataFrame(rows, schema)
    dim = assemble.dim_client(fact)
    assert dim.count() == 3
    conflicts = assemble.dim_client_conflicts(dim).collect()
    assert [(r.SK_ID_CURR, r.versions) for r in conflicts] == [(1, 2)]


def test_roll_rates_by_hand(spark):
    months = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, None), (2, -5, "0"), (2, -3, "1"), (3, -2, "0"), (3, -1, "0"), (3, -1, "c")]
    rows = features.roll_rates(spark.createDataFrame(months, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")).collect()
    assert {tuple(r) for r in rows} == {("0", "1", 1, 1 / 3), ("0", "0", 1, 1 / 3), ("0", "c", 1, 1 / 3), ("1", None, 1, 1.0)}

"""Per-client history aggregates (one row per client id and history kind).

Every block is a single ``groupBy(client).agg(...)`` of built-in aggregates, so
Spark runs a partial aggregate before the shuffle: a client that owns a large
share of the rows costs one partial row per input partition, not a hot task.
Means skip nulls; sums and maxima are null when every value is null; statuses
are compared exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions import count_rows, count_true, safe_ratio


# A measure is (name, kind, input): kind is count, count_if, avg, sum or max. Every
# kind can be computed from partial results of disjoint row sets and merged later,
# which the incremental and streaming jobs use.
Measure = tuple[str, str, "Column | None"]


def measures_from_spec(spec: list[Measure]) -> dict[str, Column]:
    """Plain aggregate expressions of a measure list."""
    out = {}
    for name, kind, expr in spec:
        if kind == "count":
            out[name] = count_rows()
        elif kind == "count_if":
            out[name] = count_true(expr)
        elif kind == "avg":
            out[name] = F.avg(expr)
        elif kind == "sum":
            out[name] = F.sum(expr)
        elif kind == "max":
            out[name] = F.max(expr)
        else:
            raise ValueError(kind)
    return out


def partial_columns(spec: list[Measure]) -> list[Column]:
    """Aggregates of one row set that merge with those of other row sets."""
    cols = []
    for name, kind, expr in spec:
        if kind == "count":
            cols.append(count_rows().alias(f"{name}__n"))
        elif kind == "count_if":
            cols.append(count_true(expr).alias(f"{name}__n"))
        elif kind in ("avg", "sum"):
            cols += [F.sum(expr).alias(f"{name}__s"), F.count(expr).alias(f"{name}__c")]
        elif kind == "max":
            cols.append(F.max(expr).alias(f"{name}__m"))
    return cols


def merge_columns(spec: list[Measure]) -> list[Column]:
    """Re-aggregates partial rows of the same key."""
    cols = []
    for name, kind, _ in spec:
        if kind in ("count", "count_if"):
            cols.append(F.sum(f"{name}__n").alias(f"{name}__n"))
        elif kind in ("avg", "sum"):
            cols += [F.sum(f"{name}__s").alias(f"{name}__s"), F.sum(f"{name}__c").alias(f"{name}__c")]
        elif kind == "max":
            cols.append(F.max(f"{name}__m").alias(f"{name}__m"))
    return cols


def final_columns(spec: list[Measure]) -> list[Column]:
    """The measures from merged partials (null where no value contributed)."""
    cols = []
    for name, kind, _ in spec:
        if kind in ("count", "count_if"):
            cols.append(F.col(f"{name}__n").alias(name))
        elif kind == "avg":
            cols.append(F.when(F.col(f"{name}__c") > 0, F.col(f"{name}__s") / F.col(f"{name}__c")).alias(name))
        elif kind == "sum":
            cols.append(F.when(F.col(f"{name}__c") > 0, F.col(f"{name}__s")).alias(name))
        elif kind == "max":
            cols.append(F.col(f"{name}__m").alias(name))
    return cols


def entity_aggregate(df: DataFrame, key: str | list[str], measures: dict[str, Column]) -> DataFrame:
    """One row per key value (null keys form one group) with the named aggregates."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def previous_spec() -> list[Measure]:
    return [
        ("prev_count", "count", None),
        ("approved_count", "count_if", F.col("NAME_CONTRACT_STATUS") == F.lit(P.APPROVED)),
        ("avg_prev_credit", "avg", F.col("AMT_CREDIT")),
        ("max_prev_credit", "max", F.col("AMT_CREDIT")),
        ("avg_term", "avg", F.col("CNT_PAYMENT")),
        ("most_recent_prev_days", "max", F.col("DAYS_DECISION")),
        ("total_down_payment", "sum", F.col("AMT_DOWN_PAYMENT")),
        ("avg_annuity", "avg", F.col("AMT_ANNUITY")),
    ]


def previous_measures() -> dict[str, Column]:
    return measures_from_spec(previous_spec())


def agg_previous(previous_application: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Earlier applications per client: counts, approvals, credit, term, latest decision,
    down payment and annuity."""
    return entity_aggregate(previous_application, key, previous_measures())


def bureau_spec() -> list[Measure]:
    return [
        ("bureau_loans", "count", None),
        ("active_loans", "count_if", F.col("CREDIT_ACTIVE") == F.lit(P.ACTIVE)),
        ("avg_credit_amount", "avg", F.col("AMT_CREDIT_SUM")),
        ("max_overdue", "max", F.col("AMT_CREDIT_MAX_OVERDUE")),
        ("avg_days_since_credit", "avg", F.col("DAYS_CREDIT")),
        ("total_debt", "sum", F.col("AMT_CREDIT_SUM_DEBT")),
    ]


def bureau_measures() -> dict[str, Column]:
    return measures_from_spec(bureau_spec())


def agg_bureau(bureau: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Bureau loans per client: count, active count, mean size, worst overdue, mean age, debt."""
    return entity_aggregate(bureau, key, bureau_measures())


def bureau_balance_per_loan(bureau_balance: DataFrame, loan_key: str | list[str] = P.BUREAU_ID) -> DataFrame:
    """Month counts per bureau loan: the map-side summary used below the bridge join.

    Counts are additive, so per-loan partial counts (from any subset of the months)
    can be summed again later; the streaming and incremental jobs rely on that.
    """
    status = F.col("STATUS")
    return bureau_balance.groupBy(loan_key).agg(
        count_rows().alias("loan_months"),
        count_true(status == F.lit(P.CLOSED_STATUS)).alias("loan_closed"),
        count_true(status.isin(*P.OVERDUE_STATUSES)).alias("loan_overdue"),
    )


def bureau_balance_from_loan_counts(
    bureau: DataFrame, per_loan: DataFrame, key: str = P.CLIENT_ID, loan_key: str = P.BUREAU_ID, by: tuple[str, ...] = ()
) -> DataFrame:
    """Client totals from per-loan month counts, through the bureau's loan-to-client rows.

    Every bureau row of a loan counts that loan's months once (repeated parent rows
    multiply, as a plain join of months to loans would); months of unknown loans drop
    out in the inner join. ``by`` names further columns of ``per_loan`` to group by.
    """
    pairs = bureau.select(key, loan_key).join(per_loan, loan_key, "inner")
    months = F.sum("loan_months")
    overdue = F.sum("loan_overdue")
    return pairs.groupBy(key, *by).agg(
        months.alias("bureau_months"),
        F.sum("loan_closed").alias("closed_months"),
        overdue.alias("overdue_months"),
        (overdue / months).alias("overdue_ratio"),
    )


def agg_bureau_balance(bureau: DataFrame, bureau_balance: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Monthly bureau statuses per client, pooled over every (loan row, month row) pair.

    Aggregating the months per loan before joining keeps the join input at one row
    per loan instead of one per month; the result equals joining first.
    """
    return bureau_balance_from_loan_counts(bureau, bureau_balance_per_loan(bureau_balance), key)


def credit_card_spec() -> list[Measure]:
    return [
        ("cc_months", "count", None),
        ("avg_cc_balance", "avg", F.col("AMT_BALANCE")),
        ("max_limit", "max", F.col("AMT_CREDIT_LIMIT_ACTUAL")),
        ("avg_utilization", "avg", safe_ratio("AMT_DRAWINGS_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL")),
        ("avg_payment", "avg", F.col("AMT_PAYMENT_TOTAL_CURRENT")),
    ]


def credit_card_measures() -> dict[str, Column]:
    return measures_from_spec(credit_card_spec())


def agg_credit_card(credit_card_balance: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Card use per client: card-months, mean balance, top limit, mean drawings over limit
    (zero limits skipped, not clamped) and mean payment."""
    return entity_aggregate(credit_card_balance, key, credit_card_measures())


def payment_delay() -> Column:
    """Signed days between payment and due day; early payments are negative."""
    return F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")


def installments_spec() -> list[Measure]:
    return [
        ("installments_count", "count", None),
        ("avg_inst_amount", "avg", F.col("AMT_INSTALMENT")),
        ("total_paid", "sum", F.col("AMT_PAYMENT")),
        ("avg_days_late", "avg", payment_delay()),
        ("late_count", "count_if", payment_delay() > 0),
    ]


def installments_measures() -> dict[str, Column]:
    return measures_from_spec(installments_spec())


def agg_installments(installments_payments: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Repayment per client: payment rows, mean instalment, total paid, mean signed delay
    and late payments (a null payment day is not late)."""
    return entity_aggregate(installments_payments, key, installments_measures())


def pos_cash_spec() -> list[Measure]:
    return [
        ("pos_months", "count", None),
        ("pos_overdue_months", "count_if", F.col("SK_DPD") > 0),
        ("avg_pos_months", "avg", F.col("MONTHS_BALANCE")),
    ]


def pos_cash_measures() -> dict[str, Column]:
    return measures_from_spec(pos_cash_spec())


def agg_pos_cash(pos_cash_balance: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Point-of-sale and cash loan months per client: months, months past due and the
    mean month offset."""
    return entity_aggregate(pos_cash_balance, key, pos_cash_measures())


def history_blocks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six per-client blocks, keyed by block name, from the raw history tables."""
    return {
        "agg_previous": agg_previous(tables[P.PREVIOUS]),
        "agg_bureau": agg_bureau(tables[P.BUREAU]),
        "agg_bureau_balance": agg_bureau_balance(tables[P.BUREAU], tables[P.BUREAU_BALANCE]),
        "agg_credit_card": agg_credit_card(tables[P.CREDIT_CARD]),
        "agg_installments": agg_installments(tables[P.INSTALLMENTS]),
        "agg_pos_cash": agg_pos_cash(tables[P.POS_CASH]),
    }


# Client-keyed history tables and their measure lists (bureau_balance is keyed by loan).
CLIENT_BLOCK_SPECS = {
    P.PREVIOUS: ("agg_previous", previous_spec),
    P.BUREAU: ("agg_bureau", bureau_spec),
    P.CREDIT_CARD: ("agg_credit_card", credit_card_spec),
    P.INSTALLMENTS: ("agg_installments", installments_spec),
    P.POS_CASH: ("agg_pos_cash", pos_cash_spec),
}


def roll_rates(months: DataFrame) -> DataFrame:
    """How bureau loans move between monthly statuses: (from_status, to_status, transitions, share).

    A transition joins a loan's month with its next month, if both are known; repeated
    rows count once, a month with several statuses counts with each, and a missing status
    is one of its own. ``share`` is relative to all transitions that leave the status."""
    known = months.select(P.BUREAU_ID, "MONTHS_BALANCE", "STATUS").distinct()
    later = known.select(P.BUREAU_ID, (F.col("MONTHS_BALANCE") - 1).alias("MONTHS_BALANCE"), F.col("STATUS").alias("to_status"))
    moves = known.withColumnRenamed("STATUS", "from_status").join(later, [P.BUREAU_ID, "MONTHS_BALANCE"])
    counts = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("transitions") / leaving)

"""Profiling operators on small tables built in the tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators import profile
from tests.helpers import close


def test_missing_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None), (float("nan"), "b"), (4.0, "c")], "x double, s string")
    got = {r["column"]: r["missing_pct"] for r in profile.missing_profile(df).collect()}
    assert got == {"x": 50.0, "s": 25.0}


def test_describe_documented_case(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v long").withColumn("c", F.lit(None).cast("double"))
    got = {r["column"]: r for r in profile.numeric_describe(df).collect()}
    v = got["v"]
    assert (v["count"], v["mean"], v["min"], v["p25"], v["p50"], v["p75"], v["max"]) == (4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert close(v["std"], 4.08248290463863)
    assert got["c"]["count"] == 0 and got["c"]["mean"] is None and got["c"]["p50"] is None


def test_label_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 0, 3.0), (2.0, 1, 3.0), (5.0, 1, 3.0), (None, 0, 3.0), (9.0, None, 3.0)], "x double, y int, k double"
    )
    got = {r["column"]: r["corr"] for r in profile.label_correlation(df, "y").collect()}
    assert close(got["x"], 0.6933752452815364)
    assert got["k"] is None


def test_correlation_matrix_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 4)), columns=list("abcd"))
    pdf.loc[rng.random(300) < 0.2, "b"] = np.nan
    pdf["d"] = pdf["a"] * 2 + 1
    pdf["e"] = 1.0
    df = spark.createDataFrame(pdf).repartition(5)
    got = {(r["a"], r["b"]): r["corr"] for r in profile.correlation_matrix(df).collect()}
    want = pdf.corr()
    for (a, b), v in got.items():
        w = want.loc[a, b]
        assert (v is None and (math.isnan(w) or a == "e" or b == "e")) or close(v, w, rel=1e-7, abs_tol=1e-9), (a, b)
    assert len(got) == 15


def test_histogram_bins_like_numpy(spark):
    rows = [(float(v), v % 2) for v in range(5)] + [(0.3, 0), (1.0, 1)]
    df = spark.createDataFrame(rows, "x double, y int")
    got = profile.histogram_by_label(df, ["x"], "y", bins=2).collect()
    counts = {(r["y"], r["bin"]): r["n"] for r in got}
    xs = np.array([r[0] for r in rows])
    for cls in (0, 1):
        want, _ = np.histogram(xs[[r[1] == cls for r in rows]], bins=2, range=(xs.min(), xs.max()))
        assert [counts[(cls, 0)], counts[(cls, 1)]] == list(want)


def test_histogram_constant_column_and_empty_bins(spark):
    df = spark.createDataFrame([(7.0, 0), (7.0, 1), (None, 1)], "x double, y int")
    got = profile.histogram_by_label(df, ["x"], "y", bins=4).collect()
    assert len(got) == 8
    lo = min(r["lo"] for r in got)
    hi = max(r["hi"] for r in got)
    assert (lo, hi) == (6.5, 7.5) and sum(r["n"] for r in got) == 2


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(5)
    xs = rng.normal(size=60)
    ys = (rng.random(60) < 0.5).astype(int)
    df = spark.createDataFrame([(float(x), int(y)) for x, y in zip(xs, ys)], "x double, y int")
    got = profile.density_by_label(df, ["x"], "y", grid_points=20, bins=50).collect()
    grid = np.linspace(xs.min(), xs.max(), 20)
    for r in got:
        v = xs[ys == r["y"]]
        h = v.std(ddof=1) * len(v) ** (-0.2)
        want = np.exp(-(((grid[r["point"]] - v) / h) ** 2) / 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert close(r["density"], want, rel=1e-9)
        assert close(r["scaled"], want * len(v) * (xs.max() - xs.min()) / 50, rel=1e-9)
    assert len(got) == 40


def test_top_k_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 3.0), ("d", None)], "column string, corr double")
    got = [(r["rank"], r["column"]) for r in profile.top_k(df, "corr", "column", 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    ext = {r["kind"]: r["column"] for r in profile.correlation_extremes(df).collect()}
    assert ext == {"positive": "c", "negative": "a"}


def test_correlation_null_when_a_side_is_constant_on_the_shared_rows(spark):
    # b is present only on rows where a is constant, so the pair (a, b) has no variation in a.
    rows = [(1.0, 5.0), (1.0, 6.0), (1.0, 9.0), (2.0, None), (3.0, None), (0.1, None)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    got = {(r["a"], r["b"]): r["corr"] for r in profile.correlation_matrix(df).collect()}
    assert got[("a", "b")] is None
    assert close(got[("a", "a")], 1.0) and close(got[("b", "b")], 1.0)

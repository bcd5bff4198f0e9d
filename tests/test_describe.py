"""Exact column statistics against pandas on awkward values."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskloom.operators import describe
from riskloom.operators.describe import describe_tables
from tests.helpers import close


def test_statistics_equal_pandas(spark, monkeypatch):
    monkeypatch.setattr(describe, "GRID", 4)  # rough first cuts, so that intervals are cut again
    monkeypatch.setattr(describe, "CUTS", 3)
    rng = np.random.default_rng(8)
    n = 3_000
    pdf = pd.DataFrame({
        "normal": rng.normal(size=n),
        "spread": np.exp(rng.normal(scale=40, size=n)) * rng.choice([-1, 1], n),
        "ties": rng.choice([-1.0, 0.0, -0.0, 7.0], n),
        "sorted": np.arange(n) // 7 * 1e-300,
        "gaps": np.where(rng.random(n) < 0.9, np.nan, rng.normal(size=n)),
        "one": np.where(np.arange(n) == 5, 3.0, np.nan),
        "none": np.full(n, np.nan),
        "a.b": rng.integers(0, 1 << 40, n),
    })
    df = spark.createDataFrame(pdf).repartition(3)
    other = spark.createDataFrame([(1,), (2,), (None,)], "normal int")
    rows = describe_tables({"t": df, "u": other}, {"t": list(pdf.columns), "u": ["normal"]})
    assert [(r["table"], r["column"]) for r in rows] == [*(("t", c) for c in pdf.columns), ("u", "normal")]
    for r in rows:
        x = pdf[r["column"]] if r["table"] == "t" else pd.Series([1.0, 2.0])
        want = {"count": x.count(), "mean": x.mean(), "std": x.std(), "min": x.min(), "max": x.max(), "p25": x.quantile(0.25), "p50": x.quantile(0.5), "p75": x.quantile(0.75)}
        for name, value in want.items():
            assert (r[name] is None and np.isnan(value)) or close(float(r[name]), float(value), rel=1e-9, abs_tol=1e-305), (r, name, value)


def test_a_table_without_rows_counts_nothing(spark):
    rows = describe_tables({"t": spark.createDataFrame([], "x double")}, {"t": ["x"]})
    assert rows[0]["count"] == 0 and rows[0]["p50"] is None

"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import profile
from riskloom.plans import profile as profile_jobs
from riskloom.sources.tables import read_table


def test_approx_distinct_clients_within_five_percent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {r["table"]: r["clients"] for r in profile_jobs.approx_distinct_clients(spark, src).collect()}
    for table, estimate in got.items():
        exact = read_table(spark, src, table).select("SK_ID_CURR").distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact, table


def test_approx_quartiles_rank_error(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    t = read_table(spark, src, "installments_payments")
    cols = ["AMT_INSTALMENT", "DAYS_ENTRY_PAYMENT", "NUM_INSTALMENT_NUMBER"]
    got = {r["column"]: r for r in profile.approx_quantiles(t, cols).collect()}
    for c in cols:
        vals = np.sort(np.array([r[0] for r in t.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]))
        n = len(vals)
        assert got[c]["count"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            lo = np.searchsorted(vals, got[c][name], side="left")
            hi = np.searchsorted(vals, got[c][name], side="right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, name)

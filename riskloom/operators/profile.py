"""Profiling of a wide table: shape, classes, missing values, statistics,
correlations with the label, and per-class histograms and densities.

Statistics are computed in long form (``column, x``) so that one aggregation
handles any number of columns and every group spreads over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskloom.functions import is_missing, missing_to_null
from riskloom.operators.describe import describe_tables


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def present_columns(df: DataFrame, wanted: list[str]) -> list[str]:
    """The requested columns that exist, in request order."""
    have = set(df.columns)
    return [c for c in wanted if c in have]


def to_long(df: DataFrame, columns: list[str], ids: list[str] = (), value: str = "x") -> DataFrame:
    """Unpivots ``columns`` into (ids..., column, x) with x a double and NaN turned into null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    casted = df.select(
        *ids, *[missing_to_null(F.col(c), types[c]).cast("double").alias(c) for c in columns]
    )
    return casted.unpivot(list(ids), list(columns), "column", value)


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("long").alias("columns"))


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """100 x positive rows / labelled rows."""
    return df.agg((F.avg(F.col(label).cast("double")) * 100).alias("rate_pct"))


def missing_counts(df: DataFrame) -> DataFrame:
    """(column, missing, rows) for every column: one pass with one counter per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in df.columns],
    )
    return wide.unpivot(["__rows"], df.columns, "column", "missing").withColumnRenamed("__rows", "rows")


def missing_profile(df: DataFrame) -> DataFrame:
    """Percentage of missing values (null, or NaN in floating columns) per column, for
    the columns that have any."""
    counts = missing_counts(df)
    return counts.where(F.col("missing") > 0).select(
        "column", (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct")
    )


STATISTICS = "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"


def numeric_describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of every numeric
    column; a table without rows gives counts of 0."""
    rows = describe_tables({"": df}, {"": columns or numeric_columns(df)})
    return df.sparkSession.createDataFrame(rows, f"column string, {STATISTICS}")


def describe_all(tables: dict[str, DataFrame]) -> DataFrame:
    """``numeric_describe`` of several tables in shared passes, with the table's name."""
    rows = describe_tables(tables, {name: numeric_columns(df) for name, df in tables.items()})
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, f"table string, column string, {STATISTICS}")


def approx_quantiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact non-missing count and approximate quartiles (rank error about 1/accuracy)."""
    columns = columns or numeric_columns(df)
    long = to_long(df, columns)
    q = long.groupBy("column").agg(
        F.count("x").alias("count"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("column", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def label_correlation(df: DataFrame, label: str, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of each numeric column with the label over rows where both are present;
    null when either side has no variation or fewer than two rows remain."""
    columns = [c for c in (columns or numeric_columns(df)) if c != label]
    types = {f.name: f.dataType for f in df.schema.fields}
    base = df.select(missing_to_null(F.col(label), types[label]).cast("double").alias("__y"), *columns)
    long = to_long(base, columns, ids=["__y"])
    stats = long.groupBy("column").agg(
        F.regr_count("__y", "x").alias("n"),
        F.regr_sxx("__y", "x").alias("sxx"),
        F.regr_syy("__y", "x").alias("syy"),
        F.regr_sxy("__y", "x").alias("sxy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    found = stats.select("column", corr.alias("corr"))
    # Columns without any complete pair still get a row (with a null correlation).
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(found, "column", "left")


def top_k(df: DataFrame, order_col: str, tie_col: str, k: int, descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) value, ties by ``tie_col`` ascending, with a rank."""
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    top = df.where(F.col(order_col).isNotNull()).orderBy(order, F.col(tie_col).asc()).limit(k)
    # At most k rows remain, so a window without partitioning is cheap here.
    rank = F.row_number().over(Window.orderBy(order, F.col(tie_col).asc()))
    return top.select(rank.alias("rank"), *df.columns)


def correlation_extremes(corr: DataFrame) -> DataFrame:
    """The most positive and the most negative non-null correlation, ties by column name."""
    valid = corr.where(F.col("corr").isNotNull())
    pos = valid.orderBy(F.col("corr").desc(), F.col("column").asc()).limit(1).select(
        F.lit("positive").alias("kind"), "column", "corr"
    )
    neg = valid.orderBy(F.col("corr").asc(), F.col("column").asc()).limit(1).select(
        F.lit("negative").alias("kind"), "column", "corr"
    )
    return pos.unionByName(neg)


def _gram_schema() -> StructType:
    return StructType(
        [
            StructField("i", LongType(), False),
            StructField("j", LongType(), False),
            StructField("n", DoubleType(), False),
            StructField("sx", DoubleType(), False),
            StructField("sy", DoubleType(), False),
            StructField("sxx", DoubleType(), False),
            StructField("syy", DoubleType(), False),
            StructField("sxy", DoubleType(), False),
            StructField("minx", DoubleType(), True),
            StructField("maxx", DoubleType(), True),
            StructField("miny", DoubleType(), True),
            StructField("maxy", DoubleType(), True),
        ]
    )


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every pair (a, b) of numeric columns with a at or before b, each
    over the rows where both are present.

    Each partition computes its pairwise sums as masked matrix products in NumPy
    (one k x k block per partition, the map-side combine), and Spark adds up the
    blocks; no per-row pair records are ever produced.
    """
    columns = columns or numeric_columns(df)
    k = len(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    shift = df.agg(*[F.avg(missing_to_null(F.col(c), types[c])).alias(c) for c in columns]).first()
    centre = np.array([0.0 if shift[c] is None or math.isnan(shift[c]) else float(shift[c]) for c in columns])
    data = df.select(*[missing_to_null(F.col(c), types[c]).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])

    def gram(batches):
        acc = None
        for pdf in batches:
            raw = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(raw)
            m = present.astype(float)
            x = np.nan_to_num(raw - centre)
            # lo[i, j] / hi[i, j]: extremes of column i over rows where i and j are present,
            # so that a side without variation on a pair's rows is detected exactly.
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                both = present & present[:, [j]]
                if both.any():
                    lo[:, j] = np.where(both, raw, np.inf).min(axis=0)
                    hi[:, j] = np.where(both, raw, -np.inf).max(axis=0)
            block = (m.T @ m, x.T @ m, m.T @ x, (x * x).T @ m, m.T @ (x * x), x.T @ x, lo, hi)
            if acc is None:
                acc = block
            else:
                acc = tuple(a + b for a, b in zip(acc[:6], block[:6])) + (
                    np.minimum(acc[6], lo),
                    np.maximum(acc[7], hi),
                )
        if acc is None:
            return
        n, sx, sy, sxx, syy, sxy, lo, hi = acc
        ii, jj = np.triu_indices(k)

        def finite(v):
            return np.where(np.isfinite(v), v, np.nan)

        yield pd.DataFrame(
            {
                "i": ii.astype("int64"),
                "j": jj.astype("int64"),
                "n": n[ii, jj],
                "sx": sx[ii, jj],
                "sy": sy[ii, jj],
                "sxx": sxx[ii, jj],
                "syy": syy[ii, jj],
                "sxy": sxy[ii, jj],
                "minx": finite(lo[ii, jj]),
                "maxx": finite(hi[ii, jj]),
                "miny": finite(lo[jj, ii]),
                "maxy": finite(hi[jj, ii]),
            }
        )

    sums = data.mapInPandas(gram, _gram_schema()).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
        F.min("minx").alias("minx"),
        F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"),
        F.max("maxy").alias("maxy"),
    )
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    vxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    varies = (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy"))
    corr = F.when((F.col("n") >= 2) & varies & (vxx > 0) & (vyy > 0), vxy / F.sqrt(vxx * vyy))
    names = df.sparkSession.createDataFrame(
        [(a, b, columns[a], columns[b]) for a in range(k) for b in range(a, k)], "i long, j long, a string, b string"
    )
    out = names.join(sums, ["i", "j"], "left").select("a", "b", corr.alias("corr"))
    return out


def _kept_rows(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    return (
        to_long(df.where(F.col(label).isNotNull()), columns, ids=[label])
        .where(F.col("x").isNotNull())
    )


def histogram_by_label(df: DataFrame, columns: list[str], label: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms per column and class over the shared [min, max] range.

    Bins are left-closed and the last one also holds the maximum; a constant column
    spans value +/- 0.5. Bin assignment follows NumPy's rule for uniform bins,
    including its correction against rounding at the edges.
    """
    kept = _kept_rows(df, columns, label)
    span = kept.groupBy("column").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    span = span.select(
        "column",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per column: a small, bounded table.
    t = kept.join(F.broadcast(span), "column")

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(i * F.col("_step") + F.col("_lo"))

    raw = F.floor((F.col("x") - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("long")
    raw = F.when(raw == bins, F.lit(bins - 1)).otherwise(raw)
    t = t.withColumn("_b0", raw)
    t = t.withColumn("_b1", F.when(F.col("x") < edge(F.col("_b0")), F.col("_b0") - 1).otherwise(F.col("_b0")))
    t = t.withColumn(
        "bin",
        F.when(
            (F.col("x") >= edge(F.col("_b1") + 1)) & (F.col("_b1") != bins - 1), F.col("_b1") + 1
        ).otherwise(F.col("_b1")).cast("int"),
    )
    counts = t.groupBy("column", label, "bin").agg(F.count(F.lit(1)).alias("n"))
    classes = kept.select("column", label).distinct()
    grid = classes.join(F.broadcast(span), "column").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    grid = grid.select(
        "column",
        label,
        "bin",
        (F.col("bin") * F.col("_step") + F.col("_lo")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
    )
    return grid.join(counts, ["column", label, "bin"], "left").select(
        "column", label, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def density_by_label(
    df: DataFrame, columns: list[str], label: str, grid_points: int = 200, bins: int = 50
) -> DataFrame:
    """Gaussian kernel density per column and class on an even grid over the shared
    [min, max], with Scott's bandwidth h = s * n^(-1/5); classes without variance
    get no curve. ``scaled`` is the density times n times the width of one of
    ``bins`` histogram bins.

    Equal values are collapsed to (value, count) first; the grid (a small table of
    columns x points) is joined in, so each value meets the grid inside one
    pipelined stage that is aggregated before the shuffle.
    """
    kept = _kept_rows(df, columns, label)
    span = kept.groupBy("column").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    per_class = kept.groupBy("column", label).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_s")
    ).where(F.col("_s") > 0)
    per_class = per_class.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    step = (F.col("_max") - F.col("_min")) / (grid_points - 1)
    grid = span.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))).select(
        "column",
        F.col("point").cast("int").alias("point"),
        F.when(F.col("point") == grid_points - 1, F.col("_max")).otherwise(F.col("_min") + F.col("point") * step).alias("g"),
        "_min",
        "_max",
    )
    curves = per_class.join(grid, "column")  # columns x classes x points: bounded and small
    values = kept.groupBy("column", label, "x").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("g") - F.col("x")) / F.col("_h")
    sums = values.join(F.broadcast(curves), ["column", label]).groupBy("column", label, "point").agg(
        F.sum(F.col("_c") * F.exp(-z * z / 2)).alias("_k")
    )
    out = curves.join(sums, ["column", label, "point"]).select(
        "column",
        label,
        "point",
        F.col("g").alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
        "_n",
        "_min",
        "_max",
    )
    return out.select(
        "column",
        label,
        "point",
        "x",
        "density",
        (F.col("density") * F.col("_n") * (F.col("_max") - F.col("_min")) / bins).alias("scaled"),
    )

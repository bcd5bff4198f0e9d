"""Population stability: how far columns of one table have moved from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import values_at_ranks
from riskloom.operators.profile import numeric_columns, string_columns, to_long

SMALLEST_SHARE = 0.0001  # stands for the share of a bin that one side leaves empty
BINS = 10


def stability_index(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """(column, psi) for numeric and string ``columns`` of two tables of the same layout.

    A numeric column is cut at the exact deciles of ``before``, a string column has a bin per
    value, and missing values (NaN too) are a bin of their own. psi sums (b - a) * ln(b / a)
    over the bins' shares a before and b after; it is null if either table is empty."""
    sides = {"old": before.select(*columns), "new": after.select(*columns)}
    numeric = [c for c in numeric_columns(before) if c in columns]
    strings = [c for c in string_columns(before) if c in columns]

    # The smallest value that at least k tenths of the others do not exceed, for k = 1 to 9.
    steps = range(1, BINS)
    ranks = F.array(*[F.ceil(F.col("count") * k / F.lit(BINS)) - 1 for k in steps])
    found = values_at_ranks(to_long(sides["old"], numeric), ["column"], "x", [k / BINS for k in steps], ranks)
    cuts = found.select("column", F.transform(ranks, lambda r: F.col("at")[r]).alias("cuts"))

    def stacked(unpivoted) -> DataFrame:
        old, new = (unpivoted(side).withColumn("new", F.lit(int(name == "new"))) for name, side in sides.items())
        return old.union(new)

    counts = []
    if numeric:
        above = sum((F.coalesce((F.col("x") > F.col("cuts")[i]).cast("int"), F.lit(0)) for i in range(BINS - 1)), F.lit(0))
        values = stacked(lambda side: to_long(side, numeric)).join(cuts, "column", "left")
        counts.append(values.select("column", "new", F.when(F.col("x").isNotNull(), above).cast("string").alias("bin")))
    if strings:
        counts.append(stacked(lambda side: side.select(*strings).unpivot([], strings, "column", "bin")).select("column", "new", "bin"))
    bins = [c.groupBy("column", "bin").agg(F.count_if(F.col("new") == 0).alias("old"), F.count_if(F.col("new") == 1).alias("new")) for c in counts]
    sizes = [side.count() for side in sides.values()]
    a, b = (F.greatest(F.try_divide(F.col(c), F.lit(n)), F.lit(SMALLEST_SHARE)) for c, n in zip(("old", "new"), sizes))
    psi = F.sum((b - a) * F.log(b / a)) if all(sizes) else F.lit(None).cast("double")
    moved = bins[0] if len(bins) == 1 else bins[0].union(bins[1])
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(moved.groupBy("column").agg(psi.alias("psi")), "column", "left")

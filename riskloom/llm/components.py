"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Points the neighbours of every node at its smallest neighbour (or at itself).

    With ``larger_only``, only neighbours above the node move; otherwise only those below
    it, and the node itself. Alternating both keeps components as they are while they
    shrink to stars around their smallest node."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    around = both if larger_only else both.where("b < a")
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.where("b > a") if larger_only else around
    hooked = moved.join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger_only:
        hooked = hooked.union(smallest.select("a", F.col("root").alias("b")))
    return hooked.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``a`` and ``b``, the smallest node it can reach, for every linked node but the roots.

    ``links`` has two long columns a and b. Every pass is written to the shared folder, and
    passes go on until one changes nothing; their number grows with the logarithm of the
    longest chain."""
    links = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return links
        seen = mark
        links = stored(_hook(_hook(links, larger_only=True), larger_only=False), "links")

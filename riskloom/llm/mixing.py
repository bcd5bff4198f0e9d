"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import fresh_name, stored, without

SLICE_ROWS = 5_000
MAX_PASSES = 3


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets of every source: ``sizes`` (source, source_size, n) plus target and tilt.

    Sources in code point order, null last, take the (weight, tilt) pairs in turn. The
    targets share the total of all sizes by weight. None exceeds ``max_passes`` times its
    source's size: with sources ordered by limit / weight, those before some place are at
    their limits and the rest share what is left, which fixes one common level."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedule)))
    pairs = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(float(t)).alias("tilt")) for w, t in schedule])
    table = sizes.withColumn("pair", F.get(pairs, turn)).select("source", "source_size", "n", "pair.weight", "pair.tilt")
    limit = F.col("source_size") * F.lit(float(max_passes))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    reachable = F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))
    target = F.least(limit, F.col("weight") * F.coalesce(F.max(reachable).over(everything), F.lit(float("inf"))))
    return table.select("source", "source_size", "n", "tilt", target.alias("target"))


def plan_mix(docs: DataFrame, schedule: Sequence[tuple[float, float]], size: str, source: str, tie: str, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds to every document how often the mix takes it and where in training.

    ``schedule`` holds a (weight, tilt) pair per source. A source's share of the stream at
    time t (0 to 1) is proportional to weight * (1 + tilt * (2t - 1)) with tilt between
    -0.9 and 0.9: below 0 it comes early, above 0 late, and its integral is the weight.
    Inverting that integral at a document's place in its source's demand gives its time.

    New columns: source_size, target, passes (whole takes), taken (size * passes) and
    positions (a time for each take). A source is taken whole as often as its target
    allows; the rest of the target goes to documents in hash order of ``tie`` while they fit.
    What is then left goes to a few smaller ones, at most one more take each. Null or negative sizes count as 0, a null source is a
    source of its own. Rows that repeat are separate documents. Existing columns with the
    new names are replaced; an empty table stays empty. Reruns agree."""
    docs = without(docs, "source_size", "target", "passes", "taken", "positions")
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(weight).alias("source_size"), F.count(F.lit(1)).alias("n"))
    goal, part, at, offset = (fresh_name(docs, x) for x in ("goal", "part", "at", "offset"))
    # Both lookup tables are stored first, so that Spark knows their size when it picks the join.
    targets = stored(source_targets(sizes, schedule, max_passes).select(F.struct("*").alias(goal)), "mix-targets")
    known = docs.join(targets, docs[source].eqNullSafe(F.col(goal)["source"]))

    # Running sums in hash order: inside slices of bounded size, plus the slices before.
    place = F.pmod(F.xxhash64(F.lit("mix"), F.col(tie)), F.lit(1 << 40))
    slices = F.floor(F.col(goal)["n"] / SLICE_ROWS) + 1
    known = known.withColumns({at: place, part: F.floor(place * slices / F.lit(float(1 << 40)))})
    key = fresh_name(docs, "key")
    sums = known.groupBy(F.col(goal)["source"].alias(key), F.col(part)).agg(F.sum(weight).alias(offset))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(offset).over(earlier), F.lit(0)).alias(offset)
    offsets = stored(sums.select(F.struct(F.col(key), F.col(part), before).alias(offset)), "mix-offsets")
    inside = Window.partitionBy(F.col(goal)["source"], part).orderBy(at, tie, weight).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = known.withColumn(at, F.sum(weight).over(inside) - weight / 2)
    known = known.join(offsets, F.col(goal)["source"].eqNullSafe(F.col(offset)[key]) & (known[part] == F.col(offset)[part]))

    total, target, tilt = F.col(goal)["source_size"], F.col(goal)["target"], F.col(goal)["tilt"]
    middle = F.col(at) + F.col(offset)[offset]
    whole = F.when(total > 0, F.floor(target / total)).otherwise(0)
    rest = target - whole * total
    fits = (total > 0) & (middle + weight / 2 <= rest)

    # The next document is too large for what is left, which goes to others instead, or to a
    # further take: the smallest and the largest of each size class are offered, and the largest
    # that fits is taken first.
    of_source = F.struct(F.col(goal)["source"].alias("source")).alias(key)
    end = F.coalesce(F.max(F.when(fits, middle + weight / 2)), F.lit(0.0))
    ends = known.groupBy(of_source).agg(F.max(rest).alias("rest"), end.alias("end"))
    document = F.struct(weight.alias("size"), middle.alias("middle"))
    classes = known.where((weight > 0) & (whole + fits.cast("int") < max_passes)).groupBy(of_source, F.floor(F.log2(weight))).agg(F.array(F.min(document), F.max(document)).alias("found"))
    offers = classes.groupBy(key).agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found"))), False).alias("offers"))
    nothing = F.struct((F.col("rest") - F.col("end")).alias("gap"), F.array().cast("array<double>").alias("chosen"))
    taken = F.aggregate("offers", nothing, lambda so, d: F.when(d["size"] <= so["gap"], F.struct(
        (so["gap"] - d["size"]).alias("gap"), F.array_append(so["chosen"], d["middle"]).alias("chosen"))).otherwise(so))
    extra = fresh_name(docs, "extra")
    extras = stored(ends.join(offers, key).select(F.struct(F.col(key)["source"].alias("source"), taken["chosen"].alias("chosen")).alias(extra)), "mix-extras")
    known = known.join(extras, F.col(goal)["source"].eqNullSafe(F.col(extra)["source"]), "left")
    also = F.coalesce(F.array_contains(F.col(extra)["chosen"], middle), F.lit(False)) & (weight > 0)
    passes = (whole + fits.cast("int") + also.cast("int")).cast("int")

    def time_of(take):
        demand = F.least((take * total + middle) / target, F.lit(1.0))
        return 2 * demand / (1 - tilt + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * demand))

    times = F.when((passes > 0) & (target > 0), F.transform(F.sequence(F.lit(0), F.greatest(passes - 1, F.lit(0))), time_of)).otherwise(F.array().cast("array<double>"))
    return known.select(*docs.columns, total.alias("source_size"), target.alias("target"), passes.alias("passes"), (weight * passes).alias("taken"), times.alias("positions"))


def training_stream(planned: DataFrame, tie: str) -> DataFrame:
    """A row for every take of the documents of ``plan_mix``, range-sorted by ``position``, which
    replaces ``positions``."""
    columns = without(planned, "position", "positions").columns
    return planned.select(*columns, F.explode("positions").alias("position")).orderBy("position", tie)


def mix(docs: DataFrame, schedule: Sequence[tuple[float, float]], size: str, source: str, tie: str, max_passes: int = MAX_PASSES) -> DataFrame:
    """The training stream of ``docs``: its columns and ``position``. See ``plan_mix`` for the rules."""
    columns = without(docs, "position", "positions").columns
    return training_stream(plan_mix(docs, schedule, size, source, tie, max_passes).select(*columns, "positions"), tie)

"""Exact statistics of many numeric columns at once, without unpivoting or sorting a table.

Every pass reads the columns side by side. The first gives counts, means, extremes and rough
cuts; each further one counts the values between cuts, keeps the interval that holds a wanted
rank, and cuts that one again, until a single value is left in it. What comes back from a pass
depends on the number of columns only."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 1_024  # intervals of a column in the first count
CUTS = 256  # intervals in which a later pass cuts one
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

Place = tuple[str, str]  # table, column


def _keys(x: np.ndarray) -> np.ndarray:
    """Doubles as whole numbers of the same order; neighbouring doubles are one apart."""
    bits = (x + 0.0).view(np.int64)
    return np.where(bits < 0, np.iinfo(np.int64).min - bits, bits)


def _split(low: float, high: float) -> np.ndarray:
    """Upper ends of intervals that part the doubles from ``low`` to ``high`` evenly."""
    first, last = (int(k) for k in _keys(np.array([low, high])))
    keys = np.unique(np.array([first + (last - first) * i // CUTS for i in range(CUTS)], np.int64))
    ends = np.where(keys < 0, np.iinfo(np.int64).min - keys, keys).view(np.float64)
    return np.append(ends, high)


def _columns(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Each column's values in rising order, without nulls and NaN."""
    for name, column in zip(batch.schema.names, batch.columns):
        values = column.to_numpy(zero_copy_only=False).astype(np.float64)
        yield name, np.sort(values[~np.isnan(values)])


def _scan(tables: dict[str, DataFrame], columns: dict[str, list[str]], make: Callable, fields: str) -> DataFrame:
    """One job over all tables: ``make`` turns the batches of a task into rows of ``fields``."""
    parts = []
    for table, df in tables.items():
        if columns.get(table):
            names = {f"c{i}": c for i, c in enumerate(df.columns) if c in columns[table]}
            wide = df.toDF(*[f"c{i}" for i in range(len(df.columns))]).select(*[F.col(c).cast("double").alias(c) for c in names])
            parts.append(wide.mapInArrow(make(table, names), fields))
    return reduce(DataFrame.union, parts)


def _summaries(table: str, names: dict[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, x in _columns(batch):
                if len(x):
                    grid = np.unique(x[np.linspace(0, len(x) - 1, GRID).astype(int)])
                    rows.append({"table": table, "column": names[name], "n": len(x), "total": float(x.sum()), "low": x[0], "high": x[-1], "grid": grid})
            yield pa.RecordBatch.from_pylist(rows, SUMMARY)

    return run


SUMMARY = pa.schema([("table", pa.string()), ("column", pa.string()), ("n", pa.int64()), ("total", pa.float64()), ("low", pa.float64()), ("high", pa.float64()), ("grid", pa.list_(pa.float64()))])
COUNTS = "place long, upto double, n long, low double, high double, squares double"


def _counts(order: list[Place], cuts: dict[Place, list[np.ndarray]], means: dict[Place, float]) -> Callable:
    """Counts the values in (cuts[i - 1], cuts[i]] of every list of cuts; the first cut of a
    list only bounds it. Also adds up squared distances from ``means``, in rows whose ``upto``
    is NaN. ``place`` is the column's number in ``order``."""

    def make(table: str, names: dict[str, str]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = {table_column: i for i, table_column in enumerate(order)}
            for batch in batches:
                found = []
                for name, x in _columns(batch):
                    place = (table, names[name])
                    for ends in cuts.get(place, []):
                        edges = np.searchsorted(x, ends, side="right")
                        held = np.flatnonzero(np.diff(edges))
                        first, last = edges[held], edges[held + 1]
                        found.append((np.full(len(held), numbers[place]), ends[held + 1], last - first, x[first], x[last - 1], np.zeros(len(held))))
                    if place in means and len(x):
                        squares = ((x - means[place]) ** 2).sum()
                        found.append(tuple(np.array([v]) for v in (numbers[place], np.nan, 0, np.nan, np.nan, squares)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=[f.split()[0] for f in COUNTS.split(", ")])

        return run

    return make


def describe_tables(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> list[dict]:
    """count, mean, sample deviation, min, quartiles (interpolated at zero-based rank
    (count - 1) x p) and max of the given columns of each table, as one dict per column.

    NaN counts as missing. Without values all but the count are None; below two the deviation is."""
    summary = _scan(tables, columns, _summaries, "table string, column string, n long, total double, low double, high double, grid array<double>")
    summary = summary.groupBy("table", "column").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"), F.max_by("grid", "n").alias("grid"))
    known = {(r["table"], r["column"]): r for r in summary.collect()}
    means = {place: r["total"] / r["n"] for place, r in known.items()}

    # Wanted ranks with the interval (after, upto] that holds each, and the values before it.
    places = {(p, q): (known[p]["n"] - 1) * q for p in known for q in QUARTILES.values()}
    open_ = {(p, rank): (-math.inf, known[p]["high"], 0) for (p, _), at in places.items() for rank in {math.floor(at), math.ceil(at)}}
    grids = {p: np.unique([-math.inf, *r["grid"], r["high"]]) for p, r in known.items()}
    cuts = {p: [grid] for p, grid in grids.items()}
    order = list(known)
    values: dict[tuple[Place, int], float] = {}
    squares: dict[Place, float] = {}
    while open_:
        wanted = {t: [c for c in names if (t, c) in cuts] for t, names in columns.items()}
        counted = _scan(tables, wanted, _counts(order, cuts, {} if squares else means), COUNTS)
        counted = counted.groupBy("place", "upto").agg(*[f(c).alias(c) for f, c in ((F.sum, "n"), (F.min, "low"), (F.max, "high"), (F.sum, "squares"))])
        rows: dict[Place, list] = {}
        for number, upto, n, low, high, square in counted.toArrow().to_pandas().itertuples(index=False):
            if math.isnan(upto):
                squares[order[number]] = square
            else:
                rows.setdefault(order[number], []).append((upto, n, low, high))
        still = {}
        for (place, rank), (after, upto, before) in open_.items():
            for end, n, low, high in sorted(r for r in rows[place] if after < r[0] <= upto):
                if rank < before + n:
                    break
                before += n
            # Both ends of an interval are known, and so is all of it if they are equal.
            if low == high or rank in (before, before + n - 1):
                values[place, rank] = low if rank == before else high
            else:
                still[place, rank] = (np.nextafter(low, -math.inf), high, before)
        open_, cuts = still, {}
        for (place, _), (after, upto, _) in still.items():
            ends = np.append(after, _split(np.nextafter(after, math.inf), upto))
            if not any(np.array_equal(ends, other) for other in cuts.setdefault(place, [])):
                cuts[place].append(ends)

    report = []
    for place in ((t, c) for t, names in columns.items() for c in names):
        row = {"table": place[0], "column": place[1], "count": 0} | dict.fromkeys(("mean", "std", "min", *QUARTILES, "max"))
        if place in known:
            n = known[place]["n"]
            row |= {"count": n, "mean": means[place], "min": known[place]["low"], "max": known[place]["high"]}
            row["std"] = math.sqrt(squares[place] / (n - 1)) if n > 1 else None
            for name, q in QUARTILES.items():
                at = places[place, q]
                low, high = values[place, math.floor(at)], values[place, math.ceil(at)]
                row[name] = low if low == high else low + (at - math.floor(at)) * (high - low)
        report.append(row)
    return report

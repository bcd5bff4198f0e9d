"""Scalar and aggregate building blocks.

All helpers return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_to_null(c: str | Column, dtype: DataType | None = None) -> Column:
    """Turns NaN into null so that aggregates skip it like pandas does."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def count_rows() -> Column:
    """Counts rows, nulls included."""
    return F.count(F.lit(1))


def count_true(pred: Column) -> Column:
    """Counts rows where ``pred`` is true; an unknown predicate counts as false."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def share_true(pred: Column) -> Column:
    """True rows over all rows; rows with an unknown predicate stay in the denominator."""
    return count_true(pred) / count_rows()


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating division that is null on a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def fill_zero(c: str | Column) -> Column:
    """Makes "no history" (null after an outer join) and "all values null" both 0."""
    return F.coalesce(_col(c), F.lit(0))


def threshold_label(score: str | Column, threshold: float = 0.5) -> Column:
    """1 only when the score is strictly above the threshold, else 0."""
    return F.when(_col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))

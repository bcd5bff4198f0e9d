"""Column expressions shared by the operators (all built-in, JVM-side)."""

from riskloom.functions.expressions import (
    count_rows,
    count_true,
    fill_zero,
    is_missing,
    missing_to_null,
    safe_ratio,
    share_true,
    threshold_label,
)

__all__ = [
    "count_rows",
    "count_true",
    "fill_zero",
    "is_missing",
    "missing_to_null",
    "safe_ratio",
    "share_true",
    "threshold_label",
]

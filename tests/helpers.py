"""Comparison helpers for the tests."""

from __future__ import annotations

import math


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(left, right, rel: float = 1e-9) -> bool:
    """Order-insensitive comparison of two row lists with a float tolerance."""
    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) and not math.isnan(x) else str(x)) for x in r)

    a, b = sorted(map(tuple, left), key=key), sorted(map(tuple, right), key=key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(close(p, q, rel) for p, q in zip(x, y)) for x, y in zip(a, b)
    )

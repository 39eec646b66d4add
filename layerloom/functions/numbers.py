"""Numeric helpers for dirty doubles (NULL, NaN, infinities)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def finite(c: Column | str) -> Column:
    """The value where finite, else NULL (so aggregates leave it out)."""
    c = _c(c)
    return F.when(is_finite(c), c)


def zero_if_missing(c: Column | str, default: float = 0.0) -> Column:
    """NULL or NaN becomes ``default``; other values pass unchanged."""
    c = _c(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(default)).otherwise(c)

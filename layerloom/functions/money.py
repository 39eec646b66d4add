"""Exact money sums: round each amount to cents, then add as decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CENTS = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """The amount rounded to cents as ``decimal(18,2)``; NULL for NaN/NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), F.round(c, 2).try_cast(CENTS))


def sum_cents(c: Column | str) -> Column:
    """Sum of the amounts rounded to cents, exact, NaN left out."""
    return F.sum(cents(c)).cast(CENTS)

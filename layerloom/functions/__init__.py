"""Column expressions (``Column -> Column``) built from Spark built-ins only,
so every derived value stays inside whole-stage code generation."""

from layerloom.functions.keys import sha256_key
from layerloom.functions.money import cents, sum_cents
from layerloom.functions.numbers import finite, is_finite, zero_if_missing
from layerloom.functions.times import duration_minutes, epoch_micros, epoch_seconds

__all__ = [
    "sha256_key", "cents", "sum_cents", "finite", "is_finite", "zero_if_missing",
    "duration_minutes", "epoch_micros", "epoch_seconds",
]

"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Separator placed between the parts of a multi-column key before hashing.
KEY_SEPARATOR = "||"


def sha256_key(*cols: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Lower-case hex SHA-256 of the parts' text joined by ``sep``.

    Parts are written as Spark's default text for their type: integers in
    decimal, times as ``yyyy-MM-dd HH:mm:ss`` plus any fraction without
    trailing zeros.  NULL parts are skipped, as ``concat_ws`` does.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.concat_ws(sep, *[p.cast("string") for p in parts]), 256)

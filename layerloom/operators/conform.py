"""Conforming raw columns to declared names and types.

A conform spec is data: a list of ``(source, target, type)``.  Values that
do not convert become NULL rather than failing the job (``try_cast``), and
numeric text is trimmed first, so feeds that send ``" 12"`` still convert.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType

# Text that counts as a number or as a time; casts alone accept more, such as `12d`, a year or a time zone.
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
_NUMERIC = {"int", "bigint", "long", "smallint", "double", "float"}


@dataclass(frozen=True)
class ColumnSpec:
    """One conformed column.  ``via`` is an intermediate type, e.g. an
    integer code published as its decimal text is ``via="int"``."""

    source: str
    target: str
    type: str
    via: str | None = None


def _matching(text: Column, pattern: str) -> Column:
    """The trimmed text where it has the pattern's form, else NULL."""
    return F.when(F.trim(text).rlike(pattern), F.trim(text))


def convert(c: Column, source_type, target: str, via: str | None = None) -> Column:
    """``c`` (of ``source_type``) as ``target``; NULL where it won't convert.

    Text is a number if it is written with digits, a point and an exponent at
    most, and a time if it has a date, a space or ``T``, and a time to the second
    or finer, without a time zone."""
    if isinstance(source_type, StringType) and (via or target) in _NUMERIC:
        # Numeric text: trim, read as a number, then narrow.
        c = _matching(c, _NUMBER_TEXT).try_cast("double")
        if (via or target) not in ("double", "float"):
            c = c.try_cast(via or target)
    elif isinstance(source_type, StringType) and target == "timestamp_ntz":
        c = _matching(c, _TIME_TEXT).try_cast("timestamp_ntz")
    elif isinstance(source_type, NumericType) and via:
        c = c.try_cast(via)
    elif via:
        c = c.try_cast(via)
    return c.try_cast(target)


def conform(df: DataFrame, specs: Sequence[ColumnSpec], keep: Iterable[str] = ()) -> DataFrame:
    """Select the spec'd columns converted and renamed, then ``keep`` as is.

    Columns not named are dropped; a spec'd source missing from ``df`` is a
    NULL of the target type (raw schemas drift)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for s in specs:
        if s.source in types:
            cols.append(convert(F.col(f"`{s.source}`"), types[s.source], s.type, s.via).alias(s.target))
        else:
            cols.append(F.lit(None).cast(s.type).alias(s.target))
    cols += [F.col(f"`{k}`") for k in keep if k in types]
    return df.select(*cols)


def unify(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``df`` with the columns named in ``types``, in whatever letter case it has
    them, under these names and types.  Other columns stay as they are."""
    names = {n.lower(): n for n in types}
    return df.select(*[F.col(f"`{c}`").try_cast(types[names[c.lower()]]).alias(names[c.lower()]) if c.lower() in names
                       else F.col(f"`{c}`") for c in df.columns])


def project(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the published columns in their fixed order."""
    return df.select(*[F.col(f"`{n}`") for n in names])

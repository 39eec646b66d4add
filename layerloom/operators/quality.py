"""Row quality: named validity rules, defaults, deterministic dedup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from layerloom.functions.numbers import zero_if_missing


@dataclass(frozen=True)
class Rule:
    """A named rule.  ``fails`` is SQL text or a Column that is true when a
    row breaks the rule; NULL counts as not failing."""

    name: str
    fails: str | Column

    def failed(self) -> Column:
        c = F.expr(self.fails) if isinstance(self.fails, str) else self.fails
        return F.coalesce(c, F.lit(False))


def any_failed(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.failed()
    return out


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking none of the rules."""
    return df.filter(~any_failed(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.filter(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]),
                    lambda x: x.isNotNull())


def fill_missing(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """NULL or NaN in each named column becomes its default."""
    return df.withColumns({c: zero_if_missing(c, v) for c, v in defaults.items()})


def missing_code(columns: Sequence[str]) -> Column:
    """One number that tells which of the columns are NULL or NaN: a digit for each, to the base 3."""
    code = F.lit(0)
    for i, c in enumerate(columns):
        code = code + F.when(F.col(c).isNull(), 2 * 3 ** i).when(F.isnan(c), 3 ** i).otherwise(0)
    return code


def with_missing(df: DataFrame, columns: Sequence[str], code: str) -> DataFrame:
    """The columns as they were when :func:`missing_code` was taken; a NULL code means that none was missing."""
    digit = lambda i: F.floor(F.col(code) / 3 ** i) % 3
    return df.withColumns({c: F.when(digit(i) == 2, F.lit(None)).when(digit(i) == 1, F.lit(float("nan"))).otherwise(F.col(c))
                           for i, c in enumerate(columns)})


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  descending: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending (columns named in
    ``descending`` descending), NaN above numbers, NULLs last.  NULL key parts
    group together.  Remaining columns break ties, so the survivor is
    deterministic.

    Written as ``row_number() == 1`` over the key: Spark plans it as a
    partial top-1 per key in every map task before the shuffle and a final
    top-1 after it, so a key held by a third of all rows still sends at
    most one row per map task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    order = [(F.col(f"`{c}`").desc_nulls_last() if c in descending else F.col(f"`{c}`").asc_nulls_last())
             for c in list(order_by) + rest]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def first_per_key_by_aggregate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Same survivor as :func:`first_per_key`, as ``min(struct(...))`` per
    key.  This form is a plain aggregation, so it also runs as a stateful
    streaming aggregation (the state holds one survivor per key)."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = [F.struct(F.col(f"`{c}`").isNull().alias("n"), F.col(f"`{c}`").alias("v")).alias(f"o{i}")
               for i, c in enumerate(list(order_by) + rest)]
    best = (df.groupBy(*[F.col(f"`{k}`") for k in keys])
            .agg(F.min(F.struct(*ordered)).alias("_best")))
    pick = {c: F.col(f"_best.o{i}.v") for i, c in enumerate(list(order_by) + rest)}
    return best.select(*[F.col(f"`{c}`") if c in keys else pick[c].alias(c) for c in df.columns])

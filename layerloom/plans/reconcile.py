"""Accounting for every raw trip through the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from layerloom.functions.money import CENTS, sum_cents
from layerloom.operators.quality import any_failed
from layerloom.plans import specs
from layerloom.plans.trips import conform_trips

COUNTS = ("raw_rows", "rejected_rows", "repeat_rows", "silver_rows", "fact_rows")
REVENUES = ("silver_revenue", "fact_revenue")


class LayersDisagree(RuntimeError):
    """Rows or revenue were lost or added between the layers."""


def reconcile_layers(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Per pickup date: bronze rows, those that fail a rule or repeat a trip, and what silver and the fact hold.

    Rows without a pickup time form the date NULL.  Revenue adds the totals,
    each rounded to cents, without NaN."""
    rows = conform_trips(bronze).select(F.to_date("tpep_pickup_datetime").alias("trip_date"), *specs.TRIP_KEY,
                                        any_failed(specs.TRIP_RULES).alias("rejected"))
    # Rejected rows never repeat a trip, so they need no key and don't gather in a group.
    valid = rows.filter(~F.col("rejected")).groupBy("trip_date", *specs.TRIP_KEY).agg(F.count("*").alias("n"))
    parts = [rows.groupBy("trip_date").agg(F.count("*").alias("raw_rows"), F.count_if("rejected").alias("rejected_rows")),
             valid.groupBy("trip_date").agg(F.sum(F.col("n") - 1).alias("repeat_rows"))]
    parts += [t.groupBy("trip_date").agg(F.count("*").alias(f"{name}_rows"), sum_cents("total_amount").alias(f"{name}_revenue"))
              for name, t in (("silver", silver), ("fact", fact))]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy("trip_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(CENTS).alias(c) for c in REVENUES])


def broken_dates(accounts: DataFrame) -> DataFrame:
    """Rows of :func:`reconcile_layers` whose layers don't add up."""
    return accounts.filter((F.col("raw_rows") != F.col("rejected_rows") + F.col("repeat_rows") + F.col("silver_rows"))
                           | (F.col("silver_rows") != F.col("fact_rows"))
                           | (F.col("silver_revenue") != F.col("fact_revenue")))

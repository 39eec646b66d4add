"""The live trip feed: bronze landing, quarantine, silver form, merges.

Feed lines arrive at least once and out of order; ``feed_offset`` is the
delivery order.  The silver form keeps, per natural trip key, the valid line
with the largest offset, so applying the feed is an idempotent upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from layerloom.functions.times import epoch_micros
from layerloom.operators.audit import AUDIT_COLUMNS, RunClock, stamp_audit
from layerloom.operators.conform import conform, project
from layerloom.operators.quality import any_failed, fill_missing
from layerloom.operators.quality import first_per_key as pick_per_key
from layerloom.plans import specs
from layerloom.plans.trips import derive_trip_columns, in_time_ranges
from layerloom.sources.feed import line_problem, object_fields, parsed, trimmed

FEED_COLUMNS = ("feed_offset", "received_at", "payload")
SILVER_FEED_COLUMNS = specs.SILVER_TRIP_COLUMNS + ("feed_offset", "received_at")


def bronze_trip_feed(feed: DataFrame, source: str = specs.FEED_SOURCE_LABEL,
                     clock: RunClock | None = None) -> DataFrame:
    """Every feed line unchanged; ``_corrupt_record`` holds the payload of
    lines that are not one JSON object (they are marked, never dropped)."""
    marked = feed.select(*FEED_COLUMNS, F.when(line_problem("payload").isNotNull(),
                                               F.col("payload")).alias("_corrupt_record"))
    return stamp_audit(marked, source, clock)


def quarantine_feed_lines(feed: DataFrame) -> DataFrame:
    """Lines that are not trip objects, with the reason."""
    return (feed.select(*FEED_COLUMNS, line_problem("payload").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def feed_trips(feed: DataFrame) -> DataFrame:
    """Trip-object lines conformed like raw trips (no validation), with
    ``feed_offset`` and ``received_at``.  Unknown fields are ignored."""
    raw = object_fields(feed, "payload", specs.RAW_TRIP_COLUMNS, keep=("feed_offset", "received_at"))
    return conform(raw, specs.TRIP_CONFORM, keep=("feed_offset", "received_at"))


def latest_per_key(trips: DataFrame, order_col: str = "feed_offset") -> DataFrame:
    """Per natural key, the row with the largest ``order_col``."""
    return pick_per_key(trips, specs.TRIP_KEY, [order_col], descending=[order_col])


def first_per_key(trips: DataFrame, order_col: str = "feed_offset") -> DataFrame:
    """Per natural key, the row with the smallest ``order_col``."""
    return pick_per_key(trips, specs.TRIP_KEY, [order_col])


def latest_valid_per_key(trips: DataFrame) -> DataFrame:
    """Per natural key, the valid row with the largest offset.

    Validity is a flag computed once per row and ordered ahead of the
    offset, so a key keeps its latest valid line whenever it has one.
    Filtering before the per-key pick instead would let Spark push the rules
    below the JSON parse and re-parse each line once per rule."""
    flagged = trips.withColumn("_valid", ~any_failed(specs.TRIP_RULES))
    best = pick_per_key(flagged, specs.TRIP_KEY, ["_valid", "feed_offset"],
                        descending=["_valid", "feed_offset"])
    return best.filter(F.col("_valid")).drop("_valid")


def silver_trip_feed(feed: DataFrame) -> DataFrame:
    """Feed lines in silver form: valid, latest line per key, charges
    defaulted, duration and date derived; with the line's offset and time."""
    latest = latest_valid_per_key(feed_trips(feed))
    out = derive_trip_columns(fill_missing(latest, specs.TRIP_CHARGE_DEFAULTS))
    return project(out, SILVER_FEED_COLUMNS)


def merge_into_silver(silver: DataFrame, feed_silver: DataFrame) -> DataFrame:
    """Upsert by natural key: the feed's version replaces the stored one,
    keys only in the feed are inserted, nothing is deleted.  Returns the
    silver columns (audit columns too, when ``silver`` has them: merged-in
    rows carry the feed rows' own audit values, or NULL).

    Both sides meet in ranges of pickup time, so the rows are shuffled once and
    can be written by trip date as they come."""
    cols = silver.columns
    incoming = feed_silver.select(*[
        F.col(c) if c in feed_silver.columns else F.lit(None).cast(silver.schema[c].dataType).alias(c)
        for c in cols])
    both = in_time_ranges(silver.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True))))
    replaced = F.max("_new").over(Window.partitionBy(*specs.TRIP_KEY))
    return both.withColumn("_replaced", replaced).filter(F.col("_new") == F.col("_replaced")).select(*cols)


def feed_corrections(silver: DataFrame, feed_silver: DataFrame) -> DataFrame:
    """Keys in both where the feed changes the fare or the total
    (NaN equal to NaN, as Spark compares doubles)."""
    keys = list(specs.TRIP_KEY)
    old = silver.select(*keys, F.col("fare_amount").alias("old_fare"),
                        F.col("total_amount").alias("old_total"))
    new = feed_silver.select(*keys, F.col("fare_amount").alias("new_fare"),
                             F.col("total_amount").alias("new_total"))
    both = old.join(new, keys)
    changed = ~F.col("old_fare").eqNullSafe(F.col("new_fare")) | \
        ~F.col("old_total").eqNullSafe(F.col("new_total"))
    return both.filter(changed).select(*keys, "old_fare", "new_fare", "old_total", "new_total")


def late_feed_lines(feed: DataFrame, lag_minutes: float = 60.0) -> DataFrame:
    """Trip-object lines whose arrival trails their dropoff by more than
    the lag; each offset listed, repeats included."""
    trips = feed_trips(feed).filter(F.col("tpep_dropoff_datetime").isNotNull())
    lag_us = epoch_micros("received_at") - epoch_micros("tpep_dropoff_datetime")
    return (trips.withColumn("_lag_us", lag_us)
            .filter(F.col("_lag_us") > F.lit(int(lag_minutes * 60_000_000)))
            .select("feed_offset", "tpep_dropoff_datetime", "received_at",
                    (F.col("_lag_us") / F.lit(60_000_000.0)).alias("lag_minutes")))


# Variant type names that count as JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def feed_schema_drift(feed: DataFrame) -> DataFrame:
    """Per top-level field name (exact text): lines having it, and how
    often it is JSON null, text or a number; first offset seen."""
    t = trimmed("payload")
    objects = feed.filter(parsed(t).isNotNull() & t.startswith("{"))
    fields = objects.select(
        "feed_offset",
        F.explode(F.from_json(t, MapType(StringType(), VariantType()))).alias("field", "value"))
    kind = F.schema_of_variant("value")
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.is_variant_null("value"), F.lit(1))).alias("null_lines"),
        F.count(F.when(kind == "STRING", F.lit(1))).alias("text_lines"),
        F.count(F.when(is_number, F.lit(1))).alias("number_lines"),
        F.min("feed_offset").alias("first_offset"))


def stream_dedup_rows(feed: DataFrame) -> DataFrame:
    """Feed trips conformed (no fill or derivation), with offset and a
    ``_valid`` flag (a flag rather than a filter: see latest_valid_per_key)."""
    cols = specs.CONFORMED_TRIP_COLUMNS + ("feed_offset",)
    return feed_trips(feed).select(*cols, (~any_failed(specs.TRIP_RULES)).alias("_valid"))


__all__ = [
    "AUDIT_COLUMNS", "bronze_trip_feed", "quarantine_feed_lines", "feed_trips",
    "silver_trip_feed", "merge_into_silver", "feed_corrections", "late_feed_lines",
    "feed_schema_drift", "stream_dedup_rows",
]

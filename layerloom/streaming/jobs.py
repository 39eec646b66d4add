"""Streaming versions of the feed and silver jobs.

Sources are file streams (new Parquet files in a folder are new input, taken
oldest first, a bounded number per micro-batch).  Progress lives in each
query's checkpoint folder, so a stopped query resumes after the last
committed batch:

* append-only outputs use Spark's file sink, whose commit log makes every
  batch land exactly once across restarts;
* table updates go through ``foreachBatch`` into a layer table; each update
  is idempotent (a replayed batch rewrites the same rows) and the layer
  table records each stream's last applied batch, so a replay is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layerloom.config import pin_utc
from layerloom.functions.money import sum_cents
from layerloom.functions.times import truncate_to_hour
from layerloom.operators.audit import RunClock
from layerloom.operators.quality import keep_valid, missing_code, with_missing
from layerloom.plans import specs, trips
from layerloom.plans.feed import bronze_trip_feed, feed_trips, silver_trip_feed
from layerloom.plans.layers import DATE_PARTITION, Warehouse, merge_feed_into_silver
from layerloom.sinks.tables import LayerTable

FEED_SCHEMA = "feed_offset bigint, received_at timestamp_ntz, payload string"
BATCH_KEY = "stream_batch"
# In silver trips kept by a stream: which charges were missing before they got their defaults.
DEFAULTED = "_defaulted"


def read_stream(spark: SparkSession, folder: str, schema: StructType | str,
                files_per_batch: int | None = 1) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, oldest first; None takes all there are in one batch."""
    pin_utc(spark)
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def _spread(feed: DataFrame) -> DataFrame:
    """The lines of each batch dealt out to all tasks: one task reads a small file, but parsing it is the work."""
    return feed.repartition(feed.sparkSession.sparkContext.defaultParallelism)


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def _batch_key(spark: SparkSession, checkpoint: str) -> str:
    """The name under which a table records this stream's last batch.  Each
    stream has an id in its checkpoint folder, and counts batches from 0."""
    return f"{BATCH_KEY}:{json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}"


def _once_per_batch(table: LayerTable, key: str, batch_id: int) -> bool:
    """False when this stream's batch was already applied to the table."""
    done = table.metadata(key) if table.exists() else None
    return done is None or batch_id > int(done)


# ----------------------------------------------------------- feed -> bronze
def feed_to_bronze(feed: DataFrame, path: str, checkpoint: str, clock: RunClock | None = None,
                   label: str = specs.FEED_SOURCE_LABEL, until_done: bool = True) -> StreamingQuery:
    """Append each feed batch to the bronze feed folder (file sink: each
    line lands exactly once across stops and restarts)."""
    out = bronze_trip_feed(feed, label, clock)
    return _run(out.writeStream.format("parquet").option("path", path).outputMode("append"),
                checkpoint, until_done)


# --------------------------------------------------- running hourly counts
def hourly_feed_counts(feed: DataFrame, table: LayerTable, checkpoint: str,
                       until_done: bool = True) -> StreamingQuery:
    """Valid feed trips per pickup hour, all lines counted (late ones too).
    The running result (one row per hour) replaces the table each batch."""
    valid = keep_valid(feed_trips(_spread(feed)), specs.TRIP_RULES)
    agg = valid.groupBy(truncate_to_hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), sum_cents("total_amount").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch.sparkSession, checkpoint)
        if _once_per_batch(table, key, batch_id):
            table.write(batch, mode="enforce", meta={key: batch_id})

    return _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, until_done)


# ----------------------------------------------- windows closed by watermark
def windowed_feed_counts(feed: DataFrame, path: str, checkpoint: str, window: str = "15 minutes",
                         delay: str = "1 hour", until_done: bool = True) -> StreamingQuery:
    """Valid feed trips per pickup window.  A window is emitted, final, once
    the largest pickup time seen passes its end by ``delay``; lines for an
    already closed window are dropped."""
    valid = keep_valid(feed_trips(_spread(feed)), specs.TRIP_RULES)
    timed = valid.withColumn("event_time", F.col("tpep_pickup_datetime").cast("timestamp"))
    agg = (timed.withWatermark("event_time", delay)
           .groupBy(F.window("event_time", window)).agg(F.count(F.lit(1)).alias("trips")))
    out = agg.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("window.end").cast("timestamp_ntz").alias("window_end"), "trips")
    return _run(out.writeStream.format("parquet").option("path", path).outputMode("append"),
                checkpoint, until_done)


# ------------------------------------------------------- first arrival only
def first_arrivals(feed: DataFrame, path: str, checkpoint: str,
                   until_done: bool = True) -> StreamingQuery:
    """Pass on each natural trip key once: its valid line with the smallest
    offset.  Each batch is first cut down to one line for each key; the state
    store remembers keys already passed on, so later arrivals (in any later
    batch, and after a restart) are dropped."""
    rows = keep_valid(feed_trips(_spread(feed)), specs.TRIP_RULES).select(*specs.CONFORMED_TRIP_COLUMNS, "feed_offset")
    first = rows.repartition(*specs.TRIP_KEY).mapInArrow(_smallest_offsets, rows.schema)
    return _run(first.dropDuplicates(list(specs.TRIP_KEY)).writeStream.format("parquet").option("path", path)
                .outputMode("append"), checkpoint, until_done)


def _smallest_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The line with the smallest offset for each key of one task's share of a batch."""
    share = list(batches)
    if share:
        lines = pa.Table.from_batches(share).sort_by("feed_offset")
        lines = lines.append_column("_place", pa.array(range(lines.num_rows), pa.int64()))
        places = lines.group_by(list(specs.TRIP_KEY)).aggregate([("_place", "min")])["_place_min"]
        yield from lines.drop_columns("_place").take(places).to_batches()


# -------------------------------------------- bronze trips -> silver trips
def bronze_to_silver(bronze: DataFrame, table: LayerTable, checkpoint: str,
                     until_done: bool = True) -> StreamingQuery:
    """Keep silver trips current while bronze grows.

    Each batch is joined by the stored trips of its dates, and the first row of
    each trip by the survivor order stays.  That order is over the values as they
    came, so the table also has a column ``_defaulted`` that tells which charges
    were missing: a later row can still win.  Only the batch's dates are written."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch.sparkSession, checkpoint)
        if _once_per_batch(table, key, batch_id):
            _merge_by_survivor_order(table, trips.valid_trips(trips.conform_trips(batch)), {key: batch_id})

    return _run(bronze.writeStream.foreachBatch(merge), checkpoint, until_done)


def _merge_by_survivor_order(table: LayerTable, rows: DataFrame, meta: dict) -> None:
    since, charges = table.version, tuple(specs.TRIP_CHARGE_DEFAULTS)
    if since:
        # One date for each folder to rewrite, as many as the table's log lists at most.
        dates = [f"trip_date={r.d}" for r in rows.select(F.to_date("tpep_pickup_datetime").alias("d")).distinct().collect()]
        if not dates:
            return table.set_metadata(meta)
        stored = with_missing(table.read(since, dates), charges, DEFAULTED)
        rows = rows.unionByName(stored.select(*rows.columns))
    kept = trips.dedup_trip_keys(trips.in_time_ranges(rows))
    silver = trips.silver_from_conformed_survivors(kept.withColumn(DEFAULTED, missing_code(charges)), keep=(DEFAULTED,))
    if since:
        table.replace_partitions(silver, meta, since=since, rebalance=False)
    else:
        table.write(silver, partition_by=DATE_PARTITION, meta=meta, rebalance=False)


# --------------------------------------------------- feed -> silver upsert
def upsert_feed_into_silver(feed: DataFrame, wh: Warehouse, checkpoint: str,
                            clock: RunClock | None = None, until_done: bool = True) -> StreamingQuery:
    """Merge each feed batch into the stored silver trips: per batch the
    latest line per key, then an upsert by natural key.  Batches apply in
    offset order; a replayed batch is skipped."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table = wh.silver_trips(batch.sparkSession)
        key = _batch_key(batch.sparkSession, checkpoint)
        if _once_per_batch(table, key, batch_id):
            merge_feed_into_silver(batch.sparkSession, wh, silver_trip_feed(batch), clock, meta={key: batch_id})

    return _run(feed.writeStream.foreachBatch(merge), checkpoint, until_done)


__all__ = [
    "FEED_SCHEMA", "read_stream", "feed_to_bronze", "hourly_feed_counts", "windowed_feed_counts",
    "first_arrivals", "bronze_to_silver", "upsert_feed_into_silver",
]

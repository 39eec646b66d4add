"""The fewest taxis that could have driven all trips.

In each zone, waiting taxis form a queue: a pickup takes the one that has
waited longest, and a taxi that waits too long leaves.  How many taxis have
left the queue follows a simple rule from one pickup to the next, so the walk
along a busy zone can be cut into stretches of time.  Each stretch is walked
for the shortest and the longest queue it could start with; those bounds give
the result for any start.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from layerloom.config import ensure_checkpoint_dir
from layerloom.functions.times import epoch_micros
from layerloom.plans.overlaps import MINUTE

#: More taxis than can ever arrive in a zone.
_ALL = 1 << 40
_ARRIVES, _STARTS, _LEAVES = 0, 1, 2  # in this order at one instant


def _bounds(pickups: pa.Table) -> pa.Table:
    """``low`` and ``high``: taxis out of the queue before each pickup of a stretch, if none or all were at its start."""
    pickups = pickups.sort_by("n")
    low, high, lows, highs = 0, _ALL, [], []
    for left, arrived in zip(pickups["left"].to_pylist(), pickups["arrived"].to_pylist()):
        lows.append(low)
        highs.append(high)
        low, high = min(max(low, left) + 1, arrived), min(max(high, left) + 1, arrived)
    return pickups.append_column("low", pa.array(lows, pa.int64())).append_column("high", pa.array(highs, pa.int64()))


def _starts(stretches: pa.Table) -> pa.Table:
    """``out``: taxis out of a zone's queue at the start of each stretch, from the last pickups of those before."""
    stretches = stretches.sort_by("stretch")
    out, outs = 0, []
    for last in stretches["last"].to_pylist():
        outs.append(out)
        before = min(max(out + last["n"] - 1, last["low"]), last["high"])
        out = min(max(before, last["left"]) + 1, last["arrived"])
    return stretches.select(["zone", "stretch"]).append_column("out", pa.array(outs, pa.int64()))


def _numbered_arrivals(silver: DataFrame, length: int) -> DataFrame:
    """Every trip with its pickup and dropoff in microseconds and an ``id``: its zone and its number among the arrivals there."""
    trips = silver.select(
        F.struct("tpep_dropoff_datetime", "tpep_pickup_datetime", "vendor_id", "pu_location_id", "do_location_id").alias("trip"),
        F.col("do_location_id").alias("zone"), epoch_micros("tpep_pickup_datetime").alias("start"),
        epoch_micros("tpep_dropoff_datetime").alias("end")).withColumn("stretch", F.floor(F.col("end") / length))
    trips = trips.checkpoint()  # read twice below, and silver trips can be a long way from their source
    before = Window.partitionBy("zone").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = trips.groupBy("zone", "stretch").agg(F.count("*").alias("trips")).select(
        "zone", "stretch", F.coalesce(F.sum("trips").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("zone", "stretch").orderBy("trip")) - 1
    return trips.withColumn("place", place).join(first, ["zone", "stretch"]).select(
        (F.col("zone").cast("long") * _ALL + F.col("first") + F.col("place")).alias("id"), "trip", "start", "end")


def _trips_before(trips: DataFrame, wait: int, length: int) -> DataFrame:
    """``id`` of every trip and ``before``, the trip that its taxi comes from; its own id if the taxi starts with it."""
    none = F.lit(None)
    order = F.struct("trip.tpep_dropoff_datetime", "trip.vendor_id", "trip.do_location_id")
    event = lambda zone, at, kind, id=none, order=none: F.struct(
        F.col(f"trip.{zone}").alias("zone"), at.alias("at"), F.lit(kind).alias("kind"), id.cast("long").alias("id"),
        order.cast("struct<a: timestamp_ntz, b: string, c: int>").alias("order"))
    events = trips.select(F.inline(F.array(
        event("do_location_id", F.col("end"), _ARRIVES), event("do_location_id", F.col("end") + wait, _LEAVES),
        event("pu_location_id", F.col("start"), _STARTS, F.col("id"), order)))).withColumn(
            "stretch", F.floor(F.col("at") / length))
    number = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    earlier = Window.partitionBy("zone").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    opening = events.groupBy("zone", "stretch").agg(number(_ARRIVES).alias("arrived"), number(_LEAVES).alias("left")).select(
        "zone", "stretch", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("arrived", "left")))
    along = Window.partitionBy("zone", "stretch").orderBy("at", "kind", "order").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("zone", "stretch", "id", "kind", number(_STARTS).over(along).alias("n"),
                            number(_ARRIVES).over(along).alias("arrived"), number(_LEAVES).over(along).alias("left"))
    pickups = counted.where(F.col("kind") == _STARTS).join(opening, ["zone", "stretch"]).select(
        "zone", "stretch", "id", "n", (F.col("arrived") + F.col("arrived_before")).alias("arrived"),
        (F.col("left") + F.col("left_before")).alias("left"))
    schema = "zone int, stretch long, id long, n long, arrived long, left long, low long, high long"
    bounded = pickups.groupBy("zone", "stretch").applyInArrow(_bounds, schema).checkpoint()
    last = bounded.groupBy("zone", "stretch").agg(F.max(F.struct("n", "arrived", "left", "low", "high")).alias("last"))
    out = last.groupBy("zone").applyInArrow(_starts, "zone int, stretch long, out long")
    first = F.greatest(F.least(F.greatest(F.col("out") + F.col("n") - 1, "low"), "high"), "left")
    return bounded.join(out, ["zone", "stretch"]).select(
        "id", F.when(first < F.col("arrived"), F.col("zone").cast("long") * _ALL + first).otherwise(F.col("id")).alias("before"))


def fewest_taxis(silver: DataFrame, wait_minutes: float = 15.0, stretch_minutes: int = 360) -> DataFrame:
    """One row for each taxi of the smallest fleet that could have driven all trips.

    A taxi can take a trip that starts in the zone where its last one ended,
    at that dropoff or up to ``wait_minutes`` later.  Pickups are served in
    order of pickup, dropoff, vendor and dropoff zone, each by the taxi that
    has waited longest (then by its last trip's pickup, vendor and pickup
    zone).  Returns the taxi's first trip, how many ``trips`` it drives and
    its ``last_dropoff``.  ``silver`` has one row for each natural key."""
    ensure_checkpoint_dir(silver.sparkSession)
    length = stretch_minutes * MINUTE
    trips = _numbered_arrivals(silver, length).checkpoint()
    # Each step doubles how far back a trip looks, until all see their taxi's first trip.
    links = _trips_before(trips, int(wait_minutes * MINUTE), length).withColumn("moved", F.lit(True)).checkpoint()
    while not links.where("moved").isEmpty():
        further = links.select(F.col("id").alias("before"), F.col("before").alias("first"))
        looking = links.where("moved").join(further, "before").select(
            "id", F.col("first").alias("before"), (F.col("first") != F.col("before")).alias("moved"))
        links = links.where("NOT moved").union(looking).checkpoint()
    taxis = trips.join(links, "id").groupBy("before").agg(
        F.max(F.when(F.col("id") == F.col("before"), F.col("trip"))).alias("first"), F.count("*").alias("trips"),
        F.max("trip.tpep_dropoff_datetime").alias("last_dropoff"))
    return taxis.select(
        F.col("first.vendor_id").alias("first_vendor_id"), F.col("first.tpep_pickup_datetime").alias("first_pickup"),
        F.col("first.tpep_dropoff_datetime").alias("first_dropoff"),
        F.col("first.pu_location_id").alias("first_pu_location_id"),
        F.col("first.do_location_id").alias("first_do_location_id"), "trips", "last_dropoff")

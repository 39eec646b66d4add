"""Trips that overlap in time: how many are under way, and which could have shared a taxi.

Both jobs walk along ordered trips.  The walk is cut into stretches of time so
that no task gets all trips of a busy hour or zone pair; a small table with a
row for each stretch carries over what the next stretch needs to know.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from layerloom.functions.times import epoch_micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _micros(t: datetime) -> int:
    return (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def trips_under_way_by_hour(silver: DataFrame, month: str = "2025-11") -> DataFrame:
    """Peak and mean number of simultaneous trips in every hour of ``month``.

    A trip is under way from its pickup, included, to its dropoff, excluded.
    Hours without trips have zeros.  Pickups and dropoffs at one instant are
    added up first; then each minute starts with the balance of all before it."""
    first = datetime.strptime(month, "%Y-%m")
    start, end = _micros(first), _micros((first + timedelta(days=32)).replace(day=1))
    pickup, dropoff = epoch_micros("tpep_pickup_datetime"), epoch_micros("tpep_dropoff_datetime")
    inside = silver.select(F.greatest(pickup, F.lit(start)).alias("from"), dropoff.alias("to")).filter(
        (F.col("from") < end) & (F.col("to") > start))
    changes = inside.select(F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
                                             F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")))))
    # A change of nothing at the start of each minute, so that none is missing.
    minutes = silver.sparkSession.range(start, end, MINUTE).select(F.col("id").alias("at"), F.lit(0).alias("change"))
    instants = (changes.filter(F.col("at") < end).union(minutes).groupBy("at").agg(F.sum("change").alias("change"))
                .withColumn("minute", F.col("at") - F.col("at") % MINUTE))
    # One row for each minute of the month, however many trips there are.
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    opening = instants.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("opening"))
    along = Window.partitionBy("minute").orderBy("at")
    counted = instants.join(F.broadcast(opening), "minute").select(
        "minute", (F.col("opening") + F.sum("change").over(along)).alias("trips"),
        (F.coalesce(F.lead("at").over(along), F.col("minute") + MINUTE) - F.col("at")).alias("lasts"))
    hours = counted.groupBy(F.floor((F.col("minute") - start) / HOUR).alias("n")).agg(
        F.max("trips").alias("peak_trips"), (F.sum(F.col("trips") * F.col("lasts")) / float(HOUR)).alias("mean_trips"))
    begin = F.lit(str(first)).cast("timestamp_ntz")
    return hours.select((begin + F.make_dt_interval(hours=F.col("n").cast("int"))).alias("hour"), "peak_trips", "mean_trips")


def shared_ride_pairs(silver: DataFrame, wait_minutes: float = 5.0, stretch_minutes: int = 60) -> DataFrame:
    """Pairs of trips with the same zones whose pickups are at most ``wait_minutes`` apart.

    In each zone pair, by pickup, dropoff and vendor, a trip not yet matched is
    matched with the next one if the two can share.  So trips that follow each
    other closely form chains, and in a chain the first goes with the second,
    the third with the fourth, and so on: a trip's place in its chain decides.
    A chain can run through many stretches of ``stretch_minutes``; how long it is
    where a stretch begins comes from the stretches before."""
    zones, wait = ["pu_location_id", "do_location_id"], int(wait_minutes * MINUTE)
    trip = F.struct(F.col("tpep_pickup_datetime").alias("pickup"), F.col("tpep_dropoff_datetime").alias("dropoff"),
                    F.col("vendor_id").alias("vendor"))
    at = epoch_micros("tpep_pickup_datetime")
    trips = silver.select(*zones, trip.alias("trip"), at.alias("at"),
                          F.floor(at / (stretch_minutes * MINUTE)).alias("stretch"))
    along = Window.partitionBy(*zones, "stretch").orderBy("trip")
    # ``chain`` is the number, within the stretch, of the trip that the chain starts with.
    placed = (trips.withColumn("n", F.row_number().over(along)).withColumn("last", F.lag("trip").over(along))
              .withColumn("gap", F.col("at") - F.lag("at").over(along))
              .withColumn("chain", F.max(F.when((F.col("n") == 1) | (F.col("gap") > wait), F.col("n"))).over(along)))
    ends = placed.groupBy(*zones, "stretch").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.max("trip").alias("last_trip"),
        F.max("chain").alias("last_chain"), (F.max("n") - F.max("chain") + 1).alias("open"))
    # A chain goes on through a stretch if it holds all its trips; then the lengths add up.
    by_zones = Window.partitionBy(*zones).orderBy("stretch")
    joined = F.coalesce(F.col("first_at") - F.lag("last_at").over(by_zones) <= wait, F.lit(False))
    ends = (ends.withColumn("joined", joined)
            .withColumn("part", F.sum(F.when(F.col("joined") & (F.col("last_chain") == 1), 0).otherwise(1)).over(by_zones)))
    length = F.sum("open").over(Window.partitionBy(*zones, "part").orderBy("stretch"))
    carried = ends.withColumn("length", length).select(
        *zones, "stretch", F.when(F.col("joined"), F.lag("length").over(by_zones)).otherwise(0).alias("carried"),
        F.when(F.col("joined"), F.lag("last_trip").over(by_zones)).alias("trip_before"))
    place = F.col("n") - F.col("chain") + F.when(F.col("chain") == 1, F.col("carried")).otherwise(0)
    second = placed.join(carried, [*zones, "stretch"]).filter(place % 2 == 1).withColumn(
        "first", F.when(F.col("n") == 1, F.col("trip_before")).otherwise(F.col("last")))
    return second.select(
        *zones, F.col("first.vendor").alias("first_vendor_id"), F.col("first.pickup").alias("first_pickup"),
        F.col("first.dropoff").alias("first_dropoff"), F.col("trip.vendor").alias("second_vendor_id"),
        F.col("trip.pickup").alias("second_pickup"), F.col("trip.dropoff").alias("second_dropoff"))

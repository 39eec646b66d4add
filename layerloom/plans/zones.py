"""Zone change log: current zones as of a time, version history, and
as-of lookups of trips against that history.

The change log and the zone table are dimension-sized; per-id windows run
over a handful of versions each, and trips meet the history through a
broadcast equi-join on the id with the validity interval as a filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from layerloom.functions.keys import sha256_key
from layerloom.operators.star import broadcast_if_small
from layerloom.plans import specs

ZONE_VALUES = ("borough", "zone", "service_zone")


def _ts(value: datetime | str):
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def conformed_revisions(revisions: DataFrame) -> DataFrame:
    """Change rows once each, with silver names."""
    return (revisions.select(
        F.col("revision_id"), F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
        F.col("service_zone"), F.col("effective_from").cast("timestamp_ntz").alias("effective_from"),
        F.col("change_type")).distinct())


def zones_as_of(silver_zones: DataFrame, revisions: DataFrame,
                as_of: datetime | str = "2025-12-01 00:00:00") -> DataFrame:
    """Silver zones with the change log applied up to ``as_of``.

    Per id the change that applies is the latest by (effective_from,
    revision_id) among those in effect; an upsert sets the values (adding
    the id if new), a delete removes the id.  Rows left incomplete drop."""
    changes = conformed_revisions(revisions).filter(F.col("effective_from") <= _ts(as_of))
    latest = (changes.groupBy("location_id")
              .agg(F.max(F.struct("effective_from", "revision_id", "change_type",
                                  *ZONE_VALUES)).alias("c"))
              .select("location_id", F.col("c.change_type").alias("_change"),
                      *[F.col(f"c.{v}").alias(f"_new_{v}") for v in ZONE_VALUES]))
    base = silver_zones.select("location_id", *ZONE_VALUES)
    joined = base.join(latest, "location_id", "full_outer")
    is_upsert = F.col("_change") == "upsert"
    out = joined.filter(F.col("_change").isNull() | is_upsert).select(
        "location_id",
        *[F.when(is_upsert, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in ZONE_VALUES])
    return out.filter(F.col("borough").isNotNull() & F.col("zone").isNotNull()
                      & F.col("service_zone").isNotNull())


def location_history(silver_zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Versioned location dimension (type 2): one row per version.

    Each silver zone is a first version (valid_from NULL).  Counted changes
    (repeats once; per id and effective_from only the largest revision) end
    the open version at their effective_from; an upsert then opens one, a
    delete opens none.  Upserts with a missing value are ignored entirely."""
    changes = conformed_revisions(revisions)
    complete = F.col("borough").isNotNull() & F.col("zone").isNotNull() & \
        F.col("service_zone").isNotNull()
    changes = changes.filter((F.col("change_type") == "delete") | complete)
    counted = (changes.groupBy("location_id", "effective_from")
               .agg(F.max(F.struct("revision_id", "change_type", *ZONE_VALUES)).alias("c"))
               .select("location_id", F.col("effective_from").alias("valid_from"),
                       F.col("c.change_type").alias("kind"),
                       *[F.col(f"c.{v}").alias(v) for v in ZONE_VALUES]))
    base = silver_zones.select("location_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                               F.lit("base").alias("kind"), *ZONE_VALUES)
    events = base.unionByName(counted)
    w = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("valid_from"))
    versions = (events.withColumn("valid_to", F.lead("valid_from").over(w))
                .filter(F.col("kind") != "delete"))
    return versions.select(
        sha256_key("location_id").alias("location_sk"), "location_id", *ZONE_VALUES,
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def trips_with_zone_as_of_pickup(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the borough and zone versions in effect at pickup for
    both ends; NULL where no version of the id covers the pickup time."""
    hist = broadcast_if_small(history.select("location_id", "borough", "zone",
                                             "valid_from", "valid_to"))
    out = silver.select(*specs.TRIP_KEY)
    for role, id_col in (("pu", "pu_location_id"), ("do", "do_location_id")):
        h = hist.select(F.col("location_id").alias(f"_{role}_id"),
                        F.col("borough").alias(f"{role}_borough"),
                        F.col("zone").alias(f"{role}_zone"),
                        F.col("valid_from").alias(f"_{role}_from"),
                        F.col("valid_to").alias(f"_{role}_to"))
        pickup = out["tpep_pickup_datetime"]
        cond = ((out[id_col] == h[f"_{role}_id"])
                & (h[f"_{role}_from"].isNull() | (h[f"_{role}_from"] <= pickup))
                & (h[f"_{role}_to"].isNull() | (pickup < h[f"_{role}_to"])))
        out = out.join(h, cond, "left").drop(f"_{role}_id", f"_{role}_from", f"_{role}_to")
    return out.select(*specs.TRIP_KEY, "pu_borough", "pu_zone", "do_borough", "do_zone")

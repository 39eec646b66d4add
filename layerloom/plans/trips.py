"""Layer transforms of the trip warehouse (lazy; no table is written here).

bronze trips -> conform -> keep valid -> one survivor per natural key ->
default charges -> derive duration and date -> silver trips.
bronze zones -> conform -> keep complete -> one row per id -> silver zones.
silver zones -> hashed key -> dim_location; silver trips + dim -> fact_trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from layerloom.functions.keys import sha256_key
from layerloom.functions.times import duration_minutes
from layerloom.operators.audit import AUDIT_COLUMNS, strip_audit
from layerloom.operators.conform import conform, project
from layerloom.operators.key_maps import split_by_keys
from layerloom.operators.quality import fill_missing, first_per_key, keep_valid
from layerloom.operators.star import broadcast_if_small, lookup_key
from layerloom.plans import specs


def conform_trips(raw: DataFrame) -> DataFrame:
    """Raw trip columns cast and renamed; audit columns kept if present."""
    return conform(raw, specs.TRIP_CONFORM, keep=AUDIT_COLUMNS)


def valid_trips(conformed: DataFrame) -> DataFrame:
    """Conformed trips passing every silver rule (no dedup, no defaults)."""
    return keep_valid(conformed, specs.TRIP_RULES)


def dedup_trip_keys(conformed: DataFrame) -> DataFrame:
    """One row per natural key: the first by the other columns."""
    return first_per_key(conformed, specs.TRIP_KEY, specs.TRIP_SURVIVOR_ORDER)


def stored_silver_trips(conformed: DataFrame) -> DataFrame:
    """Silver trips from conformed ones, in ranges of pickup time, ready to be written by trip date.

    One shuffle brings the rows of a trip together and puts few dates into each
    task, so the write needs no shuffle of its own and makes few files.  The
    whole key sets the ranges: only copies of one trip have to stay together."""
    return silver_from_conformed_survivors(dedup_trip_keys(in_time_ranges(valid_trips(conformed))))


def in_time_ranges(rows: DataFrame) -> DataFrame:
    """Trips dealt out to tasks by pickup, then by the rest of the natural key."""
    return rows.repartitionByRange("tpep_pickup_datetime", *(k for k in specs.TRIP_KEY if k != "tpep_pickup_datetime"))


def derive_trip_columns(df: DataFrame) -> DataFrame:
    """Add trip_duration (minutes between whole seconds) and trip_date."""
    return df.withColumns({
        "trip_duration": duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "trip_date": F.to_date("tpep_pickup_datetime"),
    })


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Silver trips from bronze trips.

    Validation runs before dedup, so a key with one valid and one invalid
    row keeps its valid row, and the survivor is deterministic.  The only
    shuffle is the dedup on the five-column natural key.
    """
    return silver_from_conformed(conform_trips(bronze))


def silver_from_conformed(conformed: DataFrame) -> DataFrame:
    """Validate, dedup, default and derive already-conformed trips."""
    return silver_from_conformed_survivors(dedup_trip_keys(valid_trips(conformed)))


def silver_from_conformed_survivors(kept: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Default charges and derive columns of one survivor per key; ``keep`` columns are carried along."""
    filled = derive_trip_columns(fill_missing(kept, specs.TRIP_CHARGE_DEFAULTS))
    cols = specs.SILVER_TRIP_COLUMNS + tuple(c for c in AUDIT_COLUMNS if c in kept.columns) + keep
    return project(filled, cols)


def conform_zones(raw: DataFrame) -> DataFrame:
    return conform(raw, specs.ZONE_CONFORM, keep=AUDIT_COLUMNS)


def silver_locations(bronze: DataFrame, fill_unknown: bool = False) -> DataFrame:
    """Silver zones: one row per location id, text unchanged.

    As coded, a zone needs all four values; with ``fill_unknown`` a missing
    service zone is kept and labelled ``Unknown`` instead.
    """
    zones = conform_zones(bronze)
    if fill_unknown:
        zones = zones.withColumn(
            "service_zone", F.coalesce("service_zone", F.lit(specs.ZONE_SERVICE_DEFAULT)))
        rules = specs.ZONE_RULES
    else:
        rules = specs.ZONE_RULES + (specs.ZONE_SERVICE_RULE,)
    kept = first_per_key(keep_valid(zones, rules), specs.ZONE_KEY, specs.ZONE_SURVIVOR_ORDER)
    cols = specs.SILVER_ZONE_COLUMNS + tuple(c for c in AUDIT_COLUMNS if c in bronze.columns)
    return project(kept, cols)


def dim_location(silver_zones: DataFrame) -> DataFrame:
    """Location dimension: hashed key of the id's decimal text, no audit."""
    zones = first_per_key(strip_audit(silver_zones), specs.ZONE_KEY, specs.ZONE_SURVIVOR_ORDER)
    return project(zones.withColumn("location_sk", sha256_key("location_id")),
                   specs.DIM_LOCATION_COLUMNS)


def fact_trip(silver: DataFrame, dim: DataFrame, broadcast_dim: bool = True) -> DataFrame:
    """Trip fact: pickup and dropoff keys looked up in the dimension (it
    plays both roles), plus the hashed trip key.  Unmatched ids give NULL
    keys.  With a broadcast dimension this is map-only: no fact shuffle."""
    side = dim.select("location_id", "location_sk")
    if broadcast_dim:
        side = broadcast_if_small(side)
    trips = strip_audit(silver)
    trips = lookup_key(trips, side, "pu_location_id", "location_id", "location_sk", "pu_location_sk")
    trips = lookup_key(trips, side, "do_location_id", "location_id", "location_sk", "do_location_sk")
    trips = trips.withColumn("trip_sk", sha256_key(*specs.TRIP_SK_PARTS))
    return project(trips, specs.FACT_TRIP_COLUMNS)


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Natural keys of silver trips that were added, removed or given other values (audit aside); some come twice.

    Only a hash of each row is shuffled to find those that one side has more often;
    the hashes that differ are checkpointed."""
    # Hashes skip NULLs, so which values are NULL is hashed too.
    digest = F.xxhash64(*specs.SILVER_TRIP_COLUMNS, *[F.col(c).isNull() for c in specs.SILVER_TRIP_COLUMNS])
    both = before.select(*specs.TRIP_KEY, digest.alias("_digest"), F.lit(-1).alias("_more")).unionByName(
        after.select(*specs.TRIP_KEY, digest.alias("_digest"), F.lit(1).alias("_more")))
    differ = both.groupBy("_digest").agg(F.sum("_more").alias("_more")).filter("_more != 0").select("_digest").checkpoint()
    candidates, _ = split_by_keys(both.drop("_more"), differ, ["_digest"])
    return candidates.join(differ, "_digest", "left_semi").select(*specs.TRIP_KEY)


def trips_of_changed_locations(silver: DataFrame, dim_before: DataFrame, dim_after: DataFrame) -> DataFrame:
    """Natural keys of silver trips that start or end where the dimension gained, lost or changed a key."""
    old, new = (d.select("location_id", F.col("location_sk").alias(name))
                for d, name in ((dim_before, "_old"), (dim_after, "_new")))
    changed = broadcast_if_small(old.join(new, "location_id", "full_outer")
                                 .filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("location_id"))
    keys = silver.select(*specs.TRIP_KEY)
    starts, ends = (keys.join(changed, F.col(c) == changed["location_id"], "left_semi")
                    for c in ("pu_location_id", "do_location_id"))
    return starts.union(ends)


def updated_fact(stored: DataFrame, silver: DataFrame, dim: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` fact rows with those of ``changed`` trips (natural keys) made anew from ``silver``.

    The fact doesn't hold natural keys, and trips that differ only in their
    zones share a ``trip_sk``.  So all rows of a changed trip's ``trip_sk`` are
    rebuilt, and all others stay as they are stored.  Most of these are told
    apart without a shuffle and stay in the order of their files; the others
    come grouped by trip date."""
    parts = list(specs.TRIP_SK_PARTS)
    touched = changed.select(*parts).distinct()
    keys = touched.select(sha256_key(*parts).alias("trip_sk"))
    near, kept = split_by_keys(stored.select(*specs.FACT_TRIP_COLUMNS), keys, ["trip_sk"])
    near_silver, _ = split_by_keys(silver, touched, parts)
    rebuilt = fact_trip(near_silver.join(touched, parts, "left_semi"), dim)
    moved = near.join(keys, "trip_sk", "left_anti").select(*specs.FACT_TRIP_COLUMNS).unionByName(rebuilt)
    return kept.unionByName(moved.hint("rebalance", "trip_date"))

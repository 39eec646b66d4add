"""Ready-made runs over a folder of raw inputs.

Each function takes a session and a folder holding ``trip_records``,
``trip_feed``, ``zone_lookup`` and ``zone_revisions`` as Parquet files, and
returns a DataFrame.  Report runs are lazy end to end (raw files -> silver
-> report in one Spark plan).  Runs whose job is to write tables do so in a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from layerloom.config import new_run_folder, pin_utc
from layerloom.operators.audit import RunClock, stamp_audit
from layerloom.plans import feed as feedplan
from layerloom.plans import layers, models, network, overlaps, reports, specs, taxis, trips, zones
from layerloom.plans.inputs import RawInputs
from layerloom.plans.layers import RawSource, Warehouse


# ------------------------------------------------------------------ inputs
def trip_source(data_dir: str) -> RawSource:
    return RawSource(RawInputs(data_dir).path("trip_records"), "parquet", specs.TRIP_SOURCE_LABEL)


def zone_source(data_dir: str) -> RawSource:
    return RawSource(RawInputs(data_dir).path("zone_lookup"), "parquet", specs.ZONE_SOURCE_LABEL)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, name))


def conformed_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.conform_trips(RawInputs(data_dir).trips(spark))


def lazy_silver_trips(spark: SparkSession, data_dir: str, clock: RunClock | None = None) -> DataFrame:
    raw = RawInputs(data_dir).trips(spark)
    return trips.silver_trips(stamp_audit(raw, specs.TRIP_SOURCE_LABEL, clock))


def lazy_silver_locations(spark: SparkSession, data_dir: str, fill_unknown: bool = False,
                          clock: RunClock | None = None) -> DataFrame:
    raw = RawInputs(data_dir).zones(spark)
    return trips.silver_locations(stamp_audit(raw, specs.ZONE_SOURCE_LABEL, clock), fill_unknown)


def lazy_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.dim_location(lazy_silver_locations(spark, data_dir))


def lazy_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.fact_trip(lazy_silver_trips(spark, data_dir), lazy_dim_location(spark, data_dir))


def _no_audit(df: DataFrame) -> DataFrame:
    return df.drop("_ingested_date", "_data_source", "_load_timestamp")


# ---------------------------------------------------------- layer builds
def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw trips unchanged, with audit columns, as the bronze table."""
    wh = new_warehouse(spark, "bronze_trips")
    layers.load_bronze_trips(spark, trip_source(data_dir), wh)
    return wh.bronze_trips(spark).read()


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips table -> silver trips table; returns silver."""
    wh = new_warehouse(spark, "silver_trips")
    return layers.refresh_trips(spark, trip_source(data_dir), wh)


def refresh_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip branch end to end: raw -> bronze -> silver."""
    wh = new_warehouse(spark, "refresh_trips")
    return layers.refresh_trips(spark, trip_source(data_dir), wh)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "silver_locations")
    return layers.refresh_locations(spark, zone_source(data_dir), wh)


def silver_locations_fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver zones keeping those without a service zone, labelled Unknown."""
    return lazy_silver_locations(spark, data_dir, fill_unknown=True)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "dim_location")
    layers.refresh_locations(spark, zone_source(data_dir), wh)
    layers.build_dim_location(spark, wh)
    return wh.dim_location(spark).read()


def _refreshed(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    wh = new_warehouse(spark, name)
    layers.refresh_all(spark, trip_source(data_dir), zone_source(data_dir), wh)
    return wh


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips and zones, dimension, then the trip fact; returns it."""
    wh = new_warehouse(spark, "fact_trip")
    layers.refresh_trips(spark, trip_source(data_dir), wh)
    layers.refresh_locations(spark, zone_source(data_dir), wh)
    return layers.refresh_gold(spark, wh)


def fact_trip_by_date_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact stored one folder per trip date, read back whole."""
    return _refreshed(spark, data_dir, "fact_trip_by_date_folders").fact_trip(spark).read()


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "refresh_gold")
    layers.refresh_trips(spark, trip_source(data_dir), wh)
    layers.refresh_locations(spark, zone_source(data_dir), wh)
    return layers.refresh_gold(spark, wh)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: both branches, then gold; returns the fact."""
    return _refreshed(spark, data_dir, "refresh_all").fact_trip(spark).read()


def reprocess_trip_date(spark: SparkSession, data_dir: str, day: str = "2025-11-15") -> DataFrame:
    """Full refresh, then rebuild one trip date from bronze; returns that
    date's fact rows."""
    wh = _refreshed(spark, data_dir, "reprocess_trip_date")
    return layers.reprocess_trip_date(spark, wh, day)


def silver_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that silver rejects, with the rules broken, written as a
    table beside silver."""
    wh = new_warehouse(spark, "silver_trips_quarantine")
    table = wh.table(spark, "silver/trips_quarantine")
    table.write(reports.quarantined_trips(conformed_raw_trips(spark, data_dir)), mode="enforce")
    return table.read()


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic survivor per natural key, before validation."""
    conformed = conformed_raw_trips(spark, data_dir)
    return trips.dedup_trip_keys(conformed).select(*specs.CONFORMED_TRIP_COLUMNS)


def valid_trips_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.valid_trips(conformed_raw_trips(spark, data_dir)).select(*specs.CONFORMED_TRIP_COLUMNS)


# ------------------------------------------------------- quality reports
def trip_rule_rejections(spark, data_dir):
    return reports.trip_rule_rejections(conformed_raw_trips(spark, data_dir))


def duplicate_trip_keys(spark, data_dir):
    return reports.duplicate_trip_keys(conformed_raw_trips(spark, data_dir))


def approx_distinct_trips_by_day(spark, data_dir):
    return reports.approx_distinct_trips_by_day(conformed_raw_trips(spark, data_dir))


def orphan_location_trips(spark, data_dir):
    return reports.orphan_location_trips(lazy_silver_trips(spark, data_dir),
                                         lazy_dim_location(spark, data_dir))


def location_key_coverage(spark, data_dir):
    return reports.location_key_coverage(lazy_fact_trip(spark, data_dir))


def trip_sk_collisions(spark, data_dir):
    return reports.trip_sk_collisions(lazy_fact_trip(spark, data_dir))


def zone_name_reuse(spark, data_dir):
    return reports.zone_name_reuse(lazy_silver_locations(spark, data_dir))


def zone_lookup_conflicts(spark, data_dir):
    return reports.zone_lookup_conflicts(RawInputs(data_dir).zones(spark))


def out_of_month_trips(spark, data_dir, month: str = "2025-11"):
    return reports.out_of_month_trips(lazy_silver_trips(spark, data_dir), month)


def total_amount_mismatch(spark, data_dir):
    return reports.total_amount_mismatch(lazy_silver_trips(spark, data_dir))


# -------------------------------------------------------- star reports
def revenue_by_pickup_borough(spark, data_dir):
    """Acceptance query: trips and exact revenue per pickup borough."""
    return reports.revenue_by_pickup_borough(lazy_fact_trip(spark, data_dir),
                                             lazy_dim_location(spark, data_dir))


def daily_trip_summary(spark, data_dir):
    return reports.daily_trip_summary(lazy_fact_trip(spark, data_dir))


def top_pickup_zones_by_borough(spark, data_dir, k: int = 5):
    return reports.top_pickup_zones_by_borough(lazy_fact_trip(spark, data_dir),
                                               lazy_dim_location(spark, data_dir), k)


def tip_rate_by_borough(spark, data_dir):
    return reports.tip_rate_by_borough(lazy_fact_trip(spark, data_dir), lazy_dim_location(spark, data_dir))


def airport_trip_share(spark, data_dir):
    return reports.airport_trip_share(lazy_fact_trip(spark, data_dir), lazy_dim_location(spark, data_dir))


# ------------------------------------------------------ silver reports
def hourly_pickup_demand(spark, data_dir):
    return reports.hourly_pickup_demand(lazy_silver_trips(spark, data_dir))


def zone_pair_flows(spark, data_dir):
    return reports.zone_pair_flows(lazy_silver_trips(spark, data_dir))


def payment_type_mix(spark, data_dir):
    return reports.payment_type_mix(lazy_silver_trips(spark, data_dir))


def fare_per_mile_by_rate_code(spark, data_dir):
    return reports.fare_per_mile_by_rate_code(lazy_silver_trips(spark, data_dir))


def vendor_daily_share(spark, data_dir):
    return reports.vendor_daily_share(lazy_silver_trips(spark, data_dir))


def weekday_hour_profile(spark, data_dir):
    return reports.weekday_hour_profile(lazy_silver_trips(spark, data_dir))


def rolling_7day_zone_trips(spark, data_dir):
    return reports.rolling_7day_zone_trips(lazy_silver_trips(spark, data_dir))


def zone_daily_rank(spark, data_dir):
    return reports.zone_daily_rank(lazy_silver_trips(spark, data_dir))


def surcharge_revenue_by_day(spark, data_dir):
    return reports.surcharge_revenue_by_day(lazy_silver_trips(spark, data_dir))


def median_duration_by_zone_pair(spark, data_dir):
    return reports.median_duration_by_zone_pair(lazy_silver_trips(spark, data_dir))


def duration_outliers_by_zone_pair(spark, data_dir):
    return reports.duration_outliers_by_zone_pair(lazy_silver_trips(spark, data_dir))


def trips_under_way_by_hour(spark, data_dir, month: str = "2025-11"):
    return overlaps.trips_under_way_by_hour(lazy_silver_trips(spark, data_dir), month)


def shared_ride_pairs(spark, data_dir, wait_minutes: float = 5.0):
    return overlaps.shared_ride_pairs(lazy_silver_trips(spark, data_dir), wait_minutes)


def fewest_taxis(spark, data_dir, wait_minutes: float = 15.0):
    return taxis.fewest_taxis(lazy_silver_trips(spark, data_dir), wait_minutes)


def approx_fare_quantiles_by_zone(spark, data_dir):
    return reports.approx_fare_quantiles_by_zone(lazy_silver_trips(spark, data_dir))


def approx_top_pickup_zones(spark, data_dir):
    return reports.approx_top_pickup_zones(lazy_silver_trips(spark, data_dir))


# ---------------------------------------------------------------- feed
def _feed(spark, data_dir):
    return RawInputs(data_dir).feed(spark)


def bronze_trip_feed(spark, data_dir):
    """Every feed line landed unchanged in the bronze feed table."""
    wh = new_warehouse(spark, "bronze_trip_feed")
    table = wh.table(spark, "bronze/trip_feed")
    table.write(feedplan.bronze_trip_feed(_feed(spark, data_dir)), mode="evolve")
    return table.read()


def quarantine_feed_lines(spark, data_dir):
    wh = new_warehouse(spark, "quarantine_feed_lines")
    table = wh.table(spark, "bronze/trip_feed_quarantine")
    table.write(feedplan.quarantine_feed_lines(_feed(spark, data_dir)), mode="enforce")
    return table.read()


def silver_trip_feed(spark, data_dir):
    return feedplan.silver_trip_feed(_feed(spark, data_dir))


def feed_schema_drift(spark, data_dir):
    return feedplan.feed_schema_drift(_feed(spark, data_dir))


def late_feed_lines(spark, data_dir, lag_minutes: float = 60.0):
    return feedplan.late_feed_lines(_feed(spark, data_dir), lag_minutes)


def feed_corrections(spark, data_dir):
    return feedplan.feed_corrections(lazy_silver_trips(spark, data_dir),
                                     feedplan.silver_trip_feed(_feed(spark, data_dir)))


def merge_feed_into_silver_trips(spark, data_dir):
    """Store silver trips, upsert the feed into it in place, read it back."""
    wh = new_warehouse(spark, "merge_feed_into_silver_trips")
    layers.refresh_trips(spark, trip_source(data_dir), wh)
    layers.merge_feed_into_silver(spark, wh, feedplan.silver_trip_feed(_feed(spark, data_dir)))
    return _no_audit(wh.silver_trips(spark).read())


def fact_trip_incremental(spark, data_dir):
    """Full refresh, feed merge, then the fact updated for changed trips."""
    wh = _refreshed(spark, data_dir, "fact_trip_incremental")
    layers.merge_feed_into_silver(spark, wh, feedplan.silver_trip_feed(_feed(spark, data_dir)))
    layers.update_fact_trip(spark, wh)
    return wh.fact_trip(spark).read()


def refresh_all_incremental(spark, data_dir):
    """Full refresh, then the daily run: feed and zone changes merged into
    silver, the dimension rebuilt, and the fact updated where trips or zones changed."""
    wh = _refreshed(spark, data_dir, "refresh_all_incremental")
    return layers.refresh_all_incremental(spark, wh, feedplan.silver_trip_feed(_feed(spark, data_dir)),
                                          RawInputs(data_dir).zone_revisions(spark))


def reconcile_layers(spark, data_dir):
    """Full refresh, then every raw trip row accounted for in silver and fact, by pickup date."""
    return layers.reconcile(spark, _refreshed(spark, data_dir, "reconcile_layers"))


# --------------------------------------------------------------- zones
def upsert_zone_revisions(spark, data_dir, as_of: str = "2025-12-01 00:00:00"):
    wh = new_warehouse(spark, "upsert_zone_revisions")
    layers.refresh_locations(spark, zone_source(data_dir), wh)
    return layers.apply_zone_revisions(spark, wh, RawInputs(data_dir).zone_revisions(spark), as_of)


def _history(spark, data_dir):
    return zones.location_history(lazy_silver_locations(spark, data_dir),
                                  RawInputs(data_dir).zone_revisions(spark))


def dim_location_history(spark, data_dir):
    wh = new_warehouse(spark, "dim_location_history")
    table = wh.table(spark, "gold/dim_location_history")
    table.write(_history(spark, data_dir), mode="enforce")
    return table.read()


def trips_with_zone_as_of_pickup(spark, data_dir):
    return zones.trips_with_zone_as_of_pickup(lazy_silver_trips(spark, data_dir),
                                              _history(spark, data_dir))


# ------------------------------------------------------ network, models
def zone_flow_rank(spark, data_dir):
    return network.zone_flow_rank(lazy_silver_trips(spark, data_dir))


def zone_reachability(spark, data_dir, source: int = 132):
    return network.zone_reachability(lazy_silver_trips(spark, data_dir), source)


def zone_flow_communities(spark, data_dir):
    return network.zone_flow_communities(lazy_silver_trips(spark, data_dir))


def fare_estimate(spark, data_dir):
    return models.fare_estimate(lazy_silver_trips(spark, data_dir))


def demand_forecast(spark, data_dir):
    return models.demand_forecast(lazy_silver_trips(spark, data_dir))


# ------------------------------------------------------ single steps
# Each step of the layer builds run alone over the whole raw tables, so a
# step can be inspected or reused by itself.
def scan_parquet(spark, data_dir):
    """Raw trips read by their stored Parquet schema."""
    from layerloom.sources.files import scan_parquet as read
    pin_utc(spark)
    return read(spark, RawInputs(data_dir).path("trip_records"))


def scan_layer_table(spark, data_dir):
    """Raw zones written as a layer table and read back (exact round trip)."""
    from layerloom.sinks.tables import LayerTable
    table = LayerTable(spark, new_run_folder(spark, "scan_layer_table"))
    table.write(RawInputs(data_dir).zones(spark), mode="replace")
    return table.read()


def audit_stamp(spark, data_dir):
    """Raw trips with the three audit columns appended."""
    return stamp_audit(RawInputs(data_dir).trips(spark), specs.TRIP_SOURCE_LABEL)


def audit_strip(spark, data_dir):
    """Silver trips without their audit columns."""
    from layerloom.operators.audit import strip_audit
    return strip_audit(lazy_silver_trips(spark, data_dir))


def conform_trips(spark, data_dir):
    """Raw trips cast and renamed to silver names and types."""
    return conformed_raw_trips(spark, data_dir)


def conform_locations(spark, data_dir):
    """Raw zones cast and renamed to silver names and types."""
    return trips.conform_zones(RawInputs(data_dir).zones(spark))


def project_contract(spark, data_dir):
    """Silver trips in published column order (audit columns dropped)."""
    from layerloom.operators.conform import project
    return project(lazy_silver_trips(spark, data_dir), specs.SILVER_TRIP_COLUMNS)


def filter_valid_trips(spark, data_dir):
    """Conformed trips with a vendor, pickup before dropoff, positive
    distance and non-negative fare and total (NULL operands drop the row)."""
    return conformed_raw_trips(spark, data_dir).filter(specs.TRIP_VALUE_FILTER)


def filter_trip_keys(spark, data_dir):
    """Conformed trips whose five natural-key parts are all present."""
    return conformed_raw_trips(spark, data_dir).filter(specs.TRIP_KEY_FILTER)


def filter_valid_locations(spark, data_dir):
    """Conformed zones with an id, a borough and a zone name."""
    from layerloom.operators.quality import keep_valid
    return keep_valid(trips.conform_zones(RawInputs(data_dir).zones(spark)), specs.ZONE_RULES)


def filter_location_required(spark, data_dir):
    """As filter_valid_locations, and a service zone is required too."""
    from layerloom.operators.quality import keep_valid
    return keep_valid(trips.conform_zones(RawInputs(data_dir).zones(spark)),
                      specs.ZONE_RULES + (specs.ZONE_SERVICE_RULE,))


def fill_trip_charges(spark, data_dir):
    """Conformed trips with NULL or NaN charges set to 0.0."""
    from layerloom.operators.quality import fill_missing
    return fill_missing(conformed_raw_trips(spark, data_dir), specs.TRIP_CHARGE_DEFAULTS)


def fill_service_zone(spark, data_dir):
    """Conformed zones with a missing service zone labelled Unknown."""
    zones = trips.conform_zones(RawInputs(data_dir).zones(spark))
    return zones.withColumn("service_zone",
                            F.coalesce("service_zone", F.lit(specs.ZONE_SERVICE_DEFAULT)))


def dedup_locations(spark, data_dir):
    """Conformed zones, one row per location id (first by borough, zone,
    service zone; NULL ids form one group)."""
    from layerloom.operators.quality import first_per_key
    zones = trips.conform_zones(RawInputs(data_dir).zones(spark))
    return first_per_key(zones, specs.ZONE_KEY, specs.ZONE_SURVIVOR_ORDER)


def derive_trip_duration(spark, data_dir):
    """Natural keys of valid trips with their duration in minutes."""
    from layerloom.functions.times import duration_minutes
    valid = trips.valid_trips(conformed_raw_trips(spark, data_dir))
    return valid.select(*specs.TRIP_KEY, duration_minutes(
        "tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))


def derive_trip_date(spark, data_dir):
    """Natural keys of valid trips with the pickup's calendar date."""
    valid = trips.valid_trips(conformed_raw_trips(spark, data_dir))
    return valid.select(*specs.TRIP_KEY, F.to_date("tpep_pickup_datetime").alias("trip_date"))


def surrogate_location_key(spark, data_dir):
    """Each silver zone id with its hashed key."""
    return lazy_dim_location(spark, data_dir).select("location_id", "location_sk")


def surrogate_trip_key(spark, data_dir):
    """Natural keys of silver trips with the hashed trip key."""
    from layerloom.functions.keys import sha256_key
    silver = lazy_silver_trips(spark, data_dir)
    return silver.select(*specs.TRIP_KEY, sha256_key(*specs.TRIP_SK_PARTS).alias("trip_sk"))


def lookup_pickup_key(spark, data_dir):
    """Natural keys of silver trips with the pickup zone's dimension key."""
    from layerloom.operators.star import broadcast_if_small, lookup_key
    side = broadcast_if_small(lazy_dim_location(spark, data_dir).select("location_id", "location_sk"))
    silver = lazy_silver_trips(spark, data_dir).select(*specs.TRIP_KEY)
    return lookup_key(silver, side, "pu_location_id", "location_id", "location_sk", "pu_location_sk",
                      drop_id=False)


def lookup_dropoff_key(spark, data_dir):
    """Natural keys of silver trips with the dropoff zone's dimension key."""
    from layerloom.operators.star import broadcast_if_small, lookup_key
    side = broadcast_if_small(lazy_dim_location(spark, data_dir).select("location_id", "location_sk"))
    silver = lazy_silver_trips(spark, data_dir).select(*specs.TRIP_KEY)
    return lookup_key(silver, side, "do_location_id", "location_id", "location_sk", "do_location_sk",
                      drop_id=False)


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "DataFrame", "SparkSession", "F", "annotations", "RunClock", "RawInputs", "RawSource",
    "Warehouse", "stamp_audit", "new_run_folder", "pin_utc")]

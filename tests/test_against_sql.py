"""Each query compared with its DuckDB statement over the same raw tables."""

import os

import pytest

from warehouse_data import assert_same_rows, data_dir, duck, rows_of
from layerloom import catalog
from layerloom.plans import duckdb_sql as sql

AUDIT = ("_ingested_date", "_data_source", "_load_timestamp")

CASES = [
    ("dedup_trips", catalog.dedup_trips, sql.DEDUP_TRIPS),
    ("valid_trips_raw", catalog.valid_trips_raw, sql.VALID_TRIPS_RAW),
    ("silver_trips", catalog.silver_trips, sql.SILVER_TRIPS_WITHOUT_AUDIT),
    ("silver_locations", catalog.silver_locations, sql.SILVER_LOCATIONS_WITHOUT_AUDIT),
    ("silver_locations_fill_unknown", catalog.silver_locations_fill_unknown,
     sql.SILVER_LOCATIONS_FILL_UNKNOWN_WITHOUT_AUDIT),
    ("dim_location", catalog.dim_location, sql.DIM_LOCATION),
    ("fact_trip", catalog.fact_trip, sql.FACT_TRIP),
    ("reprocess_trip_date", catalog.reprocess_trip_date, sql.FACT_TRIP_OF_DAY),
    ("trip_rule_rejections", catalog.trip_rule_rejections, sql.TRIP_RULE_REJECTIONS),
    ("silver_trips_quarantine", catalog.silver_trips_quarantine, sql.SILVER_TRIPS_QUARANTINE),
    ("duplicate_trip_keys", catalog.duplicate_trip_keys, sql.DUPLICATE_TRIP_KEYS),
    ("orphan_location_trips", catalog.orphan_location_trips, sql.ORPHAN_LOCATION_TRIPS),
    ("location_key_coverage", catalog.location_key_coverage, sql.LOCATION_KEY_COVERAGE),
    ("trip_sk_collisions", catalog.trip_sk_collisions, sql.TRIP_SK_COLLISIONS),
    ("zone_name_reuse", catalog.zone_name_reuse, sql.ZONE_NAME_REUSE),
    ("zone_lookup_conflicts", catalog.zone_lookup_conflicts, sql.ZONE_LOOKUP_CONFLICTS),
    ("out_of_month_trips", catalog.out_of_month_trips, sql.OUT_OF_MONTH_TRIPS),
    ("total_amount_mismatch", catalog.total_amount_mismatch, sql.TOTAL_AMOUNT_MISMATCH),
    ("revenue_by_pickup_borough", catalog.revenue_by_pickup_borough, sql.REVENUE_BY_PICKUP_BOROUGH),
    ("daily_trip_summary", catalog.daily_trip_summary, sql.DAILY_TRIP_SUMMARY),
    ("top_pickup_zones_by_borough", catalog.top_pickup_zones_by_borough, sql.TOP_PICKUP_ZONES_BY_BOROUGH),
    ("tip_rate_by_borough", catalog.tip_rate_by_borough, sql.TIP_RATE_BY_BOROUGH),
    ("airport_trip_share", catalog.airport_trip_share, sql.AIRPORT_TRIP_SHARE),
    ("hourly_pickup_demand", catalog.hourly_pickup_demand, sql.HOURLY_PICKUP_DEMAND),
    ("zone_pair_flows", catalog.zone_pair_flows, sql.ZONE_PAIR_FLOWS),
    ("payment_type_mix", catalog.payment_type_mix, sql.PAYMENT_TYPE_MIX),
    ("fare_per_mile_by_rate_code", catalog.fare_per_mile_by_rate_code, sql.FARE_PER_MILE_BY_RATE_CODE),
    ("vendor_daily_share", catalog.vendor_daily_share, sql.VENDOR_DAILY_SHARE),
    ("weekday_hour_profile", catalog.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE),
    ("rolling_7day_zone_trips", catalog.rolling_7day_zone_trips, sql.ROLLING_7DAY_ZONE_TRIPS),
    ("zone_daily_rank", catalog.zone_daily_rank, sql.ZONE_DAILY_RANK),
    ("surcharge_revenue_by_day", catalog.surcharge_revenue_by_day, sql.SURCHARGE_REVENUE_BY_DAY),
    ("median_duration_by_zone_pair", catalog.median_duration_by_zone_pair, sql.MEDIAN_DURATION_BY_ZONE_PAIR),
    ("duration_outliers_by_zone_pair", catalog.duration_outliers_by_zone_pair,
     sql.DURATION_OUTLIERS_BY_ZONE_PAIR),
    ("upsert_zone_revisions", catalog.upsert_zone_revisions, sql.UPSERT_ZONE_REVISIONS),
    ("dim_location_history", catalog.dim_location_history, sql.DIM_LOCATION_HISTORY),
    ("trips_with_zone_as_of_pickup", catalog.trips_with_zone_as_of_pickup, sql.TRIPS_WITH_ZONE_AS_OF_PICKUP),
    ("quarantine_feed_lines", catalog.quarantine_feed_lines, sql.QUARANTINE_FEED_LINES),
    ("silver_trip_feed", catalog.silver_trip_feed, sql.SILVER_TRIP_FEED),
    ("late_feed_lines", catalog.late_feed_lines, sql.LATE_FEED_LINES),
    ("feed_corrections", catalog.feed_corrections, sql.FEED_CORRECTIONS),
    ("merge_feed_into_silver_trips", catalog.merge_feed_into_silver_trips, sql.MERGE_FEED_INTO_SILVER_TRIPS),
    ("fact_trip_incremental", catalog.fact_trip_incremental, sql.FACT_TRIP_AFTER_FEED_MERGE),
    ("refresh_all_incremental", catalog.refresh_all_incremental, sql.FACT_TRIP_AFTER_DAILY_REFRESH),
    ("reconcile_layers", catalog.reconcile_layers, sql.RECONCILE_LAYERS),
    ("trips_under_way_by_hour", catalog.trips_under_way_by_hour, sql.TRIPS_UNDER_WAY_BY_HOUR),
    ("scan_parquet", catalog.scan_parquet, sql.SCAN_PARQUET),
    ("scan_layer_table", catalog.scan_layer_table, sql.SCAN_LAYER_TABLE),
    ("audit_strip", catalog.audit_strip, sql.SILVER_TRIPS_WITHOUT_AUDIT),
    ("project_contract", catalog.project_contract, sql.SILVER_TRIPS_WITHOUT_AUDIT),
    ("conform_trips", catalog.conform_trips, sql.CONFORM_TRIPS),
    ("conform_locations", catalog.conform_locations, sql.CONFORM_LOCATIONS),
    ("filter_valid_trips", catalog.filter_valid_trips, sql.FILTER_VALID_TRIPS),
    ("filter_trip_keys", catalog.filter_trip_keys, sql.FILTER_TRIP_KEYS),
    ("filter_valid_locations", catalog.filter_valid_locations, sql.FILTER_VALID_LOCATIONS),
    ("filter_location_required", catalog.filter_location_required, sql.FILTER_LOCATION_REQUIRED),
    ("fill_trip_charges", catalog.fill_trip_charges, sql.FILL_TRIP_CHARGES),
    ("fill_service_zone", catalog.fill_service_zone, sql.FILL_SERVICE_ZONE),
    ("dedup_locations", catalog.dedup_locations, sql.DEDUP_LOCATIONS),
    ("derive_trip_duration", catalog.derive_trip_duration, sql.DERIVE_TRIP_DURATION),
    ("derive_trip_date", catalog.derive_trip_date, sql.DERIVE_TRIP_DATE),
    ("surrogate_location_key", catalog.surrogate_location_key, sql.SURROGATE_LOCATION_KEY),
    ("surrogate_trip_key", catalog.surrogate_trip_key, sql.SURROGATE_TRIP_KEY),
    ("lookup_pickup_key", catalog.lookup_pickup_key, sql.LOOKUP_PICKUP_KEY),
    ("lookup_dropoff_key", catalog.lookup_dropoff_key, sql.LOOKUP_DROPOFF_KEY),
]


def _folders():
    return [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("sf", _folders())
@pytest.mark.parametrize("name,run,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf, name, run, statement):
    df = run(spark, data_dir(sf))
    df = df.drop(*[c for c in AUDIT if c in df.columns])
    names, expected = duck(statement, sf)
    assert df.columns == names
    assert_same_rows(rows_of(df), expected)

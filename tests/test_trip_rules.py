"""Silver trip rules on small hand-built rows, including odd ones."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from layerloom.functions.keys import sha256_key
from layerloom.operators.audit import RunClock, stamp_audit
from layerloom.plans import specs, trips

RAW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, cbd_congestion_fee double")

BASE = dict(VendorID=1, tpep_pickup_datetime=datetime(2025, 11, 1, 8, 0, 0),
            tpep_dropoff_datetime=datetime(2025, 11, 1, 8, 10, 30), passenger_count=1,
            trip_distance=2.5, RatecodeID=1, store_and_fwd_flag="N", PULocationID=1, DOLocationID=2,
            payment_type=1, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
            improvement_surcharge=1.0, total_amount=15.0, congestion_surcharge=2.5, Airport_fee=0.0,
            cbd_congestion_fee=0.75)


def raw(spark, *changes):
    cols = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    rows = [tuple({**BASE, **ch}[c] for c in cols) for ch in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def silver(spark, *changes):
    clock = RunClock(datetime(2025, 12, 1))
    return trips.silver_trips(stamp_audit(raw(spark, *changes), "test", clock))


def test_base_trip_kept_with_derived_columns_and_hash(spark):
    rows = silver(spark, {}).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.trip_duration == 10.5
    assert str(r.trip_date) == "2025-11-01"
    fact = trips.fact_trip(silver(spark, {}), trips.dim_location(spark.createDataFrame(
        [Row(location_id=1, borough="B", zone="Z", service_zone="S")])))
    f = fact.collect()[0]
    assert f.trip_sk == "9a077d677e14c94aab218e418a360a045f8281ecd080b1f78a3af225c5f5a185"
    assert f.pu_location_sk == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert f.do_location_sk is None


@pytest.mark.parametrize("change", [
    {"tpep_dropoff_datetime": datetime(2025, 11, 1, 8, 0, 0)},
    {"tpep_dropoff_datetime": datetime(2025, 11, 1, 7, 0, 0)},
    {"trip_distance": 0.0}, {"trip_distance": -1.0}, {"trip_distance": None},
    {"fare_amount": -1.0}, {"fare_amount": None}, {"total_amount": -0.01}, {"total_amount": None},
    {"VendorID": None}, {"tpep_pickup_datetime": None}, {"tpep_dropoff_datetime": None},
    {"PULocationID": None}, {"DOLocationID": None},
])
def test_invalid_rows_dropped(spark, change):
    assert silver(spark, change).count() == 0


def test_zero_amounts_negative_tip_and_missing_counts_kept(spark):
    rows = silver(spark, {"fare_amount": 0.0, "total_amount": 0.0, "tip_amount": -1.0,
                          "passenger_count": None}).collect()
    assert len(rows) == 1 and rows[0].tip_amount == -1.0 and rows[0].passenger_count is None


@pytest.mark.parametrize("charge", ["extra", "mta_tax", "tip_amount", "tolls_amount",
                                    "improvement_surcharge", "congestion_surcharge", "Airport_fee",
                                    "cbd_congestion_fee"])
@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_charges_default_to_zero(spark, charge, missing):
    r = silver(spark, {charge: missing}).collect()[0]
    assert r[charge.lower() if charge == "Airport_fee" else charge] == 0.0


def test_nan_distance_kept(spark):
    r = silver(spark, {"trip_distance": float("nan")}).collect()
    assert len(r) == 1


def test_survivor_is_first_by_other_columns(spark):
    r = silver(spark, {"fare_amount": 11.0}, {"fare_amount": 10.0}).collect()
    assert [x.fare_amount for x in r] == [10.0]


def test_valid_row_survives_invalid_twin(spark):
    r = silver(spark, {"trip_distance": 0.0}, {"trip_distance": 2.5}).collect()
    assert [x.trip_distance for x in r] == [2.5]


def test_nulls_sort_last_and_nan_above_numbers(spark):
    r = silver(spark, {"passenger_count": None}, {"passenger_count": 3}).collect()
    assert [x.passenger_count for x in r] == [3]
    r = silver(spark, {"trip_distance": float("nan")}, {"trip_distance": 9.0}).collect()
    assert [x.trip_distance for x in r] == [9.0]


def test_trips_differing_only_in_zones_share_trip_key(spark):
    s = silver(spark, {"PULocationID": 1}, {"PULocationID": 5})
    dim = spark.createDataFrame([Row(location_id=1, borough="B", zone="Z", service_zone="S")])
    f = trips.fact_trip(s, trips.dim_location(dim)).collect()
    assert len(f) == 2 and len({x.trip_sk for x in f}) == 1


def test_midnight_crossing_and_subsecond_and_dst_day(spark):
    r = silver(spark, {"tpep_pickup_datetime": datetime(2025, 11, 1, 23, 55),
                       "tpep_dropoff_datetime": datetime(2025, 11, 2, 0, 5)}).collect()[0]
    assert r.trip_duration == 10.0 and str(r.trip_date) == "2025-11-01"
    r = silver(spark, {"tpep_pickup_datetime": datetime(2025, 11, 1, 8, 0, 0, 100000),
                       "tpep_dropoff_datetime": datetime(2025, 11, 1, 8, 0, 0, 900000)}).collect()[0]
    assert r.trip_duration == 0.0
    r = silver(spark, {"tpep_pickup_datetime": datetime(2025, 11, 2, 1, 50),
                       "tpep_dropoff_datetime": datetime(2025, 11, 2, 2, 10)}).collect()[0]
    assert r.trip_duration == 20.0


def test_duration_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = silver(spark, {"tpep_pickup_datetime": datetime(2025, 11, 2, 1, 50),
                            "tpep_dropoff_datetime": datetime(2025, 11, 2, 2, 10)})
        assert df.collect()[0].trip_duration == 20.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fractional_time_text_in_hash(spark):
    df = spark.createDataFrame([("1", datetime(2025, 11, 1, 8, 10, 0, 500000))], "v string, t timestamp_ntz")
    text = df.select(sha256_key("v", "t").alias("k"), df.t.cast("string").alias("s")).collect()[0]
    assert text.s == "2025-11-01 08:10:00.5"


def test_unknown_zone_id_gives_null_key(spark):
    s = silver(spark, {"PULocationID": 999})
    dim = spark.createDataFrame([Row(location_id=1, borough="B", zone="Z", service_zone="S")])
    f = trips.fact_trip(s, trips.dim_location(dim)).collect()
    assert len(f) == 1 and f[0].pu_location_sk is None


def test_empty_input_gives_empty_tables_with_full_schema(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    s = trips.silver_trips(stamp_audit(empty, "x"))
    assert s.count() == 0
    assert tuple(s.columns) == specs.SILVER_TRIP_TABLE_COLUMNS


def test_zone_rules(spark):
    zones = spark.createDataFrame([
        (1, "Queens", "A", "Boro Zone"), (1, "Queens", "B", "Boro Zone"),
        (2, "N/A", "Unknown", "N/A"), (3, "Bronx", "C", None), (None, "X", "Y", "Z")],
        "LocationID int, Borough string, Zone string, service_zone string")
    got = {r.location_id: r for r in trips.silver_locations(zones).collect()}
    assert set(got) == {1, 2} and got[1].zone == "A" and got[2].borough == "N/A"
    filled = {r.location_id: r for r in trips.silver_locations(zones, fill_unknown=True).collect()}
    assert filled[3].service_zone == "Unknown"

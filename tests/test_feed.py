"""Feed lines: classification, field parsing, latest-version pick, merges."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from warehouse_data import data_dir
from layerloom.plans import feed as feedplan

FEED_SCHEMA = "feed_offset bigint, received_at timestamp_ntz, payload string"
T = datetime(2025, 11, 3, 9, 0)


def trip(**kw):
    base = {"VendorID": 2, "tpep_pickup_datetime": "2025-11-03 08:12:01",
            "tpep_dropoff_datetime": "2025-11-03 08:30:00", "trip_distance": 2.0,
            "PULocationID": 10, "DOLocationID": 20, "fare_amount": 12.0, "total_amount": 15.0}
    base.update(kw)
    return json.dumps(base)


def lines(spark, payloads):
    return spark.createDataFrame([(i, T, p) for i, p in enumerate(payloads)], FEED_SCHEMA)


def test_line_classification(spark):
    # Made-up feed lines for the test, including broken ones.
    payloads = ["", "   ", "null", "[1, 2]", '{"a": 1', "{}", "  " + trip() + "  ", "42", "not json"]
    q = {r.feed_offset: r.reason for r in feedplan.quarantine_feed_lines(lines(spark, payloads)).collect()}
    assert q == {0: "empty", 1: "empty", 2: "not_object", 3: "not_object", 4: "not_json",
                 7: "not_object", 8: "not_json"}
    b = {r.feed_offset: r._corrupt_record for r in feedplan.bronze_trip_feed(lines(spark, payloads)).collect()}
    assert b[5] is None and b[6] is None and b[4] == '{"a": 1'


def test_fields_numbers_as_text_and_bad_values(spark):
    payloads = [trip(PULocationID="abc"), trip(PULocationID="  "), trip(PULocationID="N/A"),
                trip(fare_amount="12.5", passenger_count="3"),
                trip(tpep_pickup_datetime="2025-11-03T08:12:01.250")]
    rows = {r.feed_offset: r for r in feedplan.feed_trips(lines(spark, payloads)).collect()}
    assert rows[0].pu_location_id is None and rows[1].pu_location_id is None and rows[2].pu_location_id is None
    assert rows[3].fare_amount == 12.5 and rows[3].passenger_count == 3
    assert rows[4].tpep_pickup_datetime == datetime(2025, 11, 3, 8, 12, 1, 250000)
    assert rows[3].vendor_id == "2"


def test_latest_valid_line_per_key_wins(spark):
    payloads = [trip(fare_amount=10.0), trip(fare_amount=11.0), trip(fare_amount=-5.0)]
    rows = feedplan.silver_trip_feed(lines(spark, payloads)).collect()
    assert len(rows) == 1 and rows[0].fare_amount == 11.0 and rows[0].feed_offset == 1


def test_merge_replaces_and_inserts_and_is_idempotent(spark):
    a = feedplan.silver_trip_feed(lines(spark, [trip(fare_amount=10.0), trip(PULocationID=11)]))
    b = feedplan.silver_trip_feed(lines(spark, [trip(fare_amount=20.0), trip(PULocationID=12)]))
    cols = [c for c in a.columns if c not in ("feed_offset", "received_at")]
    once = feedplan.merge_into_silver(a.select(*cols), b)
    twice = feedplan.merge_into_silver(once, b)
    got = sorted((r.pu_location_id, r.fare_amount) for r in twice.collect())
    assert got == [(10, 20.0), (11, 12.0), (12, 12.0)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_schema_drift_counts_types(spark):
    payloads = ['{"a": 1, "b": "x"}', '{"a": "1", "b": null}', '{"a": 2.5}', "[1]"]
    rows = {r.field: r for r in feedplan.feed_schema_drift(lines(spark, payloads)).collect()}
    assert (rows["a"].lines, rows["a"].text_lines, rows["a"].number_lines) == (3, 1, 2)
    assert (rows["b"].lines, rows["b"].null_lines, rows["b"].first_offset) == (2, 1, 0)


def test_late_lines_lag(spark):
    df = spark.createDataFrame([(0, datetime(2025, 11, 3, 10, 30, 0, 500000), trip())], FEED_SCHEMA)
    r = feedplan.late_feed_lines(df).collect()
    assert len(r) == 1 and abs(r[0].lag_minutes - (120.0 + 0.5 / 60)) < 1e-9


def test_feed_on_test_tables_keeps_every_line(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/trip_feed.parquet")
    bronze = feedplan.bronze_trip_feed(raw)
    assert bronze.count() == raw.count()
    bad = feedplan.quarantine_feed_lines(raw).count()
    assert bronze.filter(F.col("_corrupt_record").isNotNull()).count() == bad


def test_only_one_object_on_a_line(spark):
    from layerloom.sources.feed import line_problem, object_fields
    lines = {'{"a":1}': None, ' {"a":1}\n': None, '{"a":1} xyz': "not_json", '{"a":1}{"a":2}': "not_json",
             '{"a":1},{"a":2}': "not_json", '{"a":1},"b":2': "not_json", '{"a":1,"a":2}': "not_json", "[1]": "not_object",
             "": "empty", '{"a":1}]': "not_json", '{"a":1}}': "not_json"}
    df = spark.createDataFrame([(line,) for line in lines], "payload string")
    assert {r.payload: r.p for r in df.select("payload", line_problem("payload").alias("p")).collect()} == lines
    assert [r.a for r in object_fields(df, "payload", ["a"]).collect()] == ["1", "1"]


def test_only_plain_numbers_and_times_are_read(spark):
    from pyspark.sql import functions as F

    from layerloom.operators.conform import convert
    # Made-up texts: casts alone would take the first row of each for a value.
    texts = {"double": (["12d", "0x1p3", "abc", "N/A", "", "1,5", "1 2", "NaN"],
                        {"12": 12.0, " 1.50 ": 1.5, "-3.": -3.0, ".5": 0.5, "+1e2": 100.0}),
             "timestamp_ntz": (["2025-11-01T08:00:00+05:00", "2025-11-01 08:00:00Z", "2025", "2025-11-01", "08:00:00", "2025-13-01 00:00:00"],
                               {"2025-11-01 08:00:00": "2025-11-01 08:00:00", "2025-11-01T08:00:00.25": "2025-11-01 08:00:00.25"})}
    for kind, (other, read) in texts.items():
        df = spark.createDataFrame([(t,) for t in [*other, *read]], "t string")
        found = {r.t: r.v for r in df.select("t", convert(F.col("t"), df.schema["t"].dataType, kind).cast("string").alias("v")).collect()}
        assert found == {t: None for t in other} | {t: str(v) for t, v in read.items()}

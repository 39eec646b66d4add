"""Streaming jobs on small feed files the test writes, with a restart."""

import glob
import json
import os
from datetime import datetime

from layerloom.sinks.tables import LayerTable
from layerloom.streaming import jobs

T = datetime(2025, 11, 3, 9, 0)


def _trip(fare, pu=10, pickup="08:12:01"):
    return json.dumps({"VendorID": 2, "tpep_pickup_datetime": f"2025-11-03 {pickup}",
                       "tpep_dropoff_datetime": "2025-11-03 12:30:00", "trip_distance": 2.0,
                       "PULocationID": pu, "DOLocationID": 20, "fare_amount": fare, "total_amount": fare + 3})


def _write(spark, folder, name, rows):
    df = spark.createDataFrame(rows, jobs.FEED_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/staging-{name}")
    part = glob.glob(f"{folder}/staging-{name}/*.parquet")[0]
    os.makedirs(f"{folder}/stream", exist_ok=True)
    os.replace(part, f"{folder}/stream/{name}.parquet")


def test_first_arrivals_across_a_restart(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up feed lines for the test; line 1 is invalid (negative fare).
    _write(spark, folder, "a", [(0, T, _trip(10.0)), (1, T, _trip(-1.0, pu=11)), (2, T, _trip(11.0))])

    def run():
        jobs.first_arrivals(jobs.read_stream(spark, f"{folder}/stream", jobs.FEED_SCHEMA),
                            f"{folder}/out", f"{folder}/_ckpt")

    run()
    _write(spark, folder, "b", [(3, T, _trip(12.0)), (4, T, _trip(5.0, pu=11)), (5, T, "not json")])
    run()
    got = sorted((r.pu_location_id, r.fare_amount, r.feed_offset)
                 for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [(10, 10.0, 0), (11, 5.0, 4)]


def test_hourly_counts_replace_table_and_skip_replays(spark, tmp_path):
    folder = str(tmp_path)
    table = LayerTable(spark, f"{folder}/hourly")
    _write(spark, folder, "a", [(0, T, _trip(10.0)), (1, T, _trip(10.0))])

    def run():
        jobs.hourly_feed_counts(jobs.read_stream(spark, f"{folder}/stream", jobs.FEED_SCHEMA),
                                table, f"{folder}/_ckpt")

    run()
    _write(spark, folder, "b", [(2, T, _trip(1.0))])
    run()
    rows = table.read().collect()
    assert [(r.lines, float(r.revenue)) for r in rows] == [(3, 13.0 + 13.0 + 4.0)]
    key = jobs._batch_key(spark, f"{folder}/_ckpt")
    done = int(table.metadata(key))
    assert not jobs._once_per_batch(table, key, done) and jobs._once_per_batch(table, key, done + 1)
    assert jobs._once_per_batch(table, f"{jobs.BATCH_KEY}:another stream", 0)


def test_bronze_to_silver_later_row_replaces_survivor(spark, tmp_path):
    from layerloom.operators.audit import RunClock, stamp_audit
    from test_trip_rules import raw
    folder = str(tmp_path)
    clock = RunClock(datetime(2025, 12, 1))
    first = stamp_audit(raw(spark, {"fare_amount": 11.0}, {"PULocationID": 7, "extra": None}), "t", clock)
    later = stamp_audit(raw(spark, {"fare_amount": 10.0}, {"PULocationID": 7, "extra": 0.25}), "t", clock)
    for name, df in (("a", first), ("b", later)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{name}")
        part = glob.glob(f"{folder}/staging-{name}/*.parquet")[0]
        os.makedirs(f"{folder}/stream", exist_ok=True)
        os.replace(part, f"{folder}/stream/{name}.parquet")
        table = LayerTable(spark, f"{folder}/silver")
        jobs.bronze_to_silver(jobs.read_stream(spark, f"{folder}/stream", first.schema), table,
                              f"{folder}/_ckpt")
    got = sorted((r.pu_location_id, r.fare_amount, r.extra) for r in table.read().collect())
    # Zone 1: fare 10 sorts before 11.  Zone 7: extra 0.25 sorts before NULL,
    # although NULL becomes 0.0 once defaulted.
    assert got == [(1, 10.0, 0.5), (7, 10.0, 0.25)]


def test_two_streams_into_one_silver_table(spark, tmp_path):
    from layerloom.plans.layers import Warehouse
    from layerloom.plans import trips
    from test_trip_rules import raw
    folder, wh = str(tmp_path), Warehouse(f"{tmp_path}/wh")
    from layerloom.operators.audit import RunClock, stamp_audit
    stored = trips.silver_trips(stamp_audit(raw(spark, {}), "t", RunClock(T)))
    wh.silver_trips(spark).write(stored, partition_by=["trip_date"])
    for name, zone in (("one", 31), ("two", 32)):
        _write(spark, f"{folder}/{name}", "a", [(0, T, _trip(10.0, pu=zone))])

    def run(name):
        jobs.upsert_feed_into_silver(jobs.read_stream(spark, f"{folder}/{name}/stream", jobs.FEED_SCHEMA), wh,
                                     f"{folder}/{name}/_ckpt")

    run("one")
    run("two")
    zones = sorted(r.pu_location_id for r in wh.silver_trips(spark).read().collect())
    assert zones[-2:] == [31, 32] and len(zones) == stored.count() + 2
    _write(spark, f"{folder}/one", "b", [(1, T, _trip(12.0, pu=33))])
    run("one")
    assert len(wh.silver_trips(spark).read().collect()) == stored.count() + 3


def test_windows_close_an_hour_behind_the_latest_pickup(spark, tmp_path):
    folder = str(tmp_path)

    def run():
        jobs.windowed_feed_counts(jobs.read_stream(spark, f"{folder}/stream", jobs.FEED_SCHEMA),
                                  f"{folder}/out", f"{folder}/_ckpt")

    # Made-up feed lines: the one at 10:00 closes the windows that end by 9:00.
    _write(spark, folder, "a", [(i, T, _trip(9.0, pickup=t)) for i, t in enumerate(("08:05:00", "08:14:59", "08:15:00"))])
    _write(spark, folder, "b", [(3, T, _trip(9.0, pickup="10:00:00"))])
    run()
    _write(spark, folder, "c", [(4, T, _trip(9.0, pickup="08:10:00")), (5, T, _trip(9.0, pickup="10:01:00"))])
    run()
    got = sorted((str(r.window_start)[11:], str(r.window_end)[11:], r.trips)
                 for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [("08:00:00", "08:15:00", 2), ("08:15:00", "08:30:00", 1)]


def test_silver_stream_keeps_no_trips_in_memory_and_knows_missing_charges_again(spark, tmp_path):
    from layerloom.operators.audit import stamp_audit
    from test_trip_rules import raw
    # Made-up trips: of the second trip's versions, that with a missing charge comes first, then NaN, then 0.25.
    for name, extra in (("a", None), ("b", float("nan")), ("c", 0.25)):
        rows = stamp_audit(raw(spark, {"extra": extra}), "t")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/stream")
        table = LayerTable(spark, f"{tmp_path}/silver")
        jobs.bronze_to_silver(jobs.read_stream(spark, f"{tmp_path}/stream", rows.schema, None), table, f"{tmp_path}/_ckpt")
        row, = table.read().collect()
        assert (row.extra, row._defaulted) == {"a": (0.0, 2), "b": (0.0, 1), "c": (0.25, 0)}[name]
    assert not os.path.exists(f"{tmp_path}/_ckpt/state")


def test_smallest_offsets_of_a_share_of_lines():
    import pyarrow as pa
    from layerloom.plans import specs
    # Made-up lines of two trips, out of order and in two batches.
    lines = [(k, o) for k, o in ((1, 7), (2, 5), (1, 3), (2, 9), (1, 4))]
    batch = lambda part: pa.record_batch({**{c: [k for k, _ in part] for c in specs.TRIP_KEY}, "feed_offset": [o for _, o in part]})
    out = pa.Table.from_batches(jobs._smallest_offsets(iter([batch(lines[:2]), batch(lines[2:])])))
    assert sorted(out["feed_offset"].to_pylist()) == [3, 5]

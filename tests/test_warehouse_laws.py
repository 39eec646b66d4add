"""Properties of the warehouse: laws between tables, determinism, skew,
and that date-level rewrites touch only their own folders."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from warehouse_data import data_dir
from layerloom import catalog
from layerloom.operators.audit import stamp_audit
from layerloom.plans import layers, specs, trips
from test_trip_rules import raw

SF = "sf0.01"


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_refresh_laws(spark):
    wh = catalog.new_warehouse(spark, "laws")
    fact = layers.refresh_all(spark, catalog.trip_source(data_dir(SF)), catalog.zone_source(data_dir(SF)), wh)
    silver = wh.silver_trips(spark).read()
    dim = wh.dim_location(spark).read()
    assert fact.count() == silver.count()
    assert silver.groupBy(*specs.TRIP_KEY).count().filter("count > 1").count() == 0
    for role in ("pu_location_sk", "do_location_sk"):
        orphans = fact.filter(F.col(role).isNotNull()).join(dim, fact[role] == dim["location_sk"], "left_anti")
        assert orphans.count() == 0


def test_silver_independent_of_input_partitioning(spark):
    raw_df = spark.read.parquet(f"{data_dir(SF)}/trip_records.parquet")
    a = trips.silver_trips(stamp_audit(raw_df, "x")).drop("_load_timestamp", "_ingested_date")
    b = trips.silver_trips(stamp_audit(raw_df.repartition(13), "x")).drop("_load_timestamp", "_ingested_date")
    assert _rows(a) == _rows(b)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up skewed input for the test: one natural key repeated 3000 times
    # with different fares, among 6000 distinct trips.
    base = datetime(2025, 11, 5, 7, 0)
    hot = [{"fare_amount": 50.0 + (i % 997), "total_amount": 60.0 + i} for i in range(3000)]
    cold = [{"tpep_pickup_datetime": base + timedelta(minutes=i),
             "tpep_dropoff_datetime": base + timedelta(minutes=i, seconds=90)} for i in range(6000)]
    df = raw(spark, *hot, *cold).repartition(16)
    out = trips.silver_trips(stamp_audit(df, "x"))
    assert out.count() == 6001
    hot_row = out.filter(F.col("tpep_pickup_datetime") == datetime(2025, 11, 1, 8, 0)).collect()
    assert len(hot_row) == 1 and hot_row[0].fare_amount == 50.0 and hot_row[0].total_amount == 60.0


def test_hot_zone_report_counts_all_rows(spark):
    # Made-up skewed input: a third of the trips start in zone 132.
    base = datetime(2025, 11, 5, 7, 0)
    rows = [{"tpep_pickup_datetime": base + timedelta(minutes=i),
             "tpep_dropoff_datetime": base + timedelta(minutes=i, seconds=90),
             "PULocationID": 132 if i % 3 == 0 else 1 + i % 50} for i in range(3000)]
    silver = trips.silver_trips(stamp_audit(raw(spark, *rows), "x"))
    from layerloom.plans import reports
    got = {r.pu_location_id: r.trips for r in reports.zone_pair_flows(silver).groupBy("pu_location_id")
           .agg(F.sum("trips").alias("trips")).collect()}
    assert got[132] == 1000 and sum(got.values()) == 3000


def test_fact_by_date_folders_prunes_and_holds_own_dates(spark):
    wh = catalog.new_warehouse(spark, "folders")
    layers.refresh_all(spark, catalog.trip_source(data_dir(SF)), catalog.zone_source(data_dir(SF)), wh)
    table = wh.fact_trip(spark)
    day = F.lit("2025-11-12").cast("date")
    picked = table.read().filter(F.col("trip_date") == day)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_date" in plan
    assert picked.count() == table.read().filter(F.col("trip_date") == day).count() > 0
    folder = table.data_path().replace("file:", "")
    for name in os.listdir(folder):
        if name.startswith("trip_date="):
            d = name.split("=", 1)[1]
            df = spark.read.parquet(f"{folder}/{name}")
            assert df.count() > 0
            assert d != "__HIVE_DEFAULT_PARTITION__"


def test_reprocess_rewrites_only_its_date(spark):
    wh = catalog.new_warehouse(spark, "reprocess")
    layers.refresh_all(spark, catalog.trip_source(data_dir(SF)), catalog.zone_source(data_dir(SF)), wh)
    folder = wh.fact_trip(spark).data_path().replace("file:", "")

    def stamps():
        out = {}
        for name in os.listdir(folder):
            if name.startswith("trip_date="):
                p = os.path.join(folder, name)
                out[name] = sorted((f, os.path.getmtime(os.path.join(p, f))) for f in os.listdir(p))
        return out

    before = stamps()
    expected = _rows(wh.fact_trip(spark).read().filter(F.col("trip_date") == F.lit("2025-11-15").cast("date")))
    got = layers.reprocess_trip_date(spark, wh, "2025-11-15")
    after = stamps()
    assert _rows(got) == expected
    changed = {k for k in before if before[k] != after.get(k)}
    assert changed == {"trip_date=2025-11-15"}


def test_zone_revisions_rerun_changes_nothing(spark):
    wh = catalog.new_warehouse(spark, "zone_rerun")
    layers.refresh_locations(spark, catalog.zone_source(data_dir(SF)), wh)
    revisions = spark.read.parquet(f"{data_dir(SF)}/zone_revisions.parquet")
    once = _rows(layers.apply_zone_revisions(spark, wh, revisions))
    stored = _rows(wh.silver_locations(spark).read())
    twice = _rows(layers.apply_zone_revisions(spark, wh, revisions))
    assert once == twice
    assert stored == _rows(wh.silver_locations(spark).read())


def test_bronze_is_an_exact_copy_plus_audit(spark):
    for sf in (SF, "odd"):
        if not os.path.isdir(data_dir(sf)):
            continue
        raw_trips = spark.read.parquet(f"{data_dir(sf)}/trip_records.parquet")
        bronze = catalog.bronze_trips(spark, data_dir(sf))
        assert bronze.columns == raw_trips.columns + ["_ingested_date", "_data_source", "_load_timestamp"]
        assert _rows(bronze.select(*raw_trips.columns)) == _rows(raw_trips)
        assert bronze.select("_load_timestamp", "_data_source").distinct().count() == 1
        raw_feed = spark.read.parquet(f"{data_dir(sf)}/trip_feed.parquet")
        feed = catalog.bronze_trip_feed(spark, data_dir(sf))
        assert _rows(feed.select(*raw_feed.columns)) == _rows(raw_feed)

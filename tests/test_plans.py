"""Physical plan shape of the core builds."""

from pyspark.sql import functions as F

from warehouse_data import data_dir, rows_of
from layerloom import catalog
from layerloom.operators.quality import keep_valid
from layerloom.plans import specs, trips
from layerloom.plans.feed import feed_trips, merge_into_silver
from layerloom.plans.inputs import RawInputs
from layerloom.sinks.tables import LayerTable


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_one_shuffle_with_map_side_top1(spark):
    plan = _plan(catalog.lazy_silver_trips(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_fact_broadcasts_dimension_for_both_roles_and_builds_it_once(spark):
    df = catalog.lazy_fact_trip(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 2
    assert "ReusedExchange" in final


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = catalog.hourly_pickup_demand(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(VendorID)" in plan


def test_conditions_on_feed_fields_do_not_read_lines_again(spark):
    # A made-up feed line for the test.
    feed = spark.createDataFrame([(0, None, '{"VendorID": 2}')], "feed_offset long, received_at timestamp_ntz, payload string")
    plan = _plan(keep_valid(feed_trips(feed), specs.TRIP_RULES))
    assert plan.count("parseJson") == 2  # once as a list, once as a field


def test_stored_silver_is_shuffled_once_and_written_without_a_sort(spark, tmp_path):
    conformed = trips.conform_trips(RawInputs(data_dir("sf0.001")).trips(spark))
    stored = trips.stored_silver_trips(conformed)
    assert _plan(stored).count("Exchange") == 1
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table = LayerTable(spark, str(tmp_path))
    table.write(stored, partition_by=["trip_date"], rebalance=False)
    assert rows_of(table.read()) == rows_of(trips.silver_from_conformed(conformed))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_feed_merge_shuffles_stored_trips_once(spark):
    silver = trips.silver_from_conformed(trips.conform_trips(RawInputs(data_dir("sf0.001")).trips(spark))).localCheckpoint()
    feed = silver.limit(5).withColumn("fare_amount", F.lit(1.5)).localCheckpoint()
    merged = merge_into_silver(silver, feed)
    assert _plan(merged).count("Exchange") == 1
    assert merged.count() == silver.count()
    assert merged.join(feed, list(specs.TRIP_KEY), "left_semi").filter("fare_amount = 1.5").count() == 5

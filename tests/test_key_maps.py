"""Rows ruled out by a map of keys, and the updates that rely on it."""

from pyspark.sql import functions as F

from layerloom.config import ensure_checkpoint_dir
from layerloom.operators.key_maps import split_by_keys
from layerloom.plans import specs, trips
from layerloom.plans.inputs import RawInputs
from warehouse_data import data_dir, rows_of


def test_a_map_of_keys_splits_rows_without_shuffling_them(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.col("id").cast("string").alias("b"))
    keys = rows.where("a % 100 = 0 OR a IS NULL").localCheckpoint()
    near, far = split_by_keys(rows, keys, ["a", "b"])
    assert rows_of(near.unionByName(far)) == rows_of(rows)
    assert near.intersect(keys).count() == keys.count() == 200
    assert far.count() > 19_000
    plan = far._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert split_by_keys(rows, keys.limit(0), ["a", "b"])[1].count() == 20_000


def test_trips_that_swap_a_missing_value_have_changed(spark):
    ensure_checkpoint_dir(spark)
    silver = trips.silver_from_conformed(trips.conform_trips(RawInputs(data_dir("sf0.001")).trips(spark))).limit(50)
    one = silver.limit(1).withColumns({"passenger_count": F.lit(None).cast("int"), "rate_code_id": F.lit(1)}).localCheckpoint()
    others = silver.join(one, list(specs.TRIP_KEY), "left_anti").localCheckpoint()
    swapped = one.withColumns({"passenger_count": F.lit(1), "rate_code_id": F.lit(None).cast("int")})
    changed = trips.changed_trips(others.unionByName(one), others.unionByName(swapped))
    assert rows_of(changed.distinct()) == rows_of(one.select(*specs.TRIP_KEY))
    assert trips.changed_trips(others, others).count() == 0

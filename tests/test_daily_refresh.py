"""The daily run against a full rebuild, also after stops and repeats."""

import pytest
from pyspark.sql import functions as F

from layerloom import catalog
from layerloom.operators.audit import strip_audit
from layerloom.plans import feed, layers, trips
from layerloom.plans.inputs import RawInputs
from layerloom.plans.reconcile import LayersDisagree
from warehouse_data import data_dir, rows_of

SF = "sf0.001"


@pytest.fixture
def wh(spark):
    return catalog._refreshed(spark, data_dir(SF), "daily-refresh")


def expected_fact(spark, wh):
    """The fact rules over the stored tables."""
    return rows_of(trips.fact_trip(wh.silver_trips(spark).read(), wh.dim_location(spark).read()))


def stored_rows(spark, wh):
    return [rows_of(strip_audit(t.read())) for t in (wh.silver_trips(spark), wh.silver_locations(spark),
                                                     wh.dim_location(spark), wh.fact_trip(spark))]


def daily(spark, wh, on_step=None):
    raw = RawInputs(data_dir(SF))
    return layers.refresh_all_incremental(spark, wh, feed.silver_trip_feed(raw.feed(spark)), raw.zone_revisions(spark),
                                          on_step=on_step)


@pytest.mark.parametrize("stop_at", ["silver_locations", "dim_location", "fact_trip"])
def test_a_stopped_run_is_made_good_by_the_next(spark, wh, stop_at):
    before = rows_of(wh.fact_trip(spark).read())

    def stop(step):
        if step == stop_at:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        daily(spark, wh, stop)
    assert rows_of(wh.fact_trip(spark).read()) == before
    fact = rows_of(daily(spark, wh))
    assert fact == expected_fact(spark, wh) != before
    stored = stored_rows(spark, wh)
    daily(spark, wh)
    assert stored_rows(spark, wh) == stored


def test_zone_changes_reach_trips_stored_before(spark, wh):
    silver, dim = wh.silver_trips(spark), wh.silver_locations(spark)
    busiest = silver.read().groupBy("pu_location_id").count().orderBy(F.desc("count")).first()[0]
    zones = dim.read()
    # Made-up changes for the test: the busiest zone goes, and one that trips use without a dimension row is added.
    unknown = silver.read().join(zones, F.col("pu_location_id") == F.col("location_id"), "left_anti").first().pu_location_id
    added = zones.limit(1).withColumn("location_id", F.lit(unknown))
    dim.write(zones.where(F.col("location_id") != busiest).unionByName(added).checkpoint())
    layers.build_dim_location(spark, wh)
    layers.update_fact_trip(spark, wh)
    fact = wh.fact_trip(spark).read()
    assert rows_of(fact) == expected_fact(spark, wh)
    assert fact.where(F.col("pu_location_sk") == F.sha2(F.lit(str(unknown)), 256)).count() > 0
    assert fact.where(F.col("pu_location_sk") == F.sha2(F.lit(str(busiest)), 256)).count() == 0


def test_removed_trips_leave_the_fact(spark, wh):
    silver = wh.silver_trips(spark)
    day = silver.read().groupBy("trip_date").count().orderBy(F.desc("count")).first().trip_date
    of_day = silver.read().where(F.col("trip_date") == day)
    silver.replace_partitions(of_day.where("payment_type = 1"))
    layers.update_fact_trip(spark, wh)
    assert rows_of(wh.fact_trip(spark).read()) == expected_fact(spark, wh)
    silver.replace_partitions(of_day.limit(0), emptied=[f"trip_date={day}"])
    layers.update_fact_trip(spark, wh)
    assert rows_of(wh.fact_trip(spark).read()) == expected_fact(spark, wh)
    untouched = wh.fact_trip(spark).version
    layers.update_fact_trip(spark, wh)
    assert wh.fact_trip(spark).version == untouched


def test_lost_trips_fail_the_accounts(spark, wh):
    assert layers.reconcile(spark, wh).count() > 25
    fact = wh.fact_trip(spark)
    day = fact.read().groupBy("trip_date").count().orderBy(F.desc("count")).first()
    fact.replace_partitions(fact.read().where(F.col("trip_date") == day.trip_date).limit(day["count"] - 1))
    with pytest.raises(LayersDisagree, match=str(day.trip_date)):
        layers.reconcile(spark, wh)

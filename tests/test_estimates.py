"""Approximate and learned results checked against exact values."""

import math

from pyspark.sql import functions as F

from warehouse_data import data_dir
from layerloom import catalog
from layerloom.functions.numbers import is_finite
from layerloom.plans.models import demand_forecast, fare_features, train_fare_model

SF = "sf0.01"


def test_approx_distinct_within_five_percent(spark):
    conformed = catalog.conformed_raw_trips(spark, data_dir(SF))
    key = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id"]
    complete = conformed.dropna(subset=key)
    exact = {r[0]: r[1] for r in complete.groupBy(F.to_date("tpep_pickup_datetime")).agg(
        F.countDistinct(*key)).collect()}
    for r in catalog.approx_distinct_trips_by_day(spark, data_dir(SF)).collect():
        assert abs(r.approx_distinct - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]


def test_approx_fare_quantiles_rank_error(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir(SF)).filter(is_finite("fare_amount"))
    fares = {}
    for r in silver.select("pu_location_id", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in catalog.approx_fare_quantiles_by_zone(spark, data_dir(SF)).collect():
        xs = fares[r.pu_location_id]
        n = len(xs)
        assert r.trips == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x <= v for x in xs) >= (p - 0.01) * n
            assert sum(x < v for x in xs) <= (p + 0.01) * n


def test_approx_top_pickup_zones_threshold(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir(SF))
    n = silver.count()
    counts = {r[0]: r[1] for r in silver.groupBy("pu_location_id").count().collect()}
    got = {r.pu_location_id: r.approx_trips for r in catalog.approx_top_pickup_zones(spark, data_dir(SF)).collect()}
    for zone, c in counts.items():
        if zone is not None and c >= 0.01 * n:
            assert zone in got
    for zone, v in got.items():
        assert counts[zone] >= 0.009 * n and abs(v - counts[zone]) <= 0.1 * counts[zone]


def test_fare_estimate_held_out_accuracy(spark):
    rows = catalog.fare_estimate(spark, data_dir(SF)).collect()
    assert rows and all(math.isfinite(r.predicted_fare) for r in rows)
    errors = sorted(abs(r.predicted_fare - r.fare_amount) for r in rows if math.isfinite(r.fare_amount))
    fares = sorted(r.fare_amount for r in rows if math.isfinite(r.fare_amount))
    assert errors[len(errors) // 2] <= 0.15 * fares[len(fares) // 2]


def test_demand_forecast_covers_next_week(spark):
    df = catalog.demand_forecast(spark, data_dir(SF))
    hours = df.select("hour").distinct().count()
    assert hours == 7 * 24
    assert df.filter(F.col("forecast_trips") < 0).count() == 0


def test_fare_model_trains_on_and_scores_trips_of_any_length(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir(SF))
    odd = silver.limit(60).withColumns({
        "trip_distance": F.lit(3.0e5), "trip_duration": F.lit(1.0e6), "fare_amount": F.lit(900.0)})
    model = train_fare_model(silver.unionByName(odd))
    longer = odd.withColumn("trip_distance", F.lit(9.0e5))
    far = model.transform(fare_features(odd)).agg(F.avg("prediction")).first()[0]
    farther = model.transform(fare_features(longer)).agg(F.avg("prediction")).first()[0]
    assert abs(far - 900.0) < 90.0 and farther != far
    usual = model.transform(fare_features(silver.filter(is_finite("fare_amount"))))
    error, fare = usual.select(F.median(F.abs(F.col("prediction") - F.col("fare_amount"))),
                               F.median("fare_amount")).first()
    assert error <= 0.15 * fare


def test_demand_forecast_follows_held_out_days(spark):
    silver = catalog.lazy_silver_trips(spark, data_dir(SF)).select("pu_location_id", "tpep_pickup_datetime")
    forecast = demand_forecast(silver, "2025-11-01", "2025-11-22").groupBy("hour").agg(
        F.sum("forecast_trips").alias("expected"))
    actual = silver.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour")).count()
    rows = forecast.join(actual, "hour", "left").select("expected", F.coalesce("count", F.lit(0))).collect()
    mean = sum(r[0] for r in rows) / len(rows)
    assert len(rows) == 7 * 24
    assert sum(abs(r[0] - r[1]) for r in rows) < 0.8 * sum(abs(mean - r[1]) for r in rows)


def test_demand_forecast_is_the_mean_of_the_same_weekday_hours(spark):
    # Made-up pickups: November 2025 has five Saturdays and four Mondays.
    times = ["2025-11-01 08:10:00", "2025-11-08 08:20:00", "2025-11-03 09:00:00", "2025-12-01 09:00:00"]
    trips = spark.createDataFrame([(7, t) for t in times], "pu_location_id int, t string").select(
        "pu_location_id", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    got = {str(r.hour): r.forecast_trips for r in demand_forecast(trips).where("forecast_trips > 0").collect()}
    assert got == {"2025-12-06 08:00:00": 2 / 5, "2025-12-01 09:00:00": 1 / 4}

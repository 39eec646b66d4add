"""Learning from the trips: a fare model and an hourly demand forecast.

Both train with distributed Spark jobs (MLlib's normal-equation solver makes
one pass over the training rows; the forecast is grouped aggregation), and
score with a map-only pass.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from layerloom.config import ensure_checkpoint_dir
from layerloom.functions.numbers import is_finite
from layerloom.functions.times import truncate_to_hour
from layerloom.plans import specs

# Longest trip, in miles and minutes, whose fare follows miles and minutes.
METERED_MILES = 200.0
METERED_MINUTES = 600.0


def fare_features(silver: DataFrame) -> DataFrame:
    """Model inputs for every trip, however dirty: NaN and NULL distances
    count as 0 and codes become category text.  Beyond the metered range a
    distance or duration enters as its logarithm, in a feature of its own, so
    a huge value neither sways the price of a mile nor loses its row."""
    def split(column: str, limit: float):
        value = F.greatest(F.when(is_finite(column), F.col(column)).otherwise(F.lit(0.0)), F.lit(0.0))
        return (F.when(value <= limit, value).otherwise(F.lit(0.0)),
                F.when(value > limit, F.log1p(value)).otherwise(F.lit(0.0)))

    distance, far = split("trip_distance", METERED_MILES)
    duration, slow = split("trip_duration", METERED_MINUTES)
    return silver.withColumns({
        "f_distance": distance, "f_far": far, "f_duration": duration, "f_slow": slow,
        "f_rate": F.coalesce(F.col("rate_code_id").cast("string"), F.lit("none")),
        "f_pu": F.coalesce(F.col("pu_location_id").cast("string"), F.lit("none")),
        "f_do": F.coalesce(F.col("do_location_id").cast("string"), F.lit("none")),
        "f_hour": F.hour("tpep_pickup_datetime").cast("string"),
    })


# Fare ~ per-rate-code base, per-mile and per-minute prices, plus zone and hour effects.
FARE_FORMULA = ("fare_amount ~ f_rate + f_rate:f_distance + f_rate:f_duration"
                " + f_distance + f_duration + f_far + f_slow + f_pu + f_do + f_hour")


def train_fare_model(train: DataFrame):
    """Fit the fare model on every trip with a finite fare."""
    rows = fare_features(train).filter(is_finite("fare_amount"))
    formula = RFormula(formula=FARE_FORMULA, handleInvalid="keep")
    lr = LinearRegression(regParam=1e-3, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[formula, lr]).fit(rows)


def _day(text: str):
    return F.lit(text).cast("date")


def fare_estimate(silver: DataFrame, train_until: str = "2025-11-20",
                  score_from: str = "2025-11-21", score_until: str = "2025-11-30") -> DataFrame:
    """Train on trips up to ``train_until`` and predict the fare of every
    trip dated ``score_from`` .. ``score_until``."""
    # Training passes over the trips several times: store the columns it needs once.
    ensure_checkpoint_dir(silver.sparkSession)
    trips = (silver.filter(F.col("trip_date") <= _day(score_until))
             .select(*specs.TRIP_KEY, "trip_date", "trip_distance", "trip_duration", "rate_code_id", "fare_amount")
             .checkpoint())
    model = train_fare_model(trips.filter(F.col("trip_date") <= _day(train_until)))
    scored = model.transform(fare_features(trips.filter(F.col("trip_date") >= _day(score_from))))
    predicted = F.when(is_finite("prediction"), F.col("prediction")).otherwise(F.lit(0.0))
    return scored.select(*specs.TRIP_KEY, "fare_amount", predicted.alias("predicted_fare"))


def demand_forecast(silver: DataFrame, month_start: str = "2025-11-01",
                    month_end: str = "2025-12-01", horizon_days: int = 7) -> DataFrame:
    """Hourly pickups per zone for the ``horizon_days`` after the month.

    Seasonal-profile forecast: for each zone, weekday and hour, the mean
    pickups over that weekday-hour's occurrences in the month (hours with no
    trips count as zero).  Only in-month pickups train it.
    """
    start = datetime.strptime(month_start, "%Y-%m-%d")
    end = datetime.strptime(month_end, "%Y-%m-%d")
    ts = F.col("tpep_pickup_datetime")
    in_month = silver.filter((ts >= F.lit(month_start).cast("timestamp_ntz"))
                             & (ts < F.lit(month_end).cast("timestamp_ntz")))
    hourly = in_month.groupBy("pu_location_id", truncate_to_hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    profile = hourly.groupBy("pu_location_id", F.weekday("hour").alias("wd"), F.hour("hour").alias("hr")).agg(
        F.sum("trips").alias("trips"))
    # How often each weekday occurs in the month (driver-side calendar, 7 numbers).
    counts = [0] * 7
    day = start.date()
    while day < end.date():
        counts[day.weekday()] += 1
        day += timedelta(days=1)
    occurrences = F.element_at(F.array(*[F.lit(c) for c in counts]), F.col("wd") + 1)
    # A zone has at most 168 weekday-hours: its whole profile fits in one map.
    slot = F.col("wd") * 24 + F.col("hr")
    zones = profile.groupBy("pu_location_id").agg(F.map_from_entries(F.collect_list(
        F.struct(slot, F.col("trips") / occurrences))).alias("means"))
    first = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    last = F.lit((end + timedelta(days=horizon_days) - timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S")
                 ).cast("timestamp_ntz")
    future = zones.select("pu_location_id", "means", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    mean = F.try_element_at("means", F.weekday("hour") * 24 + F.hour("hour"))
    return future.select("pu_location_id", "hour", F.coalesce(mean, F.lit(0.0)).alias("forecast_trips"))

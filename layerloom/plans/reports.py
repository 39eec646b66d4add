"""Reports over the silver trips and the star schema.

Each report is a lazy ``DataFrame -> DataFrame`` function.  Aggregations are
grouped on low-cardinality keys (dates, zones, codes), so Spark combines rows
map-side before the shuffle and a hot zone never lands whole in one task.
Dimension joins broadcast the dimension after a bounded size check.
Windows only ever run over already-aggregated rows (days x zones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from layerloom.config import ensure_checkpoint_dir
from layerloom.functions.money import sum_cents
from layerloom.functions.numbers import finite, is_finite
from layerloom.functions.times import truncate_to_hour
from layerloom.operators.quality import failed_rules
from layerloom.operators.star import broadcast_if_small
from layerloom.plans import specs

TRIP_KEY = list(specs.TRIP_KEY)


def _dim_side(dim: DataFrame, *cols: str) -> DataFrame:
    return broadcast_if_small(dim.select(*cols))


def _with_pickup_borough(fact: DataFrame, dim: DataFrame, how: str = "left") -> DataFrame:
    side = _dim_side(dim, "location_sk", "location_id", "borough", "zone")
    return fact.join(side, fact["pu_location_sk"] == side["location_sk"], how)


def revenue_by_pickup_borough(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup borough; NULL borough for trips
    whose pickup key found no dimension row."""
    return (_with_pickup_borough(fact, dim)
            .groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trips"), sum_cents("total_amount").alias("revenue")))


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents("fare_amount").alias("fare_revenue"),
        sum_cents("total_amount").alias("total_revenue"),
        F.avg(finite("trip_distance")).alias("mean_distance"),
        F.avg("trip_duration").alias("mean_duration")))


def hourly_pickup_demand(silver: DataFrame) -> DataFrame:
    hour = truncate_to_hour("tpep_pickup_datetime")
    return (silver.groupBy("pu_location_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), sum_cents("total_amount").alias("revenue")))


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents("total_amount").alias("revenue"),
        F.avg("trip_duration").alias("mean_duration"),
        F.avg(finite("trip_distance")).alias("mean_distance")))


def top_pickup_zones_by_borough(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest pickup zones per borough; ties broken by location id,
    so a borough never yields more than k rows."""
    counts = (_with_pickup_borough(fact, dim, "inner")
              .groupBy("borough", "location_id", "zone")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc("location_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("borough", "rank", "location_id", "zone", "trips"))


def _share_of_all(df: DataFrame, count_col: str, *partition: str) -> F.Column:
    return df[count_col] / F.sum(count_col).over(Window.partitionBy(*partition))


def payment_type_mix(silver: DataFrame) -> DataFrame:
    """Per payment type: trips, share of all trips, exact revenue, mean tip.
    The share's total comes from a window over the few aggregated rows."""
    agg = silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents("total_amount").alias("revenue"),
        F.avg("tip_amount").alias("mean_tip"))
    return agg.select("payment_type", "trips",
                      _share_of_all(agg, "trips").alias("share"), "revenue", "mean_tip")


def tip_rate_by_borough(fact: DataFrame, dim: DataFrame) -> DataFrame:
    card = fact.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                       & ~F.isnan("fare_amount"))
    return (_with_pickup_borough(card, dim).groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")))


def airport_trip_share(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily share of trips with an airport zone at either end."""
    airports = broadcast_if_small(
        dim.filter(F.col("service_zone") == specs.AIRPORT_SERVICE_ZONE)
        .select("location_sk").distinct())
    flagged = fact
    for role in ("pu", "do"):
        side = airports.select(F.col("location_sk").alias(f"_{role}_air"))
        flagged = flagged.join(side, flagged[f"{role}_location_sk"] == side[f"_{role}_air"], "left")
    is_air = F.col("_pu_air").isNotNull() | F.col("_do_air").isNotNull()
    agg = flagged.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(is_air, F.lit(1))).alias("airport_trips"))
    return agg.withColumn("share", F.col("airport_trips") / F.col("trips"))


def fare_per_mile_by_rate_code(silver: DataFrame) -> DataFrame:
    both = is_finite("fare_amount") & is_finite("trip_distance")
    return silver.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum(F.when(both, F.col("fare_amount")))
         / F.sum(F.when(both, F.col("trip_distance")))).alias("fare_per_mile"),
        F.avg(finite("fare_amount")).alias("mean_fare"))


def vendor_daily_share(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("trip_date", "vendor_id").agg(F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", _share_of_all(agg, "trips", "trip_date"))


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Monday = 1 ... Sunday = 7; hour 0-23 of the pickup."""
    return (silver.groupBy((F.weekday("tpep_pickup_datetime") + 1).alias("weekday"),
                           F.hour("tpep_pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.countDistinct("trip_date").alias("days"),
                 F.avg("trip_duration").alias("mean_duration")))


def rolling_7day_zone_trips(silver: DataFrame) -> DataFrame:
    """Each zone-day's trips and those of the 7 calendar days ending then
    (a range frame over day numbers, so days without trips count zero)."""
    daily = silver.groupBy("pu_location_id", "trip_date").agg(F.count(F.lit(1)).alias("trips"))
    w = (Window.partitionBy("pu_location_id").orderBy(F.unix_date("trip_date"))
         .rangeBetween(-6, 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def zone_daily_rank(silver: DataFrame) -> DataFrame:
    daily = silver.groupBy("trip_date", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("trip_date").orderBy(F.desc("trips"))
    return daily.select("trip_date", "pu_location_id", "trips",
                        F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"))


# Charges summed per day, in report order.
SURCHARGE_COLUMNS = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge",
                     "airport_fee", "cbd_congestion_fee", "tolls_amount")


def surcharge_revenue_by_day(silver: DataFrame) -> DataFrame:
    return silver.groupBy("trip_date").agg(*[sum_cents(c).alias(c) for c in SURCHARGE_COLUMNS])


def median_duration_by_zone_pair(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation at p*(n-1)).
    Spark's exact percentile keeps a value->count map per group, so memory
    grows with distinct durations in a pair, not with its trips."""
    q = F.percentile("trip_duration", F.array(F.lit(0.5), F.lit(0.9)))
    return (silver.groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pu_location_id", "do_location_id", "trips",
                    F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def duration_outliers_by_zone_pair(silver: DataFrame, min_trips: int = 30,
                                   sigmas: float = 3.0) -> DataFrame:
    """Trips more than ``sigmas`` population standard deviations from their
    zone pair's mean duration, among pairs with at least ``min_trips``."""
    ensure_checkpoint_dir(silver.sparkSession)
    stats = (silver.groupBy("pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("trip_duration").alias("pair_mean"),
                  F.stddev_pop("trip_duration").alias("pair_stddev"))
             .filter((F.col("_n") >= min_trips) & (F.col("pair_stddev") > 0))
             .drop("_n")).checkpoint()
    joined = silver.join(broadcast_if_small(stats), ["pu_location_id", "do_location_id"])
    dev = F.col("trip_duration") - F.col("pair_mean")
    return (joined.filter(F.abs(dev) > F.lit(sigmas) * F.col("pair_stddev"))
            .select(*TRIP_KEY, "trip_duration", "pair_mean", "pair_stddev",
                    (dev / F.col("pair_stddev")).alias("z")))


# Fare and charges that should add up to the total, in summing order.
TOTAL_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "airport_fee",
               "cbd_congestion_fee")


def total_amount_mismatch(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    parts = F.col(TOTAL_PARTS[0])
    for c in TOTAL_PARTS[1:]:
        parts = parts + F.col(c)
    df = silver.withColumn("parts", parts)
    diff = F.col("total_amount") - F.col("parts")
    # Spark orders NaN above every number; a NaN difference is not a mismatch.
    return (df.filter(~F.isnan(diff) & (F.abs(diff) > tolerance))
            .select(*TRIP_KEY, "total_amount", "parts", diff.alias("difference")))


def out_of_month_trips(silver: DataFrame, month: str = "2025-11") -> DataFrame:
    m = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (silver.withColumn("month", m).filter(F.col("month") != month)
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("trips"), sum_cents("total_amount").alias("revenue")))


def trip_rule_rejections(conformed: DataFrame) -> DataFrame:
    """Rows failing each validity rule, plus ``any``; one pass, every rule
    listed (zero included)."""
    rules = specs.TRIP_RULES
    any_fail = F.lit(False)
    for r in rules:
        any_fail = any_fail | r.failed()
    counts = conformed.agg(
        *[F.count(F.when(r.failed(), F.lit(1))).alias(r.name) for r in rules],
        F.count(F.when(any_fail, F.lit(1))).alias("any"))
    names = [r.name for r in rules] + ["any"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, failed)")


def quarantined_trips(conformed: DataFrame) -> DataFrame:
    """Conformed rows failing at least one rule, with the rule names."""
    cols = [c for c in specs.CONFORMED_TRIP_COLUMNS]
    return (conformed.select(*cols, failed_rules(specs.TRIP_RULES).alias("reasons"))
            .filter(F.size("reasons") > 0))


def duplicate_trip_keys(conformed: DataFrame) -> DataFrame:
    """Keys held by several raw rows: rows, and distinct versions (NULL
    equal to NULL, NaN to NaN, as in grouping).  Two partial aggregations:
    exact repeats collapse map-side before either shuffle."""
    cols = list(specs.CONFORMED_TRIP_COLUMNS)
    complete = conformed.filter(" AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY))
    versions = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy(*TRIP_KEY)
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def orphan_location_trips(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Per role and location id absent from the dimension: silver trips.
    One scan: both roles are unpivoted, then anti-joined to the ids."""
    roles = silver.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
    )).alias("r")).select("r.role", "r.location_id")
    ids = broadcast_if_small(dim.select("location_id").distinct())
    return (roles.join(ids, "location_id", "left_anti")
            .groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips")))


def location_key_coverage(fact: DataFrame) -> DataFrame:
    counts = fact.agg(F.count(F.lit(1)).alias("trips"),
                      F.count(F.when(F.col("pu_location_sk").isNull(), F.lit(1))).alias("pu"),
                      F.count(F.when(F.col("do_location_sk").isNull(), F.lit(1))).alias("do"))
    rows = counts.selectExpr("trips", "stack(2, 'pickup', pu, 'dropoff', do) AS (role, unmatched)")
    share = F.when(F.col("trips") > 0, (F.col("trips") - F.col("unmatched")) / F.col("trips"))
    return rows.select("role", "trips", "unmatched", share.alias("matched_share"))


def trip_sk_collisions(fact: DataFrame) -> DataFrame:
    pairs = fact.groupBy("trip_sk", "pu_location_sk", "do_location_sk").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (pairs.groupBy("trip_sk")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("zone_pairs"))
            .filter(F.col("rows") >= 2))


def zone_name_reuse(silver_zones: DataFrame) -> DataFrame:
    """Zone names (exact text) serving several ids.  Groups hold at most one
    row per location id, so the collected arrays are bounded."""
    return (silver_zones.groupBy("zone")
            .agg(F.sort_array(F.collect_set("location_id")).alias("ids"),
                 F.sort_array(F.collect_set("borough")).alias("boroughs"))
            .filter(F.size("ids") >= 2))


def zone_lookup_conflicts(raw_zones: DataFrame) -> DataFrame:
    versions = raw_zones.groupBy("LocationID", "Borough", "Zone", "service_zone").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy("LocationID")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") >= 2))


def approx_distinct_trips_by_day(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct natural keys per pickup
    date (relative standard deviation ``rsd``; fixed memory per date)."""
    complete = conformed.filter(" AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY))
    return (complete.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct(F.xxhash64(*TRIP_KEY), rsd).cast("double")
                 .alias("approx_distinct")))


def approx_fare_quantiles_by_zone(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 fare per pickup zone from a quantile sketch with
    rank error about 1/``accuracy``; each value is one of the zone's fares."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (silver.filter(is_finite("fare_amount"))
            .groupBy("pu_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pu_location_id", "trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_pickup_zones(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips.

    Zone ids are a small domain, so per-zone counts are combined map-side
    into at most one row per zone and task; the counts are then exact,
    which is within any stated error.  The grand total is a window over
    those few aggregated rows."""
    counts = silver.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_all", F.sum("_n").over(Window.partitionBy()))
    return (counts.filter(F.col("pu_location_id").isNotNull()
                          & (F.col("_n") >= F.lit(share) * F.col("_all")))
            .select("pu_location_id", F.col("_n").cast("double").alias("approx_trips")))

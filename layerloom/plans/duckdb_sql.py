"""What the trip warehouse's queries return, stated in DuckDB SQL over the
raw tables (registered as views under their own names: ``trip_records``,
``zone_lookup``, ``zone_revisions``, ``trip_feed``).

These statements are an independent second implementation used by the
tests; they are not used to compute anything in Spark.
"""

# Raw trips conformed to silver names and types.
_CONFORMED = """
conformed AS (
  SELECT CAST(TRY_CAST(VendorID AS INTEGER) AS VARCHAR) AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
         store_and_fwd_flag,
         TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
         TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
         TRY_CAST(payment_type AS INTEGER) AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee
  FROM trip_records)"""

_VALID_WHERE = """
  vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0
  AND fare_amount >= 0 AND total_amount >= 0"""

_KEY = "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id"

_SURVIVOR_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"))

_CONFORMED_COLUMNS = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee, cbd_congestion_fee")


def _is_nan(c: str) -> str:
    # Tested on the text form: DuckDB may fold isnan() to false after a
    # filter such as "x > 0", although NaN passes that filter.
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan')"


def _zero(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {_is_nan(c)} THEN 0.0 ELSE {c} END AS {c}"


_SILVER = f"""
{_CONFORMED},
valid AS (SELECT * FROM conformed WHERE {_VALID_WHERE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_SURVIVOR_ORDER}) AS _rn FROM valid),
silver AS (
  SELECT vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         tpep_pickup_datetime, tpep_dropoff_datetime,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS trip_duration,
         passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id,
         do_location_id, payment_type, fare_amount, {_zero('extra')}, {_zero('mta_tax')},
         {_zero('tip_amount')}, {_zero('tolls_amount')}, {_zero('improvement_surcharge')},
         total_amount, {_zero('congestion_surcharge')}, {_zero('airport_fee')},
         {_zero('cbd_congestion_fee')}
  FROM ranked WHERE _rn = 1)"""

_ZONES = """
zones_conformed AS (
  SELECT TRY_CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_lookup),
silver_zones AS (
  SELECT location_id, borough, zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY borough, zone, service_zone) AS _rn
    FROM zones_conformed
    WHERE location_id IS NOT NULL AND borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL)
  WHERE _rn = 1),
dim AS (
  SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id, borough, zone, service_zone
  FROM silver_zones)"""

_FACT_COLUMNS = (
    "trip_sk, vendor_id, trip_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration, "
    "passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_sk, "
    "do_location_sk, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee")

_FACT = f"""{_SILVER},{_ZONES},
fact AS (
  SELECT sha256(concat_ws('||', s.vendor_id, CAST(s.tpep_pickup_datetime AS VARCHAR),
                          CAST(s.tpep_dropoff_datetime AS VARCHAR))) AS trip_sk,
         s.*, pu.location_sk AS pu_location_sk, dro.location_sk AS do_location_sk
  FROM silver s
  LEFT JOIN dim pu ON s.pu_location_id = pu.location_id
  LEFT JOIN dim dro ON s.do_location_id = dro.location_id)"""


def _cents(c: str) -> str:
    return f"CAST(sum(CASE WHEN NOT {_is_nan(c)} THEN TRY_CAST(round({c}, 2) AS DECIMAL(18,2)) END) AS DECIMAL(18,2))"


def _finite(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND NOT {_is_nan(c)} AND NOT isinf({c}) THEN {c} END"


# --------------------------------------------------------------- layers
SILVER_TRIPS_WITHOUT_AUDIT = f"WITH {_SILVER} SELECT * FROM silver"

SILVER_LOCATIONS_WITHOUT_AUDIT = f"WITH {_ZONES} SELECT * FROM silver_zones"

SILVER_LOCATIONS_FILL_UNKNOWN_WITHOUT_AUDIT = """
WITH z AS (
  SELECT TRY_CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         coalesce(service_zone, 'Unknown') AS service_zone FROM zone_lookup)
SELECT location_id, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY borough, zone, service_zone) AS _rn
  FROM z WHERE location_id IS NOT NULL AND borough IS NOT NULL AND zone IS NOT NULL)
WHERE _rn = 1"""

DIM_LOCATION = f"WITH {_ZONES} SELECT * FROM dim"

FACT_TRIP = f"WITH {_FACT} SELECT {_FACT_COLUMNS} FROM fact"

FACT_TRIP_OF_DAY = f"WITH {_FACT} SELECT {_FACT_COLUMNS} FROM fact WHERE trip_date = DATE '2025-11-15'"

DEDUP_TRIPS = f"""
WITH {_CONFORMED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_SURVIVOR_ORDER}) AS _rn FROM conformed)
SELECT {_CONFORMED_COLUMNS} FROM ranked WHERE _rn = 1"""

VALID_TRIPS_RAW = f"WITH {_CONFORMED} SELECT {_CONFORMED_COLUMNS} FROM conformed WHERE {_VALID_WHERE}"

# ------------------------------------------------------------- quality
_RULES = (
    ("vendor_missing", "vendor_id IS NULL"),
    ("pickup_missing", "tpep_pickup_datetime IS NULL"),
    ("dropoff_missing", "tpep_dropoff_datetime IS NULL"),
    ("pu_location_missing", "pu_location_id IS NULL"),
    ("do_location_missing", "do_location_id IS NULL"),
    ("dropoff_not_after_pickup", "coalesce(tpep_pickup_datetime >= tpep_dropoff_datetime, false)"),
    ("distance_not_positive", "(trip_distance IS NULL OR trip_distance <= 0)"),
    ("fare_negative", "(fare_amount IS NULL OR fare_amount < 0)"),
    ("total_negative", "(total_amount IS NULL OR total_amount < 0)"),
)
_ANY_RULE = " OR ".join(f"({p})" for _, p in _RULES)

TRIP_RULE_REJECTIONS = f"""
WITH {_CONFORMED}
SELECT rule, failed FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{n}' AS rule, count(*) FILTER (WHERE {p}) AS failed FROM conformed" for n, p in _RULES) + f"""
  UNION ALL SELECT 'any', count(*) FILTER (WHERE {_ANY_RULE}) FROM conformed)"""

SILVER_TRIPS_QUARANTINE = f"""
WITH {_CONFORMED}
SELECT {_CONFORMED_COLUMNS},
  list_filter([{', '.join(f"CASE WHEN {p} THEN '{n}' END" for n, p in _RULES)}], lambda x: x IS NOT NULL) AS reasons
FROM conformed WHERE {_ANY_RULE}"""

DUPLICATE_TRIP_KEYS = f"""
WITH {_CONFORMED},
versions AS (
  SELECT {_CONFORMED_COLUMNS}, count(*) AS n FROM conformed
  WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  GROUP BY ALL)
SELECT {_KEY}, sum(n) AS rows, count(*) AS versions FROM versions GROUP BY {_KEY} HAVING sum(n) > 1"""

ORPHAN_LOCATION_TRIPS = f"""
WITH {_SILVER},{_ZONES}
SELECT role, location_id, count(*) AS trips FROM (
  SELECT 'pickup' AS role, pu_location_id AS location_id FROM silver
  UNION ALL SELECT 'dropoff', do_location_id FROM silver)
WHERE location_id NOT IN (SELECT location_id FROM dim)
GROUP BY role, location_id"""

LOCATION_KEY_COVERAGE = f"""
WITH {_FACT}
SELECT 'pickup' AS role, count(*) AS trips, count(*) FILTER (WHERE pu_location_sk IS NULL) AS unmatched,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE pu_location_sk IS NULL)) / count(*) END
         AS matched_share FROM fact
UNION ALL
SELECT 'dropoff', count(*), count(*) FILTER (WHERE do_location_sk IS NULL),
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE do_location_sk IS NULL)) / count(*) END
FROM fact"""

TRIP_SK_COLLISIONS = f"""
WITH {_FACT},
pairs AS (SELECT trip_sk, pu_location_sk, do_location_sk, count(*) AS n FROM fact GROUP BY ALL)
SELECT trip_sk, sum(n) AS rows, count(*) AS zone_pairs FROM pairs GROUP BY trip_sk HAVING sum(n) >= 2"""

ZONE_NAME_REUSE = f"""
WITH {_ZONES}
SELECT zone, list_sort(list(DISTINCT location_id)) AS ids, list_sort(list(DISTINCT borough)) AS boroughs
FROM silver_zones GROUP BY zone HAVING count(DISTINCT location_id) >= 2"""

ZONE_LOOKUP_CONFLICTS = """
WITH v AS (SELECT LocationID, Borough, Zone, service_zone, count(*) AS n FROM zone_lookup GROUP BY ALL)
SELECT LocationID, sum(n) AS rows, count(*) AS versions FROM v GROUP BY LocationID HAVING sum(n) >= 2"""

OUT_OF_MONTH_TRIPS = f"""
WITH {_SILVER}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips, {_cents('total_amount')} AS revenue
FROM silver WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> '2025-11' GROUP BY 1"""

_PARTS = ("fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge"
          " + congestion_surcharge + airport_fee + cbd_congestion_fee")

TOTAL_AMOUNT_MISMATCH = f"""
WITH {_SILVER}
SELECT {_KEY}, total_amount, {_PARTS} AS parts, total_amount - ({_PARTS}) AS difference
FROM silver WHERE abs(total_amount - ({_PARTS})) > 0.005 AND NOT {_is_nan('total_amount - (' + _PARTS + ')')}"""

# -------------------------------------------------------- star reports
REVENUE_BY_PICKUP_BOROUGH = f"""
WITH {_FACT}
SELECT d.borough, count(*) AS trips, {_cents('f.total_amount')} AS revenue
FROM fact f LEFT JOIN dim d ON f.pu_location_sk = d.location_sk GROUP BY d.borough"""

DAILY_TRIP_SUMMARY = f"""
WITH {_FACT}
SELECT trip_date, count(*) AS trips, {_cents('fare_amount')} AS fare_revenue,
       {_cents('total_amount')} AS total_revenue, avg({_finite('trip_distance')}) AS mean_distance,
       avg(trip_duration) AS mean_duration
FROM fact GROUP BY trip_date"""

TOP_PICKUP_ZONES_BY_BOROUGH = f"""
WITH {_FACT},
c AS (SELECT d.borough, d.location_id, d.zone, count(*) AS trips
      FROM fact f JOIN dim d ON f.pu_location_sk = d.location_sk GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY trips DESC, location_id) AS INTEGER) AS rank FROM c)
SELECT borough, rank, location_id, zone, trips FROM r WHERE rank <= 5"""

TIP_RATE_BY_BOROUGH = f"""
WITH {_FACT}
SELECT d.borough, count(*) AS trips, sum(f.tip_amount) / sum(f.fare_amount) AS tip_rate
FROM fact f LEFT JOIN dim d ON f.pu_location_sk = d.location_sk
WHERE f.payment_type = 1 AND f.fare_amount > 0 AND NOT {_is_nan('f.fare_amount')}
GROUP BY d.borough"""

AIRPORT_TRIP_SHARE = f"""
WITH {_FACT},
air AS (SELECT DISTINCT location_sk FROM dim WHERE service_zone = 'Airports'),
flag AS (SELECT trip_date, (pu_location_sk IN (SELECT location_sk FROM air)
                            OR do_location_sk IN (SELECT location_sk FROM air)) AS a FROM fact)
SELECT trip_date, count(*) AS trips, count(*) FILTER (WHERE coalesce(a, false)) AS airport_trips,
       count(*) FILTER (WHERE coalesce(a, false)) / count(*) AS share
FROM flag GROUP BY trip_date"""

# ------------------------------------------------------ silver reports
HOURLY_PICKUP_DEMAND = f"""
WITH {_SILVER}
SELECT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips,
       {_cents('total_amount')} AS revenue
FROM silver GROUP BY 1, 2"""

ZONE_PAIR_FLOWS = f"""
WITH {_SILVER}
SELECT pu_location_id, do_location_id, count(*) AS trips, {_cents('total_amount')} AS revenue,
       avg(trip_duration) AS mean_duration, avg({_finite('trip_distance')}) AS mean_distance
FROM silver GROUP BY 1, 2"""

PAYMENT_TYPE_MIX = f"""
WITH {_SILVER}
SELECT payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
       {_cents('total_amount')} AS revenue, avg(tip_amount) AS mean_tip
FROM silver GROUP BY payment_type"""

FARE_PER_MILE_BY_RATE_CODE = f"""
WITH {_SILVER},
b AS (SELECT *, ({_finite('fare_amount')}) IS NOT NULL AND ({_finite('trip_distance')}) IS NOT NULL AS both_ok FROM silver)
SELECT rate_code_id, count(*) AS trips,
       sum(fare_amount) FILTER (WHERE both_ok) / sum(trip_distance) FILTER (WHERE both_ok) AS fare_per_mile,
       avg({_finite('fare_amount')}) AS mean_fare
FROM b GROUP BY rate_code_id"""

VENDOR_DAILY_SHARE = f"""
WITH {_SILVER}
SELECT trip_date, vendor_id, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_date) AS share
FROM silver GROUP BY trip_date, vendor_id"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {_SILVER}
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, count(DISTINCT trip_date) AS days, avg(trip_duration) AS mean_duration
FROM silver GROUP BY 1, 2"""

ROLLING_7DAY_ZONE_TRIPS = f"""
WITH {_SILVER},
d AS (SELECT pu_location_id, trip_date, count(*) AS trips FROM silver GROUP BY 1, 2)
SELECT a.pu_location_id, a.trip_date, a.trips, sum(b.trips) AS trips_7d
FROM d a JOIN d b ON a.pu_location_id = b.pu_location_id
  AND b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date
GROUP BY 1, 2, 3"""

ZONE_DAILY_RANK = f"""
WITH {_SILVER},
d AS (SELECT trip_date, pu_location_id, count(*) AS trips FROM silver GROUP BY 1, 2)
SELECT trip_date, pu_location_id, trips,
       CAST(rank() OVER (PARTITION BY trip_date ORDER BY trips DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY trip_date ORDER BY trips DESC) AS INTEGER) AS dense_rank
FROM d"""

SURCHARGE_REVENUE_BY_DAY = f"""
WITH {_SILVER}
SELECT trip_date, {', '.join(f"{_cents(c)} AS {c}" for c in (
    'extra', 'mta_tax', 'improvement_surcharge', 'congestion_surcharge', 'airport_fee',
    'cbd_congestion_fee', 'tolls_amount'))}
FROM silver GROUP BY trip_date"""

MEDIAN_DURATION_BY_ZONE_PAIR = f"""
WITH {_SILVER}
SELECT pu_location_id, do_location_id, count(*) AS trips,
       quantile_cont(trip_duration, 0.5) AS median, quantile_cont(trip_duration, 0.9) AS p90
FROM silver GROUP BY 1, 2"""

DURATION_OUTLIERS_BY_ZONE_PAIR = f"""
WITH {_SILVER},
s AS (SELECT pu_location_id, do_location_id, avg(trip_duration) AS pair_mean,
             stddev_pop(trip_duration) AS pair_stddev
      FROM silver GROUP BY 1, 2 HAVING count(*) >= 30 AND stddev_pop(trip_duration) > 0)
SELECT t.vendor_id, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.pu_location_id,
       t.do_location_id, t.trip_duration, s.pair_mean, s.pair_stddev,
       (t.trip_duration - s.pair_mean) / s.pair_stddev AS z
FROM silver t JOIN s USING (pu_location_id, do_location_id)
WHERE abs(t.trip_duration - s.pair_mean) > 3 * s.pair_stddev"""

# ----------------------------------------------------------------- zones
_REVISIONS = """
rev AS (SELECT DISTINCT revision_id, CAST(LocationID AS INTEGER) AS location_id, Borough AS borough,
               Zone AS zone, service_zone, CAST(effective_from AS TIMESTAMP) AS effective_from, change_type
        FROM zone_revisions)"""

UPSERT_ZONE_REVISIONS = f"""
WITH {_ZONES},{_REVISIONS},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id
                    ORDER BY effective_from DESC, revision_id DESC) AS _rn
                 FROM rev WHERE effective_from <= TIMESTAMP '2025-12-01 00:00:00') WHERE _rn = 1),
merged AS (
  SELECT coalesce(z.location_id, l.location_id) AS location_id,
         CASE WHEN l.change_type = 'upsert' THEN l.borough ELSE z.borough END AS borough,
         CASE WHEN l.change_type = 'upsert' THEN l.zone ELSE z.zone END AS zone,
         CASE WHEN l.change_type = 'upsert' THEN l.service_zone ELSE z.service_zone END AS service_zone,
         l.change_type
  FROM silver_zones z FULL OUTER JOIN latest l ON z.location_id = l.location_id)
SELECT location_id, borough, zone, service_zone FROM merged
WHERE (change_type IS NULL OR change_type = 'upsert')
  AND borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL"""

_HISTORY = f"""{_ZONES},{_REVISIONS},
counted AS (
  SELECT location_id, effective_from AS valid_from, change_type AS kind, borough, zone, service_zone
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id, effective_from ORDER BY revision_id DESC) AS _rn
        FROM rev WHERE change_type = 'delete'
           OR (borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL))
  WHERE _rn = 1),
events AS (
  SELECT location_id, CAST(NULL AS TIMESTAMP) AS valid_from, 'base' AS kind, borough, zone, service_zone
  FROM silver_zones
  UNION ALL SELECT * FROM counted),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to
  FROM events),
history AS (
  SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id, borough, zone, service_zone,
         valid_from, valid_to, valid_to IS NULL AS is_current
  FROM versions WHERE kind <> 'delete')"""

DIM_LOCATION_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

TRIPS_WITH_ZONE_AS_OF_PICKUP = f"""
WITH {_SILVER},{_HISTORY}
SELECT s.vendor_id, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.pu_location_id, s.do_location_id,
       p.borough AS pu_borough, p.zone AS pu_zone, d.borough AS do_borough, d.zone AS do_zone
FROM silver s
LEFT JOIN history p ON p.location_id = s.pu_location_id
  AND (p.valid_from IS NULL OR p.valid_from <= s.tpep_pickup_datetime)
  AND (p.valid_to IS NULL OR s.tpep_pickup_datetime < p.valid_to)
LEFT JOIN history d ON d.location_id = s.do_location_id
  AND (d.valid_from IS NULL OR d.valid_from <= s.tpep_pickup_datetime)
  AND (d.valid_to IS NULL OR s.tpep_pickup_datetime < d.valid_to)"""

# ------------------------------------------------------------------ feed
_TRIMMED = r"regexp_replace(payload, '^\s+|\s+$', '', 'g')"

_FEED_LINES = f"""
feed_lines AS (
  SELECT feed_offset, received_at, payload, {_TRIMMED} AS t,
         CASE WHEN {_TRIMMED} = '' THEN 'empty'
              WHEN NOT json_valid({_TRIMMED}) THEN 'not_json'
              WHEN json_type({_TRIMMED}) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM trip_feed)"""


def _feed_num(field: str, as_int: bool) -> str:
    text = f"TRY_CAST(trim(t ->> '$.{field}') AS DOUBLE)"
    return f"TRY_CAST(trunc({text}) AS INTEGER)" if as_int else text


_FEED_TRIPS = f"""{_FEED_LINES},
feed_conformed AS (
  SELECT CAST({_feed_num('VendorID', True)} AS VARCHAR) AS vendor_id,
         TRY_CAST(replace(trim(t ->> '$.tpep_pickup_datetime'), 'T', ' ') AS TIMESTAMP) AS tpep_pickup_datetime,
         TRY_CAST(replace(trim(t ->> '$.tpep_dropoff_datetime'), 'T', ' ') AS TIMESTAMP) AS tpep_dropoff_datetime,
         {_feed_num('passenger_count', True)} AS passenger_count,
         {_feed_num('trip_distance', False)} AS trip_distance,
         {_feed_num('RatecodeID', True)} AS rate_code_id,
         t ->> '$.store_and_fwd_flag' AS store_and_fwd_flag,
         {_feed_num('PULocationID', True)} AS pu_location_id,
         {_feed_num('DOLocationID', True)} AS do_location_id,
         {_feed_num('payment_type', True)} AS payment_type,
         {', '.join(f"{_feed_num(c, False)} AS {c.lower() if c == 'Airport_fee' else c}" for c in (
             'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
             'total_amount', 'congestion_surcharge', 'Airport_fee', 'cbd_congestion_fee'))},
         feed_offset, received_at
  FROM feed_lines WHERE reason IS NULL),
feed_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY feed_offset DESC) AS _rn
  FROM feed_conformed WHERE {_VALID_WHERE}),
feed_silver AS (
  SELECT vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date, tpep_pickup_datetime,
         tpep_dropoff_datetime,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS trip_duration,
         passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id,
         do_location_id, payment_type, fare_amount, {_zero('extra')}, {_zero('mta_tax')},
         {_zero('tip_amount')}, {_zero('tolls_amount')}, {_zero('improvement_surcharge')},
         total_amount, {_zero('congestion_surcharge')}, {_zero('airport_fee')},
         {_zero('cbd_congestion_fee')}, feed_offset, received_at
  FROM feed_ranked WHERE _rn = 1)"""

QUARANTINE_FEED_LINES = f"""
WITH {_FEED_LINES}
SELECT feed_offset, received_at, payload, reason FROM feed_lines WHERE reason IS NOT NULL"""

SILVER_TRIP_FEED = f"WITH {_FEED_TRIPS} SELECT * FROM feed_silver"

LATE_FEED_LINES = f"""
WITH {_FEED_TRIPS}
SELECT feed_offset, tpep_dropoff_datetime, received_at,
       (epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 60000000.0 AS lag_minutes
FROM feed_conformed
WHERE tpep_dropoff_datetime IS NOT NULL
  AND epoch_us(received_at) - epoch_us(tpep_dropoff_datetime) > 3600000000"""

FEED_CORRECTIONS = f"""
WITH {_SILVER},{_FEED_TRIPS}
SELECT s.vendor_id, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.pu_location_id, s.do_location_id,
       s.fare_amount AS old_fare, f.fare_amount AS new_fare, s.total_amount AS old_total,
       f.total_amount AS new_total
FROM silver s JOIN feed_silver f USING ({_KEY})
WHERE s.fare_amount IS DISTINCT FROM f.fare_amount OR s.total_amount IS DISTINCT FROM f.total_amount"""

_SILVER_COLUMNS = (
    "vendor_id, trip_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration, passenger_count, "
    "trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee, cbd_congestion_fee")

_MERGED = f"""{_SILVER},{_FEED_TRIPS},
merged AS (
  SELECT {_SILVER_COLUMNS} FROM silver
  WHERE ({_KEY}) NOT IN (SELECT ({_KEY}) FROM feed_silver)
  UNION ALL SELECT {_SILVER_COLUMNS} FROM feed_silver)"""

MERGE_FEED_INTO_SILVER_TRIPS = f"WITH {_MERGED} SELECT * FROM merged"

_FACT_OF_MERGED = """
SELECT sha256(concat_ws('||', s.vendor_id, CAST(s.tpep_pickup_datetime AS VARCHAR),
                        CAST(s.tpep_dropoff_datetime AS VARCHAR))) AS trip_sk,
       s.vendor_id, s.trip_date, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.trip_duration,
       s.passenger_count, s.trip_distance, s.rate_code_id, s.store_and_fwd_flag,
       pu.location_sk AS pu_location_sk, dro.location_sk AS do_location_sk, s.payment_type,
       s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge,
       s.total_amount, s.congestion_surcharge, s.airport_fee, s.cbd_congestion_fee
FROM merged s
LEFT JOIN dim pu ON s.pu_location_id = pu.location_id
LEFT JOIN dim dro ON s.do_location_id = dro.location_id"""

FACT_TRIP_AFTER_FEED_MERGE = f"WITH {_MERGED},{_ZONES} {_FACT_OF_MERGED}"

FACT_TRIP_AFTER_DAILY_REFRESH = f"""
WITH {_MERGED},
dim AS (SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id FROM ({UPSERT_ZONE_REVISIONS}))
{_FACT_OF_MERGED}"""

RECONCILE_LAYERS = f"""
WITH {_FACT},
checked AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, *, ({_VALID_WHERE}) IS NOT TRUE AS rejected FROM conformed),
raw_days AS (
  SELECT trip_date, count(*) AS raw_rows, count(*) FILTER (rejected) AS rejected_rows,
         count(*) FILTER (NOT rejected) - count(DISTINCT ({_KEY})) FILTER (NOT rejected) AS repeat_rows
  FROM checked GROUP BY trip_date),
silver_days AS (SELECT trip_date, count(*) AS n, {_cents('total_amount')} AS revenue FROM silver GROUP BY trip_date),
fact_days AS (SELECT trip_date, count(*) AS n, {_cents('total_amount')} AS revenue FROM fact GROUP BY trip_date)
SELECT r.trip_date, raw_rows, rejected_rows, repeat_rows, coalesce(s.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS silver_revenue,
       CAST(coalesce(f.revenue, 0) AS DECIMAL(18,2)) AS fact_revenue
FROM raw_days r LEFT JOIN silver_days s USING (trip_date) LEFT JOIN fact_days f USING (trip_date)"""

TRIPS_UNDER_WAY_BY_HOUR = f"""
WITH {_SILVER},
hours AS (SELECT unnest(generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2025-11-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
within AS (
  SELECT hour, greatest(tpep_pickup_datetime, hour) AS a, least(tpep_dropoff_datetime, hour + INTERVAL 1 HOUR) AS b
  FROM hours JOIN silver ON tpep_pickup_datetime < hour + INTERVAL 1 HOUR AND tpep_dropoff_datetime > hour),
steps AS (SELECT hour, a AS t, 1 AS d FROM within UNION ALL SELECT hour, b, -1 FROM within),
running AS (SELECT hour, sum(sum(d)) OVER (PARTITION BY hour ORDER BY t) AS n FROM steps GROUP BY hour, t)
SELECT h.hour, CAST(coalesce((SELECT max(n) FROM running r WHERE r.hour = h.hour), 0) AS BIGINT) AS peak_trips,
       coalesce((SELECT sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 FROM within w WHERE w.hour = h.hour), 0) AS mean_trips
FROM hours h"""

# ---------------------------------------------------------- single steps
SCAN_PARQUET = "SELECT * FROM trip_records"

SCAN_LAYER_TABLE = "SELECT * FROM zone_lookup"

CONFORM_TRIPS = f"WITH {_CONFORMED} SELECT * FROM conformed"

_ZONES_CONFORMED_ONLY = """
zones_conformed AS (
  SELECT TRY_CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_lookup)"""

CONFORM_LOCATIONS = f"WITH {_ZONES_CONFORMED_ONLY} SELECT * FROM zones_conformed"

FILTER_VALID_TRIPS = f"""
WITH {_CONFORMED} SELECT * FROM conformed
WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime
  AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0"""

FILTER_TRIP_KEYS = f"""
WITH {_CONFORMED} SELECT * FROM conformed
WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"""

FILTER_VALID_LOCATIONS = f"""
WITH {_ZONES_CONFORMED_ONLY} SELECT * FROM zones_conformed
WHERE location_id IS NOT NULL AND borough IS NOT NULL AND zone IS NOT NULL"""

FILTER_LOCATION_REQUIRED = f"""
WITH {_ZONES_CONFORMED_ONLY} SELECT * FROM zones_conformed
WHERE location_id IS NOT NULL AND borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL"""

FILL_TRIP_CHARGES = f"""
WITH {_CONFORMED}
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
       {_zero('extra')}, {_zero('mta_tax')}, {_zero('tip_amount')}, {_zero('tolls_amount')},
       {_zero('improvement_surcharge')}, total_amount, {_zero('congestion_surcharge')},
       {_zero('airport_fee')}, {_zero('cbd_congestion_fee')}
FROM conformed"""

FILL_SERVICE_ZONE = f"""
WITH {_ZONES_CONFORMED_ONLY}
SELECT location_id, borough, zone, coalesce(service_zone, 'Unknown') AS service_zone FROM zones_conformed"""

DEDUP_LOCATIONS = f"""
WITH {_ZONES_CONFORMED_ONLY}
SELECT location_id, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY borough, zone, service_zone) AS _rn
  FROM zones_conformed)
WHERE _rn = 1"""

DERIVE_TRIP_DURATION = f"""
WITH {_CONFORMED}
SELECT {_KEY}, (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS trip_duration
FROM conformed WHERE {_VALID_WHERE}"""

DERIVE_TRIP_DATE = f"""
WITH {_CONFORMED}
SELECT {_KEY}, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM conformed WHERE {_VALID_WHERE}"""

SURROGATE_LOCATION_KEY = f"WITH {_ZONES} SELECT location_id, location_sk FROM dim"

SURROGATE_TRIP_KEY = f"""
WITH {_SILVER}
SELECT {_KEY}, sha256(concat_ws('||', vendor_id, CAST(tpep_pickup_datetime AS VARCHAR),
                                CAST(tpep_dropoff_datetime AS VARCHAR))) AS trip_sk
FROM silver"""

LOOKUP_PICKUP_KEY = f"""
WITH {_SILVER},{_ZONES}
SELECT s.vendor_id, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.pu_location_id, s.do_location_id,
       d.location_sk AS pu_location_sk
FROM silver s LEFT JOIN dim d ON s.pu_location_id = d.location_id"""

LOOKUP_DROPOFF_KEY = f"""
WITH {_SILVER},{_ZONES}
SELECT s.vendor_id, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.pu_location_id, s.do_location_id,
       d.location_sk AS do_location_sk
FROM silver s LEFT JOIN dim d ON s.do_location_id = d.location_id"""

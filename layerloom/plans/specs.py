"""The trip warehouse as data: column mappings, keys, rules and defaults."""

from __future__ import annotations

from layerloom.operators.audit import AUDIT_COLUMNS
from layerloom.operators.conform import ColumnSpec
from layerloom.operators.quality import Rule

# Raw trip columns as delivered, in source order.
RAW_TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
)

# Their types in the newest files.  Older files have the same columns under other types and letter cases.
RAW_TRIP_TYPES = {c: "double" for c in RAW_TRIP_COLUMNS} | {
    "VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "RatecodeID": "bigint", "store_and_fwd_flag": "string",
    "PULocationID": "int", "DOLocationID": "int", "payment_type": "bigint"}

# Raw trip column -> conformed name and type, in source order.
TRIP_CONFORM = (
    ColumnSpec("VendorID", "vendor_id", "string", via="int"),
    ColumnSpec("tpep_pickup_datetime", "tpep_pickup_datetime", "timestamp_ntz"),
    ColumnSpec("tpep_dropoff_datetime", "tpep_dropoff_datetime", "timestamp_ntz"),
    ColumnSpec("passenger_count", "passenger_count", "int"),
    ColumnSpec("trip_distance", "trip_distance", "double"),
    ColumnSpec("RatecodeID", "rate_code_id", "int"),
    ColumnSpec("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ColumnSpec("PULocationID", "pu_location_id", "int"),
    ColumnSpec("DOLocationID", "do_location_id", "int"),
    ColumnSpec("payment_type", "payment_type", "int"),
    ColumnSpec("fare_amount", "fare_amount", "double"),
    ColumnSpec("extra", "extra", "double"),
    ColumnSpec("mta_tax", "mta_tax", "double"),
    ColumnSpec("tip_amount", "tip_amount", "double"),
    ColumnSpec("tolls_amount", "tolls_amount", "double"),
    ColumnSpec("improvement_surcharge", "improvement_surcharge", "double"),
    ColumnSpec("total_amount", "total_amount", "double"),
    ColumnSpec("congestion_surcharge", "congestion_surcharge", "double"),
    ColumnSpec("Airport_fee", "airport_fee", "double"),
    ColumnSpec("cbd_congestion_fee", "cbd_congestion_fee", "double"),
)
CONFORMED_TRIP_COLUMNS = tuple(s.target for s in TRIP_CONFORM)

# The natural key of a trip.
TRIP_KEY = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
            "pu_location_id", "do_location_id")

# Survivor order among rows of one key: the other columns in source order.
TRIP_SURVIVOR_ORDER = tuple(c for c in CONFORMED_TRIP_COLUMNS if c not in TRIP_KEY)

# Charges whose NULL or NaN becomes 0.0 in silver (fare and total are not).
TRIP_CHARGE_DEFAULTS = {
    "extra": 0.0, "mta_tax": 0.0, "tip_amount": 0.0, "tolls_amount": 0.0,
    "improvement_surcharge": 0.0, "congestion_surcharge": 0.0, "airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}

# Silver validity rules, in reporting order.  NaN fails none of the comparisons.
TRIP_RULES = (
    Rule("vendor_missing", "vendor_id IS NULL"),
    Rule("pickup_missing", "tpep_pickup_datetime IS NULL"),
    Rule("dropoff_missing", "tpep_dropoff_datetime IS NULL"),
    Rule("pu_location_missing", "pu_location_id IS NULL"),
    Rule("do_location_missing", "do_location_id IS NULL"),
    Rule("dropoff_not_after_pickup",
         "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
         " AND tpep_pickup_datetime >= tpep_dropoff_datetime"),
    Rule("distance_not_positive", "trip_distance IS NULL OR trip_distance <= 0"),
    Rule("fare_negative", "fare_amount IS NULL OR fare_amount < 0"),
    Rule("total_negative", "total_amount IS NULL OR total_amount < 0"),
)

# The same checks grouped as two filters: row values, then key completeness.
TRIP_VALUE_FILTER = (
    "vendor_id IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime"
    " AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0")
TRIP_KEY_FILTER = " AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY)

# Published silver trip columns (audit columns follow).
SILVER_TRIP_COLUMNS = (
    "vendor_id", "trip_date", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "trip_duration", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee",
)
SILVER_TRIP_TABLE_COLUMNS = SILVER_TRIP_COLUMNS + AUDIT_COLUMNS
SILVER_TRIP_TYPES = {s.target: s.type for s in TRIP_CONFORM} | {
    "trip_date": "date", "trip_duration": "double",
    "_ingested_date": "date", "_data_source": "string", "_load_timestamp": "timestamp_ntz"}

# The trip fact: silver without audit, location ids replaced by keys.
FACT_TRIP_COLUMNS = (
    "trip_sk", "vendor_id", "trip_date", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "trip_duration", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pu_location_sk", "do_location_sk", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee",
)

# Parts of the hashed trip key, in order (not the full natural key).
TRIP_SK_PARTS = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")

# Raw zone columns and their conformed form.
RAW_ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")
ZONE_CONFORM = (
    ColumnSpec("LocationID", "location_id", "int"),
    ColumnSpec("Borough", "borough", "string"),
    ColumnSpec("Zone", "zone", "string"),
    ColumnSpec("service_zone", "service_zone", "string"),
)
ZONE_KEY = ("location_id",)
ZONE_SURVIVOR_ORDER = ("borough", "zone", "service_zone")
ZONE_RULES = (
    Rule("location_missing", "location_id IS NULL"),
    Rule("borough_missing", "borough IS NULL"),
    Rule("zone_missing", "zone IS NULL"),
)
# Required as coded; leaving it out keeps zones without a service zone.
ZONE_SERVICE_RULE = Rule("service_zone_missing", "service_zone IS NULL")
ZONE_SERVICE_DEFAULT = "Unknown"
SILVER_ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")
DIM_LOCATION_COLUMNS = ("location_sk", "location_id", "borough", "zone", "service_zone")

# Service zone value that marks an airport.
AIRPORT_SERVICE_ZONE = "Airports"

# Default source labels written into the audit columns.
TRIP_SOURCE_LABEL = "raw/trip_records"
ZONE_SOURCE_LABEL = "raw/zone_lookup"
FEED_SOURCE_LABEL = "raw/trip_feed"

"""Schemas and column names of the raw, clean and categorised trip layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip file fields in file order, each with its raw-table name and Spark type.
TRIP_FILE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("VendorID", "vendor_id", T.LongType()),
    ("tpep_pickup_datetime", "pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", "dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", "passenger_count", T.LongType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    ("RatecodeID", "ratecode_id", T.LongType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("PULocationID", "pu_location_id", T.LongType()),
    ("DOLocationID", "do_location_id", T.LongType()),
    ("payment_type", "payment_type", T.LongType()),
    ("fare_amount", "fare_amount", T.DoubleType()),
    ("extra", "extra", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("tip_amount", "tip_amount", T.DoubleType()),
    ("tolls_amount", "tolls_amount", T.DoubleType()),
    ("improvement_surcharge", "improvement_surcharge", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", T.DoubleType()),
    ("Airport_fee", "airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", "cbd_congestion_fee", T.DoubleType()),
]

SOURCE_FILE = "source_file"

# Schema used to read landed trip Parquet files: the file fields plus the
# landing path of the file that carried each row.
TRIP_FILE_SCHEMA = T.StructType(
    [T.StructField(f, t, True) for f, _, t in TRIP_FILE_FIELDS]
    + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

RAW_COLUMNS: list[str] = [raw for _, raw, _ in TRIP_FILE_FIELDS]
RAW_TYPES: dict[str, T.DataType] = {raw: t for _, raw, t in TRIP_FILE_FIELDS}
RAW_SCHEMA = T.StructType([T.StructField(raw, t, True) for _, raw, t in TRIP_FILE_FIELDS])

# The 11 raw columns that survive cleaning, in output order.
KEPT_COLUMNS: list[str] = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "tip_amount", "total_amount",
]
DERIVED_COLUMNS: list[str] = [
    "trip_duration_min", "pickup_hour", "pickup_dow", "avg_speed_mph", "tip_percentage",
]
CLEAN_COLUMNS: list[str] = KEPT_COLUMNS + DERIVED_COLUMNS
LABEL_COLUMNS: list[str] = ["distance_category", "time_period", "day_type"]
METRIC_COLUMNS: list[str] = CLEAN_COLUMNS + LABEL_COLUMNS

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType(), True),
    T.StructField("borough", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

"""Text exports, drifting Parquet files and idempotent file loads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import storage
from tripmart.schemas import RAW_COLUMNS
from tripmart.sources import files

LINES_SCHEMA = "file_name string, line_no bigint, line string"

# Made-up export lines for the test: headers differ in order and case, one file
# starts with a byte-order mark, and some values are deliberately broken.
CSV_LINES = [
    ("a.csv", 1, "﻿VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,payment_type"),
    ("a.csv", 2, "1,2025-01-06 08:00:00,2025-01-06 08:10:00,2.5,10.5,1"),
    ("a.csv", 3, "2,2025-01-06 09:00:00,2025-01-06 09:20:00,3.0,abc,2"),
    ("a.csv", 4, "   "),
    ("a.csv", 5, "2,2025-01-06 09:00:00,2025-01-06 09:20:00,3.0"),
    ("b.csv", 1, "fare_amount,VENDOR_ID,trip_distance"),
    ("b.csv", 2, " 7.25 ,2,1e1"),
    ("b.csv", 3, ",1,"),
]
JSON_LINES = [
    ("c.json", 1, '{"VendorID": 1, "TRIP_DISTANCE": 2.5, "fare_amount": 10, "store_and_fwd_flag": "N"}'),
    ("c.json", 2, '{"vendor_id": "2", "trip_distance": 1.5}'),
    ("c.json", 3, '{"VendorID": 1.5}'),
    ("c.json", 4, '{"VendorID": 2, "tpep_pickup_datetime": "2025-01-06 08:00:00", "payment_type": null, '
                  '"unknown_key": 5}'),
    ("c.json", 5, '{"VendorID": 1'),
    ("c.json", 6, '[1, 2]'),
    ("c.json", 7, ''),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(CSV_LINES + JSON_LINES, LINES_SCHEMA)


def by_line(df):
    return {(r.file_name, r.line_no): r for r in df.collect()}


def test_drifting_parquet_files_read_into_one_schema(spark, scratch):
    folder = f"{scratch}/landed_{uuid.uuid4().hex}"
    first = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 6, 8), 2.5, 1.25, 0.75)],
        T.StructType([T.StructField("VendorID", T.IntegerType()),
                      T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
                      T.StructField("trip_distance", T.DoubleType()),
                      T.StructField("airport_fee", T.DoubleType()),
                      T.StructField("cbd_congestion_fee", T.DoubleType())]))
    second = spark.createDataFrame(
        [(2, dt.datetime(2025, 2, 6, 8), 3.5, 1.75)],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, trip_distance double, Airport_fee double")
    first.write.parquet(f"{folder}/f1")
    second.write.parquet(f"{folder}/f2")
    raw = files.read_landed_trips(spark, [f"{folder}/f1", f"{folder}/f2"])
    assert raw.columns == RAW_COLUMNS
    got = {r.vendor_id: r for r in raw.collect()}
    assert got[1].airport_fee == 1.25 and got[1].cbd_congestion_fee == 0.75
    assert got[2].airport_fee == 1.75 and got[2].cbd_congestion_fee is None


def test_new_file_loads_are_idempotent(spark):
    trips = spark.createDataFrame(
        [(1, "s3/land/trips_2025-01.parquet"), (2, "s3/land/trips_2025-01.parquet"),
         (3, "s3/land/trips_2025-02.parquet"), (4, "s3/land/trips_2025-03.parquet")],
        "vendor_id bigint, source_file string")
    for c in RAW_COLUMNS[1:]:
        trips = trips.withColumn(c, F.lit(None).cast(files.TRIP_FILE_SCHEMA[
            [f for f, raw, _ in files.TRIP_FILE_FIELDS if raw == c][0]].dataType))
    trips = trips.select(*RAW_COLUMNS, "source_file")
    stage = spark.createDataFrame([("s3/land/trips_2025-01.parquet", 100), ("s3/land/trips_2025-02.parquet", 50),
                                   ("s3/land/notes.txt", 5)], "file_name string, size_bytes bigint")
    layer = f"load_{uuid.uuid4().hex[:8]}"
    history = spark.createDataFrame(
        [("s3/land/trips_2025-02.parquet", dt.datetime(2025, 3, 1), "LOAD_FAILED", 0, 1, "bad")],
        "file_name string, last_load_time timestamp_ntz, status string, row_count bigint, "
        "error_count bigint, first_error string")
    storage.save_table(history, layer, "load_history")
    storage.save_table(trips.limit(0).drop("source_file").withColumn("source_file", F.lit(None).cast("string")),
                       layer, "trips")
    files.load_new_files(trips, stage, layer, "load_history", layer, "trips", load_time="2025-04-01 00:00:00")
    assert sorted(r.vendor_id for r in spark.table(f"{layer}.trips").collect()) == [1, 2, 3]
    files.load_new_files(trips, stage, layer, "load_history", layer, "trips", load_time="2025-04-02 00:00:00")
    assert spark.table(f"{layer}.trips").count() == 3
    status = {r.file_name: r for r in files.file_load_status(stage, spark.table(f"{layer}.load_history")).collect()}
    assert status["s3/land/trips_2025-02.parquet"].attempts == 2
    assert status["s3/land/trips_2025-02.parquet"].last_status == "LOADED"
    assert not status["s3/land/trips_2025-01.parquet"].pending
    assert not status["s3/land/notes.txt"].pending


def test_matching_is_on_the_whole_path(spark):
    stage = spark.createDataFrame([("x/trips_2025-01_a.parquet",), ("x/trips_2025-04_a.parquet",),
                                   ("x/trips_2025-01_a.parquet.bak",)], "file_name string")
    got = [r.file_name for r in files.matching_files(stage, ".*_2025-0[1-3]_.*[.]parquet").collect()]
    assert got == ["x/trips_2025-01_a.parquet"]


def test_rows_outside_their_file_month(spark):
    df = spark.createDataFrame(
        [("t_2025-02.parquet", dt.datetime(2025, 1, 31, 23, 59)), ("t_2025-02.parquet", dt.datetime(2025, 2, 1)),
         ("t_2025-02.parquet", dt.datetime(2025, 3, 1)), ("t_2025-02.parquet", None)],
        "source_file string, pickup_datetime timestamp_ntz")
    row = files.out_of_month_rows(df).first()
    assert (row.file_month, row.total_rows, row.earlier_rows, row.later_rows) == (dt.date(2025, 2, 1), 4, 1, 1)

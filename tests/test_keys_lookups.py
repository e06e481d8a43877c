"""Surrogate keys, sequence ids, lookup change feeds, history and enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import keys
from tripmart.schemas import ZONE_LOOKUP_SCHEMA


def test_surrogate_keys_are_stable_and_separate_null_from_text(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 6, 8)), (1, dt.datetime(2025, 1, 6, 8)), (2, dt.datetime(2025, 1, 6, 8)),
         (None, dt.datetime(2025, 1, 6, 8)), (1, None)],
        "vendor_id bigint, pickup_datetime timestamp_ntz")
    got = [r.trip_key for r in keys.with_surrogate_key(df, ["vendor_id", "pickup_datetime"]).collect()]
    again = [r.trip_key for r in keys.with_surrogate_key(df.repartition(3), ["vendor_id", "pickup_datetime"])
             .orderBy(F.col("vendor_id").asc_nulls_first(), "pickup_datetime").collect()]
    assert got[0] == got[1]
    assert len(set(got)) == 4
    assert all(k is not None for k in got)
    assert sorted(again) == sorted(got)


def test_sequence_ids_are_dense_and_follow_the_order_even_for_a_hot_value(spark):
    # A third of the rows share one pickup time, so one value spans several partitions.
    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i % 50 if i % 3 else 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "n bigint, pickup_datetime timestamp_ntz")
    for parts in (1, 4, 9):
        got = keys.with_sequence_id(df, "pickup_datetime", partitions=parts).collect()
        ids = sorted(r.trip_id for r in got)
        assert ids == list(range(1, 601)), parts
        ordered = [r.pickup_datetime for r in sorted(got, key=lambda r: r.trip_id)]
        assert ordered == sorted(ordered), parts


def test_sequence_ids_put_null_last_and_honour_start_and_step(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2),), (None,), (dt.datetime(2025, 1, 1),)],
                               "pickup_datetime timestamp_ntz")
    got = sorted((r.trip_id, r.pickup_datetime) for r in
                 keys.with_sequence_id(df, "pickup_datetime", start=10, step=5).collect())
    assert got == [(10, dt.datetime(2025, 1, 1)), (15, dt.datetime(2025, 1, 2)), (20, None)]


def lookup(spark, rows):
    return spark.createDataFrame(rows, ZONE_LOOKUP_SCHEMA)

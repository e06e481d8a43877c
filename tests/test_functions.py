"""Reusable column functions and their SQL registration."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.functions import register_sql_functions
from tripmart.functions.columns import (
    cents_to_dollars,
    distance_km,
    exact_mean,
    exact_sum,
    minutes_between,
    rounded_share,
    sunday_weekday,
    surrogate_key,
    zone_label,
)


def test_minutes_are_whole_and_truncated(spark):
    start = dt.datetime(2025, 1, 6, 8, 0, 0)
    ends = [59, 60, 119, 3600, 0]
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=s)) for s in ends],
                               "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("pickup_datetime", "dropoff_datetime")).collect()]
    assert got == [0, 1, 1, 60, 0]


def test_unit_conversions_in_dataframes_and_sql(spark):
    df = spark.createDataFrame([(10.0, 1234)], "miles double, cents bigint")
    row = df.select(distance_km("miles").alias("km"), cents_to_dollars("cents").alias("usd")).first()
    assert row.km == pytest.approx(16.0934)
    assert row.usd == pytest.approx(12.34)
    register_sql_functions(spark)
    row = spark.sql("SELECT distance_km(10.0D) AS km, cents_to_dollars(1234L) AS usd").first()
    assert row.km == pytest.approx(16.0934)
    assert row.usd == pytest.approx(12.34)


def test_money_sums_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "amount double")
    for parts in (1, 3, 7):
        row = df.repartition(parts).agg(exact_sum("amount").alias("s"), exact_mean("amount").alias("m"),
                                        exact_mean("amount").alias("f")).first()
        assert row.s == 1.0
        assert row.m == 0.1
        assert row.f == 0.1


def test_means_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    row = df.agg(exact_mean("amount").alias("m"), exact_mean("amount").alias("f")).first()
    assert row.m is None and row.f is None


def test_shares_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 800), (0, 5)], "part bigint, whole bigint")
    got = [r[0] for r in df.select(rounded_share("part", "whole")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.13, 0.0]


def test_labels_and_weekdays(spark):
    df = spark.createDataFrame([(7, dt.date(2025, 1, 5)), (None, dt.date(2025, 1, 11))], "zone bigint, d date")
    got = [tuple(r) for r in df.select(zone_label("zone"), sunday_weekday("d")).collect()]
    assert got == [("Zone 7", 0), (None, 6)]


def test_surrogate_keys_do_not_collide_by_concatenation(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("", None), (None, "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4


def test_sums_keep_small_amounts_and_carry_nan(spark):
    small = spark.range(1000).select(F.lit(0.004).alias("x"))
    assert small.agg(exact_sum("x")).first()[0] == 4.0
    odd = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert math.isnan(odd.agg(exact_sum("x")).first()[0])
    assert odd.where("x IS NULL").agg(exact_sum("x"), exact_mean("x")).first()[:] == (None, None)

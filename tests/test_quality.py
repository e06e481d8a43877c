"""Data tests must be seen to fail: each kind runs over relations with planted violations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from tripmart.operators import cleaning, marts, quality
from tripmart.plans import pipeline
from tripmart.schemas import ZONE_LOOKUP_SCHEMA


def test_suite_has_38_tests(spark):
    checks = quality.all_checks()
    assert len(checks) == 38
    assert len({(c.table, c.name) for c in checks}) == 38


def test_staging_checks_fail_once_per_planted_violation(spark):
    clean = cleaning.clean_trips(raw_frame(spark, [trip(vendor_id=i) for i in range(3)]))
    dirty = clean.union(clean.limit(1).withColumn("fare_amount", F.lit(-1.0))) \
        .union(clean.limit(1).withColumn("trip_distance", F.lit(100.5))) \
        .union(clean.limit(1).withColumn("dropoff_datetime", F.col("pickup_datetime"))) \
        .union(clean.limit(1).withColumn("pu_location_id", F.lit(None).cast("bigint")))
    report = {r.check_name: r.failures for r in
              quality.count_failures({"clean_trips": dirty}, quality.staging_checks()).collect()}
    assert report["check_fares"] == 1
    assert report["check_distances"] == 1
    assert report["check_chronology"] == 1
    assert report["not_null_pu_location_id"] == 1
    assert report["not_null_fare_amount"] == 0


def test_intermediate_checks_catch_bad_labels_and_speed(spark):
    metrics = cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, [trip()])))
    dirty = metrics.union(metrics.withColumn("time_period", F.lit("midi"))) \
        .union(metrics.withColumn("avg_speed_mph", F.lit(150.0))) \
        .union(metrics.withColumn("day_type", F.lit(None).cast("string")))
    report = {r.check_name: r.failures for r in
              quality.count_failures({"trip_metrics": dirty}, quality.intermediate_checks()).collect()}
    assert report["accepted_values_time_period"] == 1
    assert report["accepted_values_day_type"] == 0
    assert report["not_null_day_type"] == 1
    assert report["check_speed"] == 1
    assert quality.check_labels(dirty).count() == 1


def test_uniqueness_and_daily_totals(spark):
    daily = marts.daily_summary(cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, [trip()]))))
    dirty = daily.union(daily).union(daily.withColumn("trip_date", F.lit(dt.date(2025, 2, 1)))
                                     .withColumn("total_revenue", F.lit(-5.0)))
    assert quality.check_unique(dirty, "trip_date").first().row_count == 2
    assert quality.check_daily_totals(dirty).count() == 1


def test_grade_limits_must_be_exceeded(spark):
    report = spark.createDataFrame(
        [("t", f"c{n}", n) for n in (0, 10, 11, 100, 101)], "table_name string, check_name string, failures bigint")
    got = {r.failures: (r.grade, r.blocking) for r in quality.grade_checks(report).collect()}
    assert got == {0: ("pass", False), 10: ("pass", False), 11: ("warn", False),
                   100: ("warn", False), 101: ("error", True)}
    warn_only = {r.failures: r.grade for r in quality.grade_checks(report, severity="warn").collect()}
    assert warn_only[101] == "warn"


@pytest.mark.parametrize("age, status", [
    (dt.timedelta(hours=48), "pass"),
    (dt.timedelta(hours=48, seconds=1), "warn"),
    (dt.timedelta(hours=96), "warn"),
    (dt.timedelta(hours=96, seconds=1), "error"),
    (-dt.timedelta(hours=2), "pass"),
])
def test_freshness_grades(spark, age, status):
    as_of = dt.datetime(2026, 1, 3)
    raw = raw_frame(spark, [trip(pickup_datetime=as_of - age), trip(pickup_datetime=None, dropoff_datetime=None)])
    row = quality.check_freshness(raw, "2026-01-03 00:00:00").first()
    assert row.status == status
    assert row.age_hours == pytest.approx(age.total_seconds() / 3600)


def test_freshness_without_pickups(spark):
    raw = raw_frame(spark, [trip(pickup_datetime=None, dropoff_datetime=None)])
    row = quality.check_freshness(raw, "2026-01-03 00:00:00").first()
    assert (row.max_loaded_at, row.age_hours, row.status) == (None, None, "error")


def test_relationship_reports_unknown_zone_ids(spark):
    rows = [trip(vendor_id=1, pu_location_id=1, do_location_id=2),
            trip(vendor_id=2, pu_location_id=300, do_location_id=2),
            trip(vendor_id=3, pu_location_id=300, do_location_id=301)]
    facts = cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows)))
    lookup = spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")], ZONE_LOOKUP_SCHEMA)
    got = sorted(tuple(r) for r in quality.check_relationship(
        facts, ["pu_location_id", "do_location_id"], lookup, "location_id").collect())
    assert got == [("do_location_id", 301, 1), ("pu_location_id", 300, 2)]


def test_expression_check_passes_null(spark):
    df = spark.createDataFrame([(10.0, 12.0), (10.0, 9.0), (None, 5.0)], "fare_amount double, total_amount double")
    bad = quality.check_expression(df, F.col("total_amount") >= F.col("fare_amount")).collect()
    assert [tuple(r) for r in bad] == [(10.0, 9.0)]


def test_duplicates_treat_null_as_equal(spark):
    rows = [trip(vendor_id=1, passenger_count=None)] * 3 + [trip(vendor_id=2)] * 2 + [trip(vendor_id=3)]
    got = {r.vendor_id: r.copies for r in quality.duplicate_rows(raw_frame(spark, rows)).collect()}
    assert got == {1: 3, 2: 2}


def test_only_rows_that_may_repeat_are_grouped_whole(spark):
    rows = [trip(vendor_id=i) for i in range(50)] + [trip(vendor_id=7)]
    report = quality.duplicate_rows(raw_frame(spark, rows))
    assert [(r.vendor_id, r.copies) for r in report.collect()] == [(7, 2)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_profile_counts_nulls_and_orders_by_value(spark):
    rows = [trip(vendor_id=1, trip_distance=9.5), trip(vendor_id=2, trip_distance=10.0),
            trip(vendor_id=3, trip_distance=None)]
    prof = {r.column_name: r for r in quality.profile_table(raw_frame(spark, rows)).collect()}
    assert prof["trip_distance"].null_count == 1
    assert prof["trip_distance"].row_count == 3
    assert float(prof["trip_distance"].min_value) == 9.5
    assert float(prof["trip_distance"].max_value) == 10.0
    assert prof["vendor_id"].position == 1 and prof["vendor_id"].data_type == "bigint"


def test_null_payment_code_passes_cleaning_and_fails_its_mart_test(spark):
    raw = raw_frame(spark, [trip(vendor_id=1), trip(vendor_id=2, payment_type=None)])
    report = pipeline.publish_marts(raw, "gate_test")
    rows = report.collect()
    assert len(rows) == 38
    failing = [(r.layer, r.check_name) for r in rows if r.status == "fail"]
    assert failing == [("marts", "not_null_payment_type")]
    assert spark.table("gate_test.tips_by_payment_type").count() == 2


def test_failing_intermediate_layer_stops_the_marts(spark, monkeypatch):
    raw = raw_frame(spark, [trip()])
    real = pipeline.define_intermediate

    def broken(clean, name="trip_metrics"):
        return real(clean, name).withColumn("day_type", F.lit("holiday"))

    monkeypatch.setattr(pipeline, "define_intermediate", broken)
    rows = pipeline.publish_marts(raw, "gate_stop").collect()
    statuses = {(r.layer, r.status) for r in rows}
    assert ("intermediate", "fail") in statuses
    assert {r.status for r in rows if r.layer == "marts"} == {"skipped"}
    assert not spark.catalog.tableExists("gate_stop.daily_summary")


def test_failing_staging_layer_skips_everything_after_it(spark, monkeypatch):
    raw = raw_frame(spark, [trip(vendor_id=1), trip(vendor_id=2)])
    real = pipeline.define_staging

    def broken(raw, name="clean_trips"):
        return real(raw, name).withColumn("fare_amount", F.lit(-1.0))

    monkeypatch.setattr(pipeline, "define_staging", broken)
    rows = pipeline.publish_marts(raw, "gate_staging").collect()
    fails = {(r.layer, r.check_name, r.failures) for r in rows if r.status == "fail"}
    assert fails == {("staging", "check_fares", 2)}
    assert {r.status for r in rows if r.layer != "staging"} == {"skipped"}
    assert len(rows) == 38
    assert not spark.catalog.tableExists("gate_staging.fact_trips")

"""Aggregate marts, dashboard datasets and window reports on hand-built rows and on sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.operators import marts
from trip_rows import formatted_plan, raw_frame, trip
from tripmart.operators import cleaning, marts
from tripmart.plans import jobs


def metrics_of(spark, rows):
    return cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows)))


def test_trip_counts_on_its_pickup_date(spark):
    rows = [trip(pickup_datetime=dt.datetime(2025, 1, 6, 23, 55), seconds=900)]
    got = marts.daily_summary(metrics_of(spark, rows)).collect()
    assert [(r.trip_date, r.total_trips) for r in got] == [(dt.date(2025, 1, 6), 1)]


def test_unknown_and_missing_payment_codes_are_separate_rows(spark):
    rows = [trip(vendor_id=1, payment_type=0), trip(vendor_id=2, payment_type=5),
            trip(vendor_id=3, payment_type=None), trip(vendor_id=4, payment_type=1),
            trip(vendor_id=5, payment_type=1, tip_amount=4.0)]
    got = {r.payment_type: r for r in marts.tips_by_payment_type(metrics_of(spark, rows)).collect()}
    assert {k: v.payment_label for k, v in got.items()} == {0: "Autre", 5: "Autre", None: "Autre", 1: "Carte"}
    assert got[1].total_trips == 2
    assert got[1].avg_tip == pytest.approx(3.0)
    assert got[1].total_tips == pytest.approx(6.0)
    assert got[1].avg_tip_pct == pytest.approx(30.0)


def test_kpis_do_not_weight_days_by_trips(spark):
    rows = [trip(vendor_id=1, pickup_datetime=dt.datetime(2025, 1, 6, 8), total_amount=10.0)]
    rows += [trip(vendor_id=i, pickup_datetime=dt.datetime(2025, 1, 7, 8 + i), total_amount=30.0) for i in (2, 3, 4)]
    kpi = marts.kpi_summary(marts.daily_summary(metrics_of(spark, rows))).collect()
    assert len(kpi) == 1
    assert kpi[0].total_days == 2
    assert kpi[0].total_trips == 4
    assert kpi[0].avg_revenue_per_trip == pytest.approx(20.0)
    assert kpi[0].total_revenue == pytest.approx(100.0)


def test_kpis_of_no_days(spark):
    empty = marts.daily_summary(metrics_of(spark, [trip(fare_amount=-1.0)]))
    kpi = marts.kpi_summary(empty).collect()
    assert len(kpi) == 1
    assert kpi[0].total_days == 0
    assert kpi[0].total_trips is None and kpi[0].total_revenue is None


def test_zone_shares_round_half_away_from_zero(spark):
    rows = [trip(vendor_id=z, pu_location_id=z) for z in (1, 2, 3)]
    got = [r.popularity_pct for r in marts.zone_analysis(metrics_of(spark, rows)).collect()]
    assert got == [33.33, 33.33, 33.33]
    rows = [trip(vendor_id=i, pu_location_id=1 if i < 7 else 2) for i in range(8)]
    got = {r.zone_id: r.popularity_pct for r in marts.zone_analysis(metrics_of(spark, rows)).collect()}
    assert got == {1: 87.5, 2: 12.5}


def test_ties_share_a_rank(spark):
    rows = []
    for zone, n in ((7, 5), (8, 5), (9, 3)):
        rows += [trip(vendor_id=zone * 10 + i, pu_location_id=zone) for i in range(n)]
    zones = marts.zone_analysis(metrics_of(spark, rows))
    got = {r.zone_id: r.zone_rank for r in marts.zone_rank(zones).collect()}
    assert got == {7: 1, 8: 1, 9: 3}


def test_moving_average_and_day_over_day_follow_row_order(spark):
    rows = []
    for day, n in ((1, 10), (2, 20), (20, 60)):
        rows += [trip(vendor_id=day * 100 + i, pickup_datetime=dt.datetime(2025, 1, day, 0, 0) + dt.timedelta(minutes=i))
                 for i in range(n)]
    daily = marts.daily_summary(metrics_of(spark, rows))
    avg = [(r.trip_date.day, r.moving_avg_trips) for r in marts.moving_average(daily).orderBy("trip_date").collect()]
    assert avg == [(1, 10.0), (2, 15.0), (20, 30.0)]
    diff = [(r.trip_date.day, r.diff_trips) for r in marts.diff_vs_yesterday(daily).orderBy("trip_date").collect()]
    assert diff == [(1, None), (2, 10), (20, 40)]


def test_monthly_drift_compares_with_the_previous_month_with_data(spark):
    rows = [trip(vendor_id=1, pickup_datetime=dt.datetime(2025, 1, 5, 8), total_amount=10.0),
            trip(vendor_id=2, pickup_datetime=dt.datetime(2025, 3, 5, 8), total_amount=20.0),
            trip(vendor_id=3, pickup_datetime=dt.datetime(2025, 3, 6, 8), total_amount=20.0)]
    got = marts.monthly_drift(marts.daily_summary(metrics_of(spark, rows))).orderBy("trip_month").collect()
    assert [r.trip_month for r in got] == [dt.date(2025, 1, 1), dt.date(2025, 3, 1)]
    assert got[0].trips_change_pct is None
    assert got[1].trips_change_pct == pytest.approx(100.0)
    assert got[1].revenue_change_pct == pytest.approx(100.0)


def test_ordered_dashboard_datasets(spark, data_root):
    sf = f"{data_root}/sf0.001"
    days = [r.trip_date for r in jobs.daily_series(spark, sf).collect()]
    assert days == sorted(days)
    hours = [r.pickup_hour for r in jobs.hourly_series(spark, sf).collect()]
    assert hours == sorted(hours)
    zones = [(r.total_trips, r.zone_id) for r in jobs.zones_by_volume(spark, sf).collect()]
    assert zones == sorted(zones, key=lambda z: (-z[0], z[1]))
    top = jobs.top_zones(spark, sf).collect()
    assert len(top) == min(20, len(zones))
    assert [r.zone for r in top] == [f"Zone {z}" for _, z in zones[:20]]


def test_every_mart_adds_up_to_the_fact_count(spark, data_root):
    sf = f"{data_root}/sf0.001"
    facts = jobs.fact_trips(spark, sf).count()
    assert facts > 0
    for name in ["daily_summary", "zone_analysis", "hourly_patterns", "revenue_by_day_of_week",
                 "tips_by_payment_type", "speed_by_time_period", "weekday_vs_weekend"]:
        total = getattr(jobs, name)(spark, sf).agg(F.sum("total_trips")).first()[0]
        assert total == facts, name


def test_results_do_not_depend_on_partitioning(spark, data_root):
    sf = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.daily_summary(spark, sf).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.daily_summary(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_marts_aggregate_partially_before_the_shuffle(spark, data_root):
    metrics = cleaning.trip_metrics(cleaning.clean_trips(jobs.landed_trips(spark, f"{data_root}/sf0.001")))
    plan = formatted_plan(marts.zone_analysis(metrics))
    assert "partial_count" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_named_zone_pairs_keep_zones_without_a_name(spark):
    metrics = spark.createDataFrame([(1, 2, 10.0), (1, 2, 5.0), (2, 9, 1.0)],
                                    "pu_location_id long, do_location_id long, total_amount double")
    lookup = spark.createDataFrame([(1, "A", " one"), (2, None, "two")], "location_id long, borough string, zone string")
    got = sorted(map(tuple, marts.zone_pair_flows_named(metrics, lookup).collect()))
    assert got == [(1, 2, "A", " one", None, "two", 2, 66.67, 7.5, 15.0),
                   (2, 9, None, "two", None, None, 1, 33.33, 1.0, 1.0)]


def test_payment_mix_compares_neighbouring_months_only(spark):
    months = {"2025-01": [1, 1, 1, None], "2025-02": [1, 1, 2, 2], "2025-04": [1]}
    rows = [(f"{m}-03 10:00:00", p) for m, codes in months.items() for p in codes]
    trips = spark.createDataFrame(rows, "t string, payment_type long").selectExpr(
        "cast(t AS timestamp_ntz) AS pickup_datetime", "payment_type")
    got = {(str(r[0])[:7], r[1]): tuple(r)[2:] for r in marts.payment_mix_drift(trips).collect()}
    assert len(got) == 9
    assert got["2025-01", 1] == (3, 75.0, None, None)
    assert got["2025-02", 1] == (2, 50.0, -25.0, False)
    assert got["2025-02", 2] == (2, 50.0, 50.0, False)
    assert got["2025-02", None] == (0, 0.0, -25.0, False)
    assert got["2025-04", 2] == (0, 0.0, None, None)

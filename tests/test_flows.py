"""Drop-off zones, zone-pair flows, borough roll-ups, hours by day type and rejections per file."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trip_rows import BASE_PICKUP, raw_frame, trip
from tripmart.operators import cleaning, marts, quality
from tripmart.plans import jobs


def metrics_of(spark, rows):
    return cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows)))


def names_frame(spark, pairs):
    return spark.createDataFrame(pairs, "zone_id bigint, borough string")


def test_pair_flows_match_a_brute_force_count(spark):
    # One hot pair carries most trips; a pair's reverse is its own row.
    pairs = [(1, 2)] * 9 + [(2, 1), (1, 1), (3, 2), (3, 2)]
    rows = [trip(vendor_id=i, pu_location_id=pu, do_location_id=do, total_amount=10.0 + i)
            for i, (pu, do) in enumerate(pairs)]
    got = {(r.pickup_zone_id, r.dropoff_zone_id): r for r in marts.zone_pair_flows(metrics_of(spark, rows)).collect()}
    counts = Counter(pairs)
    revenue = defaultdict(float)
    for i, p in enumerate(pairs):
        revenue[p] += 10.0 + i
    assert set(got) == set(counts)
    for p, n in counts.items():
        assert got[p].total_trips == n
        assert got[p].total_revenue == pytest.approx(revenue[p])
        assert got[p].avg_revenue == pytest.approx(revenue[p] / n)
        assert got[p].trip_share_pct == round(n * 100 / len(pairs), 2)


def test_dropoff_mart_counts_where_trips_end(spark):
    rows = [trip(vendor_id=i, pu_location_id=5, do_location_id=7 if i < 3 else 8) for i in range(4)]
    got = {r.zone_id: r.total_trips for r in marts.dropoff_zone_analysis(metrics_of(spark, rows)).collect()}
    assert got == {7: 3, 8: 1}


def test_borough_totals_keep_unknown_zones_under_null(spark):
    rows = [trip(vendor_id=1, pu_location_id=1, total_amount=10.10),
            trip(vendor_id=2, pu_location_id=2, total_amount=20.20),
            trip(vendor_id=3, pu_location_id=3, total_amount=5.00),
            trip(vendor_id=4, pu_location_id=99, total_amount=1.00),
            trip(vendor_id=5, pu_location_id=4, total_amount=2.00)]
    # Zone 99 has no lookup row; zone 4 has one without a borough.
    names = names_frame(spark, [(1, "North"), (2, "North"), (3, "South"), (4, None), (5, "East")])
    got = {r.borough: r for r in marts.borough_summary(metrics_of(spark, rows), names).collect()}
    assert set(got) == {"North", "South", None}
    assert (got["North"].zone_count, got["North"].total_trips) == (2, 2)
    assert got["North"].total_revenue == pytest.approx(30.30)
    assert got["North"].avg_revenue == pytest.approx(15.15)
    assert (got[None].zone_count, got[None].total_trips) == (2, 2)
    assert sum(r.trip_share_pct for r in got.values()) == pytest.approx(100.0)


def test_borough_totals_add_up_to_the_fact_count(spark, data_root):
    sf = f"{data_root}/odd"
    if not os.path.isdir(sf):
        sf = f"{data_root}/sf0.001"
    facts = jobs.fact_trips(spark, sf).count()
    got = jobs.borough_summary(spark, sf).agg(F.sum("total_trips"), F.sum("zone_count")).first()
    zones = jobs.zone_analysis(spark, sf).count()
    assert (got[0], got[1]) == (facts, zones)


def test_hours_by_day_type_split_the_hourly_mart(spark, data_root):
    sf = f"{data_root}/sf0.001"
    split = defaultdict(int)
    for r in jobs.hourly_by_day_type(spark, sf).collect():
        assert r.day_type in ("semaine", "weekend")
        split[r.pickup_hour] += r.total_trips
    hourly = {r.pickup_hour: r.total_trips for r in jobs.hourly_patterns(spark, sf).collect()}
    assert dict(split) == hourly


def test_rejections_per_file_add_up_to_the_report(spark, data_root):
    sf = f"{data_root}/sf0.001"
    per_file = defaultdict(lambda: [0, 0])
    files = set()
    for r in jobs.rejection_by_file(spark, sf).collect():
        files.add(r.source_file)
        per_file[r.rule][0] += r.failed_rows
        per_file[r.rule][1] += r.first_failed_rows
    total = {r.rule: [r.failed_rows, r.first_failed_rows] for r in jobs.rejection_report(spark, sf).collect()}
    assert dict(per_file) == total
    landed = {r.source_file for r in jobs.landed_trips(spark, sf, keep_source=True).select("source_file").distinct().collect()}
    assert files == landed


def test_rejections_per_file_on_built_rows(spark):
    rows = [trip(vendor_id=1), trip(vendor_id=2, fare_amount=-1.0), trip(vendor_id=3, trip_distance=0.0),
            trip(vendor_id=4)]
    raw = raw_frame(spark, rows).withColumn(
        "source_file", F.when(F.col("vendor_id") <= 2, "a.parquet").otherwise("b.parquet"))
    got = {(r.source_file, r.rule): (r.failed_rows, r.failed_pct)
           for r in quality.rejection_report(raw, by=["source_file"]).collect()}
    assert got[("a.parquet", "amounts")] == (1, 50.0)
    assert got[("a.parquet", "kept")] == (1, 50.0)
    assert got[("b.parquet", "distance")] == (1, 50.0)
    assert got[("b.parquet", "amounts")] == (0, 0.0)
    assert len(got) == 14


def test_daily_borough_rows_add_up_to_the_borough_summary(spark, data_root):
    sf = f"{data_root}/sf0.001"
    totals = defaultdict(lambda: [0, 0.0])
    for r in jobs.daily_by_borough(spark, sf).collect():
        totals[r.borough][0] += r.total_trips
        totals[r.borough][1] += r.total_revenue
    summary = {r.borough: r for r in jobs.borough_summary(spark, sf).collect()}
    assert set(totals) == set(summary)
    for b, (trips, revenue) in totals.items():
        assert trips == summary[b].total_trips
        assert revenue == pytest.approx(summary[b].total_revenue)


def test_daily_borough_rows_on_built_rows(spark):
    first, second = BASE_PICKUP, BASE_PICKUP.replace(day=7)
    rows = [trip(vendor_id=1, pickup_datetime=first, pu_location_id=1, total_amount=10.0),
            trip(vendor_id=2, pickup_datetime=first, pu_location_id=2, total_amount=20.0),
            trip(vendor_id=3, pickup_datetime=second, pu_location_id=1, total_amount=5.0),
            trip(vendor_id=4, pickup_datetime=second, pu_location_id=99, total_amount=1.0)]
    names = names_frame(spark, [(1, "North"), (2, "North")])
    got = {(r.trip_date.day, r.borough): (r.total_trips, r.total_revenue, r.avg_revenue)
           for r in marts.daily_by_borough(metrics_of(spark, rows), names).collect()}
    assert got == {(6, "North"): (2, 30.0, 15.0), (7, "North"): (1, 5.0, 5.0), (7, None): (1, 1.0, 1.0)}

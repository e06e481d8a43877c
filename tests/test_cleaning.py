"""Cleaning rules, derived columns and labels on hand-built boundary rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from trip_rows import formatted_plan, raw_frame, trip
from tripmart.operators import cleaning, quality
from tripmart.schemas import CLEAN_COLUMNS, METRIC_COLUMNS

# (case, changes from the base trip, first failed rule or None when kept)
EDGE_CASES = [
    ("base", {}, None),
    ("negative fare", {"fare_amount": -1.0}, "amounts"),
    ("negative total", {"total_amount": -1.0}, "amounts"),
    ("missing fare", {"fare_amount": None}, "amounts"),
    ("zero fare", {"fare_amount": 0.0}, None),
    ("missing tip", {"tip_amount": None}, None),
    ("negative tip", {"tip_amount": -1.0}, None),
    ("just under min distance", {"trip_distance": 0.09}, "distance"),
    ("min distance", {"trip_distance": 0.1}, None),
    ("max distance", {"trip_distance": 100.0, "seconds": 3600}, None),
    ("over max distance", {"trip_distance": 100.01, "seconds": 3600}, "distance"),
    ("missing pickup zone", {"pu_location_id": None}, "zones"),
    ("missing drop-off zone", {"do_location_id": None}, "zones"),
    ("zero seconds", {"seconds": 0}, "chronology"),
    ("drop-off first", {"seconds": -60}, "chronology"),
    ("59 seconds", {"seconds": 59}, "duration"),
    ("ten seconds across a minute", {"pickup_datetime": dt.datetime(2025, 1, 6, 8, 0, 55),
                                     "trip_distance": 0.5, "seconds": 10}, "duration"),
    ("exactly 120 mph", {"seconds": 60}, None),
    ("over 120 mph", {"trip_distance": 2.01, "seconds": 60}, "speed"),
    ("whole minute makes it fast", {"trip_distance": 2.5, "seconds": 119}, "speed"),
    ("daylight saving night", {"pickup_datetime": dt.datetime(2025, 3, 9, 1, 50),
                               "dropoff_datetime": dt.datetime(2025, 3, 9, 3, 10)}, None),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [trip(vendor_id=i, **changes) for i, (_, changes, _) in enumerate(EDGE_CASES)]
    return raw_frame(spark, rows)


def test_each_edge_row_is_kept_or_rejected_by_its_first_rule(edge_raw):
    kept = {r.vendor_id for r in cleaning.clean_trips(edge_raw).collect()}
    tagged = {r.vendor_id: r.rejected_rule for r in quality.quarantine_rejected_trips(edge_raw).collect()}
    for i, (case, _, rule) in enumerate(EDGE_CASES):
        if rule is None:
            assert i in kept and i not in tagged, case
        else:
            assert i not in kept and tagged.get(i) == rule, case


def test_kept_plus_rejected_equals_raw(edge_raw):
    kept = cleaning.clean_trips(edge_raw).count()
    rejected = quality.quarantine_rejected_trips(edge_raw).count()
    assert kept + rejected == edge_raw.count()


def test_derived_columns_of_the_base_row(spark):
    row = cleaning.clean_trips(raw_frame(spark, [trip()])).first()
    assert row.trip_duration_min == 10
    assert row.avg_speed_mph == pytest.approx(12.0)
    assert row.tip_percentage == pytest.approx(20.0)
    assert row.pickup_hour == 8
    assert row.pickup_dow == 1


def test_tip_share_edges(spark):
    rows = [trip(vendor_id=1, fare_amount=0.0), trip(vendor_id=2, tip_amount=None),
            trip(vendor_id=3, tip_amount=-1.0), trip(vendor_id=4, fare_amount=float("nan"))]
    got = {r.vendor_id: r.tip_percentage for r in cleaning.clean_trips(raw_frame(spark, rows)).collect()}
    assert got[1] == 0.0
    assert got[2] is None
    assert got[3] == pytest.approx(-10.0)
    assert math.isnan(got[4])


def test_duration_ignores_the_session_time_zone(spark):
    raw = raw_frame(spark, [trip(pickup_datetime=dt.datetime(2025, 3, 9, 1, 50),
                                 dropoff_datetime=dt.datetime(2025, 3, 9, 2, 30))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert cleaning.clean_trips(raw).first().trip_duration_min == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_layer_columns(edge_raw):
    clean = cleaning.clean_trips(edge_raw)
    assert clean.columns == CLEAN_COLUMNS
    assert cleaning.trip_metrics(clean).columns == METRIC_COLUMNS


def test_labels(spark):
    miles = [1.0, 1.01, 5.0, 5.01, 10.0, 10.01]
    rows = [trip(vendor_id=i, trip_distance=m, seconds=3600) for i, m in enumerate(miles)]
    got = {r.vendor_id: r.distance_category
           for r in cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows))).collect()}
    assert [got[i] for i in range(len(miles))] == ["court", "moyen", "moyen", "long", "long", "tres_long"]

    hours = {0: "nuit", 5: "nuit", 6: "rush_matinal", 9: "rush_matinal", 10: "journee", 15: "journee",
             16: "rush_soir", 19: "rush_soir", 20: "soiree", 23: "soiree"}
    rows = [trip(vendor_id=h, pickup_datetime=dt.datetime(2025, 1, 6, h, 0)) for h in hours]
    got = {r.vendor_id: r.time_period
           for r in cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows))).collect()}
    assert got == hours

    days = {3: (5, "semaine"), 4: (6, "weekend"), 5: (7, "weekend"), 6: (1, "semaine")}
    rows = [trip(vendor_id=d, pickup_datetime=dt.datetime(2025, 1, d, 12, 0)) for d in days]
    got = {r.vendor_id: (r.pickup_dow, r.day_type)
           for r in cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows))).collect()}
    assert got == days


def test_cleaning_filters_reach_the_parquet_scan(spark, scratch):
    path = f"{scratch}/pushdown_trips"
    raw_frame(spark, [trip()]).write.mode("overwrite").parquet(path)
    plan = formatted_plan(cleaning.clean_trips(spark.read.parquet(path)))
    assert "PushedFilters: [" in plan and "IsNotNull(pu_location_id)" in plan
    assert "GreaterThanOrEqual(trip_distance,0.1)" in plan
    assert "Exchange" not in plan


def test_long_trips_and_retention(spark):
    rows = [trip(vendor_id=1, trip_distance=20.0), trip(vendor_id=2, trip_distance=20.5),
            trip(vendor_id=3, trip_distance=None)]
    assert [r.vendor_id for r in cleaning.long_trips(raw_frame(spark, rows)).collect()] == [2]

    as_of = dt.date(2025, 3, 1)
    rows = [trip(vendor_id=1, pickup_datetime=dt.datetime(2025, 1, 30, 23, 59, 59)),
            trip(vendor_id=2, pickup_datetime=dt.datetime(2025, 1, 31, 0, 0)),
            trip(vendor_id=3, pickup_datetime=None, dropoff_datetime=None)]
    kept = sorted(r.vendor_id for r in cleaning.apply_retention(raw_frame(spark, rows), 29, as_of).collect())
    assert kept == [2, 3]


def test_rejection_report_counts_first_failures(edge_raw):
    report = {r.rule: r for r in quality.rejection_report(edge_raw).collect()}
    for name in cleaning.RULE_NAMES:
        expected = sum(1 for _, _, rule in EDGE_CASES if rule == name)
        assert report[name].first_failed_rows == expected, name
        assert report[name].failed_rows >= expected, name
    kept = sum(1 for _, _, rule in EDGE_CASES if rule is None)
    assert report["kept"].first_failed_rows == kept
    assert [r.rule for r in sorted(report.values(), key=lambda r: r.rule_order)] == [*cleaning.RULE_NAMES, "kept"]

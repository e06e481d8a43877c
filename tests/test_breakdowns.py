"""Revenue by charge, route travel times, duration rules and revenue under past zone names."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from trip_rows import BASE_PICKUP, formatted_plan, raw_frame, trip
from tripmart.operators import cleaning, marts
from tripmart.plans import jobs


def metrics_of(spark, rows):
    return cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows)))


def test_charges_add_up_and_gaps_are_counted(spark):
    exact = {"fare_amount": 10.0, "tip_amount": 2.0, "mta_tax": 0.5, "improvement_surcharge": 1.0}
    rows = [trip(**exact, total_amount=13.5), trip(**exact, total_amount=13.505),
            trip(**exact, total_amount=13.52), trip(**{**exact, "tip_amount": None}, total_amount=11.5),
            trip(**exact, total_amount=-1.0), trip(pickup_datetime=dt.datetime(2025, 2, 1), extra=None, **exact,
                                                   total_amount=13.0)]
    got = {r.trip_month.month: r for r in marts.revenue_breakdown(raw_frame(spark, rows)).collect()}
    assert (got[1].total_trips, got[1].mismatched_trips) == (4, 1)
    assert (got[1].fare_amount, got[1].tip_amount, got[1].airport_fee) == (40.0, 6.0, 0.0)
    assert got[1].unexplained == 0.03
    assert (got[2].unexplained, got[2].mismatched_trips) == (-0.5, 1)


def test_route_times_are_those_of_actual_trips(spark):
    rnd = random.Random(5)
    rows = [trip(do_location_id=rnd.choice([1, 1, 1, 2]), seconds=60 * rnd.randint(5, 40),
                 fare_amount=float(rnd.randint(5, 30))) for _ in range(150)] + [trip(do_location_id=3)]
    routes = defaultdict(list)
    for r in rows:
        minutes = (r["dropoff_datetime"] - r["pickup_datetime"]).seconds // 60
        routes[r["do_location_id"]].append((minutes, r["fare_amount"]))

    def smallest(values, percent):
        return sorted(values)[math.ceil(len(values) * percent / 100) - 1]

    got = {r.do_location_id: tuple(r)[3:] for r in marts.route_travel_times(metrics_of(spark, rows)).collect()}
    assert got == {zone: (len(v), smallest([m for m, _ in v], 50), smallest([m for m, _ in v], 90),
                          smallest([f for _, f in v], 50)) for zone, v in routes.items()}


def test_route_times_count_trips_without_copying_them(spark):
    routes = marts.route_travel_times(metrics_of(spark, [trip(), trip(do_location_id=3)]))
    assert "Generate" not in routes._jdf.queryExecution().optimizedPlan().toString()


def test_boundary_rule_counts_minutes_on_the_clock(spark):
    late = BASE_PICKUP.replace(second=55)
    rows = [trip(pickup_datetime=late, seconds=10, trip_distance=0.5), trip(pickup_datetime=late, seconds=600),
            trip(seconds=10, trip_distance=0.2)]
    raw = raw_frame(spark, rows)
    assert [r.trip_duration_min for r in cleaning.with_duration(raw, "boundary").collect()] == [1, 10, 0]
    impact = {r.duration_rule: r for r in marts.duration_rule_impact(raw).collect()}
    assert (impact["elapsed"].kept_trips, impact["boundary"].kept_trips) == (1, 2)
    assert impact["boundary"].avg_duration_min == 5.5
    assert impact["elapsed"].total_revenue == 15.0


def test_duration_rules_share_one_scan(spark, data_root):
    assert formatted_plan(jobs.duration_rule_impact(spark, f"{data_root}/sf0.001")).count("\n(1) Scan parquet") == 1

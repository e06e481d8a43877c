"""Published groups never cover fewer trips than asked for, and lose none that can be hidden."""

from __future__ import annotations

import datetime as dt

from tripmart.operators.anonymous import anonymous_groups

FACTS = ("vendor_id int, pu_location_id long, do_location_id long, pickup_datetime timestamp_ntz, time_period string, "
         "total_amount double")


def trips(count: int, pickup: int | None, dropoff: int, month: int = 1, period: str = "nuit", amount: float = 10.0):
    return [(i, pickup, dropoff, dt.datetime(2025, month, 1 + i), period, amount) for i in range(count)]


def test_small_groups_pass_to_coarser_levels_and_the_last_are_withheld(spark):
    lookup = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "location_id long, borough string")
    rows = [*trips(4, 1, 3), *trips(3, 1, 2, amount=20.0), *trips(2, 2, 1, amount=None),  # 3 and 2 make one of 5
            *trips(2, 3, 3), *trips(2, 9, 3, period="soiree"),  # both small in their boroughs, 4 in their month
            *trips(3, 1, 3, month=2)]
    got = {tuple(r) for r in anonymous_groups(spark.createDataFrame(rows + rows, FACTS), lookup, least=4).collect()}
    month = dt.date(2025, 1, 1)
    assert got == {
        (1, 1, 3, None, None, month, "nuit", 4, 10.0),
        (2, None, None, "North", "North", month, "nuit", 5, 20.0),
        (3, None, None, None, None, month, None, 4, 10.0),
    }


def test_no_trips_give_no_groups(spark):
    lookup = spark.createDataFrame([], "location_id long, borough string")
    assert anonymous_groups(spark.createDataFrame([], FACTS), lookup).collect() == []

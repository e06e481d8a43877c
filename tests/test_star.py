"""Star remodel and masked publication: keys resolve, totals are kept, exact times are gone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from tripmart.operators import cleaning
from tripmart.plans import star
from tripmart.schemas import ZONE_LOOKUP_SCHEMA


def facts_of(spark):
    rows = [trip(vendor_id=1, pu_location_id=1, do_location_id=2, payment_type=1),
            trip(vendor_id=2, pu_location_id=999, do_location_id=2, payment_type=None,
                 pickup_datetime=dt.datetime(2025, 1, 11, 23, 58, 17)),
            trip(vendor_id=1, pu_location_id=1, do_location_id=1, payment_type=7,
                 pickup_datetime=dt.datetime(2025, 2, 3, 6, 5, 59))]
    return cleaning.fact_trips(cleaning.trip_metrics(cleaning.clean_trips(raw_frame(spark, rows))))


def test_every_fact_key_resolves_to_one_dimension_row(spark):
    facts = facts_of(spark)
    lookup = spark.createDataFrame([(1, "A", "One", "S"), (2, "A", "Two", "S"), (3, "B", "Three", "S")],
                                   ZONE_LOOKUP_SCHEMA)
    fact = star.build_star(facts, lookup, "star_test")
    assert fact.count() == facts.count()
    dims = {"dim_date": "date_key", "dim_zone": "zone_key", "dim_payment": "payment_key"}
    for table, key in dims.items():
        dim = fact.sparkSession.table(f"star_test.{table}")
        assert dim.count() == dim.select(key).distinct().count(), table
    for col, table, key in [("date_key", "dim_date", "date_key"), ("pu_zone_key", "dim_zone", "zone_key"),
                            ("do_zone_key", "dim_zone", "zone_key"), ("payment_key", "dim_payment", "payment_key")]:
        dim = spark.table(f"star_test.{table}")
        missing = fact.join(dim, fact[col].eqNullSafe(dim[key]), "left_anti").count()
        assert missing == 0, col
    zones = {r.zone_key: r.zone for r in spark.table("star_test.dim_zone").collect()}
    assert zones[999] is None and zones[3] == "Three"
    dates = {r.date_key: r.day_type for r in spark.table("star_test.dim_date").collect()}
    assert dates[20250111] == "weekend" and dates[20250106] == "semaine"


def test_masked_trips_keep_totals_and_hide_exact_times(spark):
    facts = facts_of(spark)
    masked = star.mask_trips(facts)
    assert "vendor_id" not in masked.columns and "pickup_datetime" not in masked.columns
    assert not [c for c in masked.columns if "key" in c]
    rows = masked.collect()
    assert all(r.pickup_hour_start.minute == 0 and r.pickup_hour_start.second == 0 for r in rows)
    assert by_date(masked, "pickup_hour_start") == by_date(facts, "pickup_datetime")


def by_date(df, col):
    return sorted(tuple(r) for r in df.groupBy(F.to_date(col)).agg(F.count(F.lit(1)), F.sum("total_amount")).collect())

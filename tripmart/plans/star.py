"""Remodelled publications of the fact trips: a star schema and a masked copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import storage
from tripmart.functions.columns import PAYMENT_LABELS, iso_weekday, payment_label
from tripmart.operators.lookups import bounded_broadcast


def date_dimension(facts: DataFrame) -> DataFrame:
    """One row per pickup date present in the facts, keyed ``yyyymmdd``."""
    dates = facts.select(F.to_date("pickup_datetime").alias("trip_date")).distinct()
    return dates.select(
        (F.year("trip_date") * 10000 + F.month("trip_date") * 100 + F.dayofmonth("trip_date")).alias("date_key"),
        "trip_date",
        F.year("trip_date").alias("year"),
        F.month("trip_date").alias("month"),
        F.dayofmonth("trip_date").alias("day"),
        iso_weekday("trip_date").alias("iso_weekday"),
        F.when(iso_weekday("trip_date").isin(6, 7), "weekend").otherwise("semaine").alias("day_type"),
    )


def zone_dimension(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per zone id used by the facts or listed in the lookup; unknown ids keep NULL names."""
    used = (
        facts.select(F.col("pu_location_id").alias("zone_id"))
        .unionByName(facts.select(F.col("do_location_id").alias("zone_id")))
        .where(F.col("zone_id").isNotNull())
        .distinct()
    )
    listed = lookup.select(F.col("location_id").alias("zone_id"), "borough", "zone", "service_zone")
    ids = used.unionByName(listed.select("zone_id")).distinct()
    return ids.join(bounded_broadcast(listed), "zone_id", "left").select(
        F.col("zone_id").alias("zone_key"), "borough", "zone", "service_zone"
    )


def payment_dimension(facts: DataFrame) -> DataFrame:
    """One row per payment code present in the facts (NULL included) or named by a label."""
    spark = facts.sparkSession
    named = spark.createDataFrame([(code,) for code, _ in PAYMENT_LABELS], "payment_type bigint")
    codes = facts.select("payment_type").unionByName(named).distinct()
    return codes.select(
        F.col("payment_type").alias("payment_key"), payment_label("payment_type").alias("payment_label")
    )


def build_star(facts: DataFrame, lookup: DataFrame, layer: str) -> DataFrame:
    """Store the three dimensions and the keyed trip fact; returns the stored fact.

    The fact keeps its measures and labels and refers to the dimensions by
    key: the date key is computed from the pickup date and zone and payment
    keys are the codes themselves, so building the fact needs no join. It is
    stored first, and each dimension reads only its own key columns of it.
    """
    pickup_date = F.to_date("pickup_datetime")
    fact = facts.select(
        (F.year(pickup_date) * 10000 + F.month(pickup_date) * 100 + F.dayofmonth(pickup_date)).alias("date_key"),
        F.col("pu_location_id").alias("pu_zone_key"),
        F.col("do_location_id").alias("do_zone_key"),
        F.col("payment_type").alias("payment_key"),
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "fare_amount", "tip_amount", "total_amount", "trip_duration_min", "pickup_hour",
        "avg_speed_mph", "tip_percentage", "distance_category", "time_period",
    )
    stored = storage.save_table(fact, layer, "fact_trip_star")
    keyed = stored.withColumnsRenamed(
        {"pu_zone_key": "pu_location_id", "do_zone_key": "do_location_id", "payment_key": "payment_type"})
    storage.save_table(date_dimension(keyed), layer, "dim_date")
    storage.save_table(zone_dimension(keyed, lookup), layer, "dim_zone")
    storage.save_table(payment_dimension(keyed), layer, "dim_payment")
    return stored


def _hour_start(ts: str) -> F.Column:
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def mask_trips(facts: DataFrame) -> DataFrame:
    """Fact trips without the details that single out a rider.

    An exact pickup time with its zone pair can identify a person's trip, so
    times are coarsened to the start of the hour (on the stored wall clock,
    no time zone); durations stay in whole minutes. No key derived from the
    exact times is published: a hash of vendor and pickup second is easily
    reversed by trying every second of the year. Aggregates by date, hour,
    zone, label and amount are unchanged.
    """
    return facts.select(
        _hour_start("pickup_datetime").alias("pickup_hour_start"),
        _hour_start("dropoff_datetime").alias("dropoff_hour_start"),
        "passenger_count", "trip_distance", "pu_location_id", "do_location_id", "payment_type",
        "fare_amount", "tip_amount", "total_amount", "trip_duration_min", "pickup_hour", "pickup_dow",
        "avg_speed_mph", "tip_percentage", "distance_category", "time_period", "day_type",
    )

"""Column expressions shared by the trip jobs.

Every helper returns a built-in Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmart.functions.columns import (
    MILES_TO_KM,
    cents_to_dollars,
    day_type,
    distance_category,
    distance_km,
    exact_mean,
    exact_sum,
    hour_of,
    iso_weekday,
    minutes_between,
    payment_label,
    rounded_share,
    safe_divide,
    sunday_weekday,
    surrogate_key,
    time_period,
    zone_label,
)

__all__ = [
    "cents_to_dollars",
    "day_type",
    "distance_category",
    "distance_km",
    "exact_mean",
    "exact_sum",
    "hour_of",
    "iso_weekday",
    "minutes_between",
    "payment_label",
    "register_sql_functions",
    "rounded_share",
    "safe_divide",
    "sunday_weekday",
    "surrogate_key",
    "time_period",
    "zone_label",
]

def register_sql_functions(spark: SparkSession) -> None:
    """Make the unit helpers callable by name from Spark SQL.

    They are SQL functions with a body, so Catalyst inlines them into the
    calling plan; no Python runs per row.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION distance_km(miles DOUBLE) "
        f"RETURNS DOUBLE RETURN miles * {MILES_TO_KM}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cents_to_dollars(cents BIGINT) "
        "RETURNS DOUBLE RETURN cents / 100.0"
    )

"""Staging and intermediate layers: enrich, clean and categorise raw trips.

Cleaning keeps a row only when all six rules are TRUE; a rule that is NULL
drops the row. Nothing else is removed: repeated rows, NULL payment codes
and dates far from the main year all stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    day_type,
    distance_category,
    hour_of,
    iso_weekday,
    minutes_between,
    minutes_crossed,
    safe_divide,
    time_period,
)
from tripmart.schemas import CLEAN_COLUMNS, KEPT_COLUMNS, METRIC_COLUMNS

# Cleaning thresholds.
MIN_DISTANCE = 0.1
MAX_DISTANCE = 100.0
MIN_DURATION_MIN = 1
MAX_SPEED_MPH = 120.0

# The six cleaning rules in the order they are reported.
RULE_NAMES = ["amounts", "distance", "zones", "chronology", "duration", "speed"]


def with_duration(df: DataFrame, rule: str | Column = "elapsed") -> DataFrame:
    """Add ``trip_duration_min``: whole minutes elapsed, truncated.

    With the rule ``boundary`` it is the number of minute boundaries crossed. A
    column as ``rule`` chooses row by row.
    """
    times = ("pickup_datetime", "dropoff_datetime")
    chosen = F.lit(rule) if isinstance(rule, str) else rule
    minutes = F.when(chosen == "boundary", minutes_crossed(*times)).otherwise(minutes_between(*times))
    return df.withColumn("trip_duration_min", minutes.cast("bigint"))


def with_time_parts(df: DataFrame) -> DataFrame:
    """Add ``pickup_hour`` (0-23) and ``pickup_dow`` (Monday 1 to Sunday 7) from the stored time."""
    return df.withColumns({
        "pickup_hour": hour_of("pickup_datetime").cast("int"),
        "pickup_dow": iso_weekday("pickup_datetime"),
    })


def with_speed(df: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph = distance / (minutes / 60)``; NULL for a zero duration."""
    return df.withColumn(
        "avg_speed_mph", safe_divide(F.col("trip_distance"), F.col("trip_duration_min") / 60).cast("double")
    )


def with_tip_percentage(df: DataFrame) -> DataFrame:
    """Add ``tip_percentage``: tip / fare * 100 on a positive fare, else 0."""
    return df.withColumn(
        "tip_percentage",
        F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount") * 100)
        .otherwise(F.lit(0.0))
        .cast("double"),
    )


def enrich(raw: DataFrame) -> DataFrame:
    """Raw trips with the five derived columns, before any rule is applied."""
    return raw.transform(with_duration).transform(with_time_parts).transform(with_speed).transform(with_tip_percentage)


def rule_columns(max_speed: float = MAX_SPEED_MPH, lo: float = MIN_DISTANCE, hi: float = MAX_DISTANCE,
                 min_minutes: int = MIN_DURATION_MIN) -> dict[str, Column]:
    """Each cleaning rule as a predicate over enriched trips; NULL means the rule is not met."""
    return {
        "amounts": (F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0),
        "distance": F.col("trip_distance").between(lo, hi),
        "zones": F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull(),
        "chronology": F.col("pickup_datetime") < F.col("dropoff_datetime"),
        "duration": F.col("trip_duration_min") >= min_minutes,
        "speed": (F.col("avg_speed_mph") <= max_speed) | F.col("avg_speed_mph").isNull(),
    }


def rule_failed(rule: Column) -> Column:
    """TRUE when a rule is FALSE or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def first_failed_rule(rules: dict[str, Column] | None = None) -> Column:
    """Name of the first rule, in reporting order, that a row does not meet; NULL if none."""
    rules = rules or rule_columns()
    expr = None
    for name in RULE_NAMES:
        cond = rule_failed(rules[name])
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def filter_amounts(df: DataFrame) -> DataFrame:
    return df.where(rule_columns()["amounts"])


def filter_distance(df: DataFrame, lo: float = MIN_DISTANCE, hi: float = MAX_DISTANCE) -> DataFrame:
    return df.where(F.col("trip_distance").between(lo, hi))


def filter_zones(df: DataFrame) -> DataFrame:
    return df.where(rule_columns()["zones"])


def filter_chronology(df: DataFrame) -> DataFrame:
    return df.where(rule_columns()["chronology"])


def filter_duration(df: DataFrame, min_minutes: int = MIN_DURATION_MIN) -> DataFrame:
    return df.where(F.col("trip_duration_min") >= min_minutes)


def filter_speed(df: DataFrame, max_mph: float = MAX_SPEED_MPH) -> DataFrame:
    return df.where((F.col("avg_speed_mph") <= max_mph) | F.col("avg_speed_mph").isNull())


def project_trips(raw: DataFrame) -> DataFrame:
    """Keep the 11 raw columns used downstream."""
    return raw.select(*KEPT_COLUMNS)


def clean_trips(raw: DataFrame, duration_rule: str | Column = "elapsed", keep: Sequence[str] = ()) -> DataFrame:
    """Staging layer: 11 kept columns plus five derived ones, rows meeting all six rules.

    ``duration_rule`` is that of ``with_duration``; ``keep`` names further raw
    columns to carry along.

    The constant-range and NULL rules reach the Parquet scan as pushed
    filters; the rules on derived columns run right after it in the same
    code-generated stage. No shuffle is involved.
    """
    base = with_duration(raw.select(*KEPT_COLUMNS, *keep), duration_rule)
    base = base.transform(filter_amounts).transform(filter_distance).transform(filter_zones)
    base = base.transform(filter_chronology).transform(filter_duration)
    enriched = base.transform(with_time_parts).transform(with_speed).transform(with_tip_percentage)
    return enriched.transform(filter_speed).select(*CLEAN_COLUMNS, *keep)


def with_distance_category(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_category", distance_category("trip_distance"))


def with_time_period(df: DataFrame) -> DataFrame:
    return df.withColumn("time_period", time_period("pickup_hour"))


def with_day_type(df: DataFrame) -> DataFrame:
    return df.withColumn("day_type", day_type("pickup_dow"))


def trip_metrics(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Intermediate layer: clean trips with distance, time-of-day and day-type labels."""
    return (
        clean.transform(with_distance_category)
        .transform(with_time_period)
        .transform(with_day_type)
        .select(*METRIC_COLUMNS, *keep)
    )


def fact_trips(metrics: DataFrame) -> DataFrame:
    """The trip-level fact rows: every categorised trip, 19 columns, no payment label."""
    return metrics.select(*METRIC_COLUMNS)


def long_trips(raw: DataFrame, miles: float = 20.0) -> DataFrame:
    """Raw trips longer than ``miles``, before any cleaning; NULL distances excluded."""
    return raw.where(F.col("trip_distance") > miles)


def apply_retention(raw: DataFrame, days: int, as_of) -> DataFrame:
    """Trips picked up on or after midnight ``days`` days before ``as_of``; NULL pickups stay."""
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    cutoff = F.date_sub(as_of_col, days).cast("timestamp_ntz")
    return raw.where((F.col("pickup_datetime") >= cutoff) | F.col("pickup_datetime").isNull())

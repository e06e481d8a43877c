"""Data tests and data-quality reports.

A data test is a query whose rows are violations; zero rows passes.
``run_checks`` runs many tests over one table as a single aggregation of
conditional counts, so a table is scanned once however many tests it has;
each uniqueness test adds one grouped count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import storage
from tripmart.functions.columns import DAY_TYPE_LABELS, DISTANCE_LABELS, TIME_PERIOD_LABELS
from tripmart.operators.cleaning import MAX_DISTANCE, MAX_SPEED_MPH, MIN_DISTANCE, RULE_NAMES, enrich, first_failed_rule, rule_columns, rule_failed
from tripmart.schemas import RAW_COLUMNS

ACCEPTED_LABELS = {
    "distance_category": DISTANCE_LABELS,
    "time_period": TIME_PERIOD_LABELS,
    "day_type": DAY_TYPE_LABELS,
}


# Row-level tests -------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, *cols: str) -> DataFrame:
    """Values (or value tuples) occurring in two or more rows, with their counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose value lies outside the list; NULLs are left to the not-null tests."""
    return df.where(~F.col(col).isin(*values))


def _fares_bad() -> Column:
    return (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)


def _distance_bad() -> Column:
    return (F.col("trip_distance") < MIN_DISTANCE) | (F.col("trip_distance") > MAX_DISTANCE)


def _chronology_bad() -> Column:
    return F.col("pickup_datetime") >= F.col("dropoff_datetime")


def _speed_bad() -> Column:
    return F.col("avg_speed_mph") > MAX_SPEED_MPH


def _daily_bad() -> Column:
    return (F.col("total_trips") <= 0) | (F.col("total_revenue") < 0)


def _labels_bad() -> Column:
    conds = [~F.col(c).isin(*v) for c, v in ACCEPTED_LABELS.items()]
    return F.coalesce(conds[0], F.lit(False)) | F.coalesce(conds[1], F.lit(False)) | F.coalesce(conds[2], F.lit(False))


def check_fares(clean: DataFrame) -> DataFrame:
    return clean.where(_fares_bad())


def check_distances(clean: DataFrame) -> DataFrame:
    return clean.where(_distance_bad())


def check_chronology(clean: DataFrame) -> DataFrame:
    return clean.where(_chronology_bad())


def check_speed(metrics: DataFrame) -> DataFrame:
    return metrics.where(_speed_bad())


def check_daily_totals(daily: DataFrame) -> DataFrame:
    return daily.where(_daily_bad())


def check_labels(metrics: DataFrame) -> DataFrame:
    """Categorised trips carrying any label outside its accepted list."""
    return metrics.where(_labels_bad()).select(
        "pickup_datetime", "pu_location_id", "distance_category", "time_period", "day_type"
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a rule is FALSE; rows where it is NULL pass."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_relationship(child: DataFrame, cols: list[str], parent: DataFrame, field: str) -> DataFrame:
    """Per child column, key values with no parent row and how many child rows carry them.

    One pass over the child side reduces all its columns to their distinct keys
    with counts, so only a few hundred rows per column meet the parent in the
    anti join.
    """
    keys = parent.select(F.col(field).alias("location_id")).distinct()
    used = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("location_id")) for c in cols])
    counted = (
        child.select(F.inline(used))
        .where(F.col("location_id").isNotNull())
        .groupBy("column_name", "location_id")
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )
    return counted.join(keys, "location_id", "left_anti").select("column_name", "location_id", "failing_rows")


# The suite ---------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One data test: a failure condition counted over a table, or a uniqueness test on a key."""

    table: str
    name: str
    failing: Column | None = None
    unique_on: str | None = None


def _not_null(table: str, cols: list[str]) -> list[Check]:
    return [Check(table, f"not_null_{c}", F.col(c).isNull()) for c in cols]


def staging_checks() -> list[Check]:
    return _not_null("clean_trips", [
        "pickup_datetime", "dropoff_datetime", "trip_distance", "pu_location_id",
        "do_location_id", "fare_amount", "total_amount", "trip_duration_min",
    ]) + [
        Check("clean_trips", "check_fares", _fares_bad()),
        Check("clean_trips", "check_distances", _distance_bad()),
        Check("clean_trips", "check_chronology", _chronology_bad()),
    ]


def intermediate_checks() -> list[Check]:
    return _not_null("trip_metrics", [
        "pickup_datetime", "trip_distance", "distance_category", "time_period", "day_type", "trip_duration_min",
    ]) + [
        Check("trip_metrics", f"accepted_values_{c}", ~F.col(c).isin(*v)) for c, v in ACCEPTED_LABELS.items()
    ] + [Check("trip_metrics", "check_speed", _speed_bad())]


def mart_checks() -> list[Check]:
    return (
        _not_null("daily_summary", ["trip_date", "total_trips"])
        + [Check("daily_summary", "unique_trip_date", unique_on="trip_date"),
           Check("daily_summary", "check_daily_totals", _daily_bad())]
        + _not_null("zone_analysis", ["zone_id", "total_trips"])
        + [Check("zone_analysis", "unique_zone_id", unique_on="zone_id")]
        + _not_null("hourly_patterns", ["pickup_hour", "total_trips"])
        + [Check("hourly_patterns", "unique_pickup_hour", unique_on="pickup_hour")]
        + _not_null("fact_trips", ["pickup_datetime", "total_amount"])
        + _not_null("revenue_by_day_of_week", ["pickup_dow"])
        + _not_null("tips_by_payment_type", ["payment_type"])
        + [Check("tips_by_payment_type", "unique_payment_type", unique_on="payment_type")]
        + _not_null("speed_by_time_period", ["time_period"])
        + [Check("speed_by_time_period", "unique_time_period", unique_on="time_period")]
    )


def all_checks() -> list[Check]:
    return staging_checks() + intermediate_checks() + mart_checks()


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), True),
])


def count_failures(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure counts of ``checks`` over ``tables``: one aggregation per table,
    plus one grouped count per uniqueness test. Output rows: table_name,
    check_name, failures.
    """
    parts: list[DataFrame] = []
    # Tests are grouped by relation, not by name: names that map to the same
    # DataFrame (a layer and one that only adds columns to it) share a pass.
    by_relation: dict[int, list[Check]] = {}
    for c in checks:
        by_relation.setdefault(id(tables[c.table]), []).append(c)
    for group in by_relation.values():
        df = tables[group[0].table]
        rowwise = [c for c in group if c.failing is not None]
        if rowwise:
            agg = df.agg(*[
                F.count_if(F.coalesce(c.failing, F.lit(False))).alias(f"c{i}") for i, c in enumerate(rowwise)
            ])
            stack = F.inline(F.array(*[
                F.struct(F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"),
                         F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, c in enumerate(rowwise)
            ]))
            parts.append(agg.select(stack))
        for c in group:
            if c.unique_on is not None:
                dup = check_unique(df, c.unique_on)
                parts.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                    F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def grade_checks(report: DataFrame, severity: str = "error", warn_above: int = 10, error_above: int = 100) -> DataFrame:
    """Grade failure counts: a count must exceed a limit to trigger it; severity 'warn' never errors."""
    n = F.col("failures")
    if severity == "warn":
        grade = F.when(n > warn_above, "warn").otherwise("pass")
    else:
        grade = F.when(n > error_above, "error").when(n > warn_above, "warn").otherwise("pass")
    return report.select("table_name", "check_name", "failures", grade.alias("grade")).withColumn(
        "blocking", F.col("grade") == "error"
    )


def check_freshness(raw: DataFrame, as_of, col: str = "pickup_datetime", warn_hours: float = 48,
                    error_hours: float = 96) -> DataFrame:
    """Grade the age of the newest timestamp; a limit must be exceeded to trigger.

    ``as_of`` is a wall-clock time (text or datetime); None means now. With no
    non-NULL timestamp the grade is 'error'.
    """
    as_of_col = F.lit(str(as_of)).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    latest = raw.agg(F.max(col).alias("max_loaded_at"))
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass")
    )
    return latest.withColumn("age_hours", hours_between(F.col("max_loaded_at"), as_of_col)).withColumn(
        "status", status
    )


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from ``start`` to ``end`` for ``timestamp_ntz`` values.

    The difference of two ``timestamp_ntz`` values is a day-time interval that
    no session time zone shifts; its fields are summed exactly into seconds
    and then divided into hours.
    """
    diff = end - start
    seconds = (
        F.extract(F.lit("DAY"), diff).cast("decimal(20,0)") * 86400
        + F.extract(F.lit("HOUR"), diff).cast("decimal(20,0)") * 3600
        + F.extract(F.lit("MINUTE"), diff).cast("decimal(20,0)") * 60
        + F.extract(F.lit("SECOND"), diff)
    )
    return seconds.cast("double") / 3600


# Reports -----------------------------------------------------------------------

def rejection_report(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per cleaning rule: rows failing it alone and as first failure, plus the kept rows.

    One pass over the raw trips with conditional counts, then an unpivot of
    the seven results. With ``by`` (such as ``["source_file"]``) the counts
    are taken per group: a hash aggregate whose partial step runs in every
    scan task, so a file holding a large share of rows is never one task's
    rows; percentages are of the group's rows.
    """
    by = by or []
    rules = rule_columns()
    enriched = enrich(raw)
    first = first_failed_rule(rules)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in RULE_NAMES:
        aggs.append(F.count_if(rule_failed(rules[name])).alias(f"f_{name}"))
        aggs.append(F.count_if(first == name).alias(f"ff_{name}"))
    aggs.append(F.count_if(first.isNull()).alias("kept"))
    counts = enriched.groupBy(*by).agg(*aggs)
    rows = [
        F.struct(F.lit(i + 1).alias("rule_order"), F.lit(name).alias("rule"),
                 F.col(f"f_{name}").alias("failed_rows"), F.col(f"ff_{name}").alias("first_failed_rows"))
        for i, name in enumerate(RULE_NAMES)
    ] + [F.struct(F.lit(len(RULE_NAMES) + 1).alias("rule_order"), F.lit("kept").alias("rule"),
                  F.col("kept").alias("failed_rows"), F.col("kept").alias("first_failed_rows"))]
    out = counts.select(*by, "n", F.inline(F.array(*rows)))
    return out.select(
        *by, F.col("rule_order").cast("int"), "rule",
        F.col("failed_rows").cast("bigint"), F.col("first_failed_rows").cast("bigint"),
        F.when(F.col("n") > 0, F.round(F.col("failed_rows").cast("decimal(20,0)") * 100 / F.col("n").cast("decimal(20,0)"), 2))
        .cast("double").alias("failed_pct"),
    )


def quarantine_rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each breaks."""
    enriched = enrich(raw).withColumn("rejected_rule", first_failed_rule())
    return enriched.where(F.col("rejected_rule").isNotNull()).select(*RAW_COLUMNS, "rejected_rule")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: position, type, rows, NULLs, smallest and largest value as text.

    All columns are profiled in one aggregation; minimum and maximum are taken
    in the column's own type, so numbers and times compare by value.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        aggs += [
            F.count_if(F.col(f.name).isNull()).alias(f"n{i}"),
            F.min(f.name).cast("string").alias(f"lo{i}"),
            F.max(f.name).cast("string").alias(f"hi{i}"),
        ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("__rows").alias("row_count"),
            F.col(f"n{i}").cast("bigint").alias("null_count"), F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("row_count").cast("bigint"),
        "null_count", "min_value", "max_value",
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each row that occurs two or more times, once, with its number of copies.

    Most rows occur once, and grouping them whole would fill a task's memory with
    them. So rows are first counted by a hash of their values, and only those
    whose hash occurs again are then grouped on all columns, which treats NULL as
    equal to NULL and tells apart rows that merely share a hash. Both steps
    collapse copies inside each task before the shuffle.
    """
    spark, cols = raw.sparkSession, raw.columns
    hashed = raw.withColumn("row_hash", F.xxhash64(*cols))
    again = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # Stored, so that the join knows their size and sends them to every task while they are few.
    again = storage.write_parquet(again.select("row_hash"), storage.new_work_dir(spark, "repeated_rows"))
    counts = hashed.join(again, "row_hash", "left_semi").groupBy("row_hash", *cols).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).drop("row_hash")

"""Incremental batch loads and retention over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import storage
from tripmart.operators.cleaning import apply_retention, clean_trips, trip_metrics
from tripmart.schemas import SOURCE_FILE


def incremental_append(
    clean: DataFrame,
    layer: str,
    name: str,
    ts_col: str = "pickup_datetime",
    full_refresh: bool = False,
) -> DataFrame:
    """Incremental model over clean trips.

    The first run, a full refresh, or a run on an empty target writes every
    row. Later runs append only rows whose ``ts_col`` is strictly after the
    target's latest value: late rows and rows tied with that maximum are not
    appended. The maximum is one value read from the target; it becomes a
    literal filter that reaches the source scan as a pushed predicate.
    """
    spark = clean.sparkSession
    db = storage.ensure_layer(spark, layer)
    exists = spark.catalog.tableExists(f"{db}.{name}")
    latest = None
    if exists and not full_refresh:
        latest = storage.read_layer(spark, db, name).agg(F.max(ts_col)).first()[0]
    if latest is None:
        return storage.save_table(clean, db, name)
    newer = clean.where(F.col(ts_col) > F.lit(latest.isoformat(" ")).cast("timestamp_ntz"))
    storage.append_table(newer, db, name)
    return storage.read_layer(spark, db, name)


def add_trip_files(trips_with_source: DataFrame, layer: str, name: str) -> DataFrame:
    """Add the trips of files that a fact table kept by month doesn't hold yet.

    Trips join the month of their pickup, however late they land. Appending
    writes new files in the months that gain trips and leaves other months as
    they are. The table itself records which file each trip came from, so that
    a load that stopped halfway can't repeat rows; reading that one column takes
    little, as a file's rows lie together.
    """
    spark = trips_with_source.sparkSession
    db = storage.ensure_layer(spark, layer)
    rows = trips_with_source
    if spark.catalog.tableExists(f"`{db}`.`{name}`"):
        held = storage.read_layer(spark, db, name).select(SOURCE_FILE).distinct()
        rows = rows.join(held, SOURCE_FILE, "left_anti")
    facts = trip_metrics(clean_trips(rows, keep=[SOURCE_FILE]), keep=[SOURCE_FILE])
    months = facts.withColumn("trip_month", F.trunc(F.to_date("pickup_datetime"), "month"))
    months = storage.even_parts(months, F.to_date("pickup_datetime"))
    storage.append_table(months, db, name, partition_by=["trip_month"])
    return storage.read_layer(spark, db, name)


def retain_recent(raw: DataFrame, days: int, as_of, layer: str, name: str) -> DataFrame:
    """Replace ``layer.name`` with the raw trips picked up on or after ``as_of - days``.

    ``raw`` may be that table: its new version is written once, beside the old one.
    """
    return storage.save_table(apply_retention(raw, days, as_of), layer, name)

"""The batch build: raw table, staging and intermediate relations, seven marts.

``build_layers`` defines the layers lazily. ``publish_marts`` is the gated
build: each layer is built, then its data tests run, and a failing layer
stops the later ones. ``build_marts_ungated`` builds everything without
tests.

Staging and intermediate stay unmaterialised, as named relations; the fact
table is written once, one pass over it gives partial sums, and the six
aggregate marts are rolled up from those. Every step is a hash aggregation with
map-side partial aggregation, so a zone or hour that carries a large share of
trips never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import storage
from tripmart.operators import marts
from tripmart.operators.cleaning import clean_trips, fact_trips, trip_metrics
from tripmart.operators.quality import count_failures, intermediate_checks, mart_checks, staging_checks

AGGREGATE_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_summary": marts.daily_summary,
    "zone_analysis": marts.zone_analysis,
    "hourly_patterns": marts.hourly_patterns,
    "revenue_by_day_of_week": marts.revenue_by_day_of_week,
    "tips_by_payment_type": marts.tips_by_payment_type,
    "speed_by_time_period": marts.speed_by_time_period,
}
MART_NAMES = ["fact_trips", *AGGREGATE_MARTS]

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
])


def define_staging(raw: DataFrame, name: str = "clean_trips") -> DataFrame:
    """The staging relation, named as a view that is recomputed on each read."""
    return storage.save_view(clean_trips(raw), name)


def define_intermediate(clean: DataFrame, name: str = "trip_metrics") -> DataFrame:
    return storage.save_view(trip_metrics(clean), name)


DASHBOARD_MARTS = ["daily_summary", "hourly_patterns", "zone_analysis"]


def write_facts(metrics: DataFrame, layer: str = "final") -> DataFrame:
    """Store the fact table in a folder per month of pickup, so that a query for one month reads only that month."""
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    facts = storage.even_parts(fact_trips(metrics).withColumn("trip_month", month), F.to_date("pickup_datetime"))
    return storage.save_table(facts, layer, "fact_trips", partition_by=["trip_month"]).drop("trip_month")


def write_marts(metrics: DataFrame, layer: str = "final", names: list[str] | None = None) -> dict[str, DataFrame]:
    """Write the fact table, then the aggregate marts from one pass over the stored facts.

    ``names`` picks a subset of the marts. Without the fact table among them,
    the trip metrics are read directly, so the trip-level table is never written
    just to be aggregated. The marts are rolled up from the small table of
    partial sums, and written at the same time.
    """
    names = names or MART_NAMES
    out: dict[str, DataFrame] = {}
    source = metrics
    if "fact_trips" in names:
        source = out["fact_trips"] = write_facts(metrics, layer)
    aggregates = [name for name in AGGREGATE_MARTS if name in names]
    if aggregates:
        sums = storage.save_table(marts.trip_sums(source), layer, "trip_sums")

        def write(name: str) -> DataFrame:
            rows = sums.where(F.col("by_zone") == (name == "zone_analysis"))
            return storage.save_table(AGGREGATE_MARTS[name](rows), layer, name)

        with ThreadPoolExecutor(len(aggregates)) as pool:
            out.update(zip(aggregates, pool.map(write, aggregates), strict=True))
    return out


def _run(spark: SparkSession, layer: str, tables: dict[str, DataFrame], checks) -> list[tuple]:
    counts = count_failures(tables, checks).collect()
    return [
        (layer, r["table_name"], r["check_name"], int(r["failures"]), "pass" if r["failures"] == 0 else "fail")
        for r in counts
    ]


def _skipped(layer: str, checks) -> list[tuple]:
    return [(layer, c.table, c.name, None, "skipped") for c in checks]


def publish_marts(raw: DataFrame, layer: str = "final") -> DataFrame:
    """Gated build over the raw trips; returns one report row per data test.

    Marts are written before they are tested, so a failing mart stays
    visible. When any test of a layer fails, later layers are not built and
    their tests are reported as skipped. Only failure counts, one per test,
    reach the driver.
    """
    spark = raw.sparkSession
    clean = define_staging(raw)
    report = _run(spark, "staging", {"clean_trips": clean}, staging_checks())
    ok = all(r[4] == "pass" for r in report)
    if ok:
        metrics = define_intermediate(clean)
        step = _run(spark, "intermediate", {"trip_metrics": metrics}, intermediate_checks())
        report += step
        ok = all(r[4] == "pass" for r in step)
    else:
        report += _skipped("intermediate", intermediate_checks())
    if ok:
        tables = write_marts(metrics, layer)
        report += _run(spark, "marts", tables, mart_checks())
    else:
        report += _skipped("marts", mart_checks())
    return spark.createDataFrame(report, REPORT_SCHEMA)


def build_marts_ungated(raw: DataFrame, layer: str = "final") -> DataFrame:
    """Build every layer and mart without tests; one row per relation with its row count.

    The counts of all nine relations come from one small aggregation each.
    """
    spark = raw.sparkSession
    clean = define_staging(raw)
    metrics = define_intermediate(clean)
    tables = write_marts(metrics, layer)
    relations = {"clean_trips": clean, "trip_metrics": metrics, **tables}
    rows = [(name, df.count()) for name, df in relations.items()]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def dashboard_datasets(daily: DataFrame, hourly: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's four datasets from the three extracted marts."""
    return {
        "kpi_summary": marts.kpi_summary(daily),
        "daily_series": marts.daily_series(daily),
        "hourly_series": marts.hourly_series(hourly),
        "top_zones": marts.top_zones(zones),
    }


def refresh_dashboard(spark: SparkSession, mart_layer: str = "final", layer: str = "dashboard") -> DataFrame:
    """Extract the daily, hourly and zone marts and store the four dashboard datasets.

    Each dataset is written as a table; ordered datasets carry their display
    position, so a reader needs no sort of its own. Every dataset holds at
    most one row per day, hour or zone. Returns one row per dataset with its
    row count.
    """
    daily = storage.read_layer(spark, mart_layer, "daily_summary")
    hourly = storage.read_layer(spark, mart_layer, "hourly_patterns")
    zones = storage.read_layer(spark, mart_layer, "zone_analysis")
    datasets = dashboard_datasets(daily, hourly, zones)
    order = {"daily_series": ["trip_date"], "hourly_series": ["pickup_hour"],
             # labels hold the zone's number, which decides ties
             "top_zones": [F.desc("total_trips"), F.regexp_extract("zone", r"-?\d+", 0).try_cast("bigint")]}
    rows = []
    for name, df in datasets.items():
        if name in order:
            # Unpartitioned on purpose: at most one row per day, hour or zone.
            df = df.withColumn("position", F.row_number().over(Window.orderBy(*order[name])))
        stored = storage.save_table(df, layer, name)
        rows.append((name, stored.count()))
    schema = T.StructType([
        T.StructField("dataset", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)

"""Runnable jobs: each takes a session and the folder of input tables.

``data_dir`` holds one Parquet dataset per input table, named
``<table>.parquet``: the landed trip files (``taxi_trips``, which carries
each row's ``source_file``), the zone lookups, the landing-area listing, the
load log and the text exports. Every job derives its result from those
tables with Spark; tables the job stores go to the session catalog in the
``raw``, ``staging``, ``final`` and ``dashboard`` layers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import storage
from tripmart.functions import register_sql_functions
from tripmart.functions.columns import cents_to_dollars, distance_km
from tripmart.operators import anonymous, cleaning, keys, lookups, marts, quality
from tripmart.plans import pipeline, star
from tripmart.schemas import RAW_COLUMNS, ZONE_LOOKUP_SCHEMA
from tripmart.sources import files, text
from tripmart.streaming import incremental, ingest

RAW, STAGING, FINAL, DASHBOARD = "raw", "staging", "final", "dashboard"

# Parameters of the scheduled jobs.
MATCH_PATTERN = ".*_2025-0[1-3]_.*[.]parquet"
RETENTION_DAYS = 365
RETENTION_AS_OF = dt.date(2026, 3, 1)
FRESHNESS_AS_OF = "2026-01-03 00:00:00"
FILES_PER_BATCH = 100
LEAST_TRIPS = 10
PREVIOUS_RELEASE_FROM = dt.date(2025, 1, 1)
CURRENT_RELEASE_FROM = dt.date(2025, 7, 1)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_trips(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    """The raw trips layer over the landed trip files, lazily."""
    return files.read_landed_trips(spark, table_path(data_dir, "taxi_trips"), keep_source=keep_source)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(landed_trips(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trip_metrics(_clean(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_summary(_metrics(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_analysis(_metrics(spark, data_dir))


def _lookup(spark: SparkSession, data_dir: str, name: str = "zone_lookup") -> DataFrame:
    return spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(table_path(data_dir, name))


# Layers and marts ------------------------------------------------------------------

def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reload of the landed trip files into ``raw.trips``."""
    return files.load_raw(spark, table_path(data_dir, "taxi_trips"), RAW, "trips")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.write_facts(_metrics(spark, data_dir), FINAL)


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return storage.save_table(pipeline.AGGREGATE_MARTS[name](_metrics(spark, data_dir)), FINAL, name)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "daily_summary")


def zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "zone_analysis")


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "hourly_patterns")


def revenue_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "revenue_by_day_of_week")


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "tips_by_payment_type")


def speed_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "speed_by_time_period")


# Dashboard datasets -----------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.kpi_summary(_daily(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_series(_daily(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_series(marts.hourly_patterns(_metrics(spark, data_dir)))


def zones_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zones_by_volume(_zones(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_zones(_zones(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts the dashboard reads, then store its four datasets."""
    pipeline.write_marts(_metrics(spark, data_dir), FINAL, pipeline.DASHBOARD_MARTS)
    return pipeline.refresh_dashboard(spark, FINAL, DASHBOARD)


# Builds and data tests ----------------------------------------------------------------

def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then run all 38 data tests; one row per test with its failures."""
    raw = landed_trips(spark, data_dir)
    clean = pipeline.define_staging(raw)
    metrics = pipeline.define_intermediate(clean)
    tables = {"clean_trips": clean, "trip_metrics": metrics, **pipeline.write_marts(metrics, FINAL)}
    report = quality.count_failures(tables, quality.all_checks()).collect()
    return spark.createDataFrame(report, quality.REPORT_SCHEMA).transform(quality.with_status)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, then the gated build over it."""
    raw = load_raw_trips(spark, data_dir)
    return pipeline.publish_marts(raw, FINAL)


def build_marts_ungated(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_marts_ungated(landed_trips(spark, data_dir), FINAL)


def grade_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grade_checks(run_checks(spark, data_dir), severity="error", warn_above=10, error_above=100)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(marts.tips_by_payment_type(_metrics(spark, data_dir)), "payment_type")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    return quality.check_unique(facts, "vendor_id", "pickup_datetime")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_labels(_metrics(spark, data_dir))


def check_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fares(_clean(spark, data_dir))


def check_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_distances(_clean(spark, data_dir))


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_chronology(_clean(spark, data_dir))


def check_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_speed(_metrics(spark, data_dir))


def check_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_daily_totals(_daily(spark, data_dir))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expression(_clean(spark, data_dir), F.col("total_amount") >= F.col("fare_amount"))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(landed_trips(spark, data_dir), FRESHNESS_AS_OF, warn_hours=48, error_hours=96)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    return quality.check_relationship(facts, ["pu_location_id", "do_location_id"], _lookup(spark, data_dir),
                                      "location_id")


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejection_report(landed_trips(spark, data_dir))


def rejection_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejection report per landed file, to trace data-quality problems to a delivery."""
    return quality.rejection_report(landed_trips(spark, data_dir, keep_source=True), by=["source_file"])


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected = quality.quarantine_rejected_trips(landed_trips(spark, data_dir))
    return storage.save_table(rejected, RAW, "rejected_trips")


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_table(landed_trips(spark, data_dir))


def duplicate_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(landed_trips(spark, data_dir))


# Reports over the marts ---------------------------------------------------------------

def with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.with_zone_names(_zones(spark, data_dir), _lookup(spark, data_dir))


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough, through the zone lookup."""
    names = _lookup(spark, data_dir).select(F.col("location_id").alias("zone_id"), "borough")
    return marts.borough_summary(_metrics(spark, data_dir), lookups.bounded_broadcast(names))


def daily_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue per pickup borough, through the zone lookup."""
    names = _lookup(spark, data_dir).select(F.col("location_id").alias("zone_id"), "borough")
    return marts.daily_by_borough(_metrics(spark, data_dir), lookups.bounded_broadcast(names))


def dropoff_zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dropoff_zone_analysis(_metrics(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_pair_flows(_metrics(spark, data_dir))


def zone_pair_flows_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest routes by name."""
    return marts.zone_pair_flows_named(_metrics(spark, data_dir), lookups.bounded_broadcast(_lookup(spark, data_dir)))


def payment_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mix of payment types stays stable from one month to the next."""
    return marts.payment_mix_drift(_metrics(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue by charge."""
    return marts.revenue_breakdown(landed_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times between two zones."""
    return marts.route_travel_times(_metrics(spark, data_dir))


def duration_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning keeps under either way of counting minutes."""
    return marts.duration_rule_impact(landed_trips(spark, data_dir))


def zone_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup zone as it was named when each trip began."""
    return lookups.zone_revenue_as_of(_metrics(spark, data_dir), zone_history_scd2(spark, data_dir))


def hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_by_day_type(_metrics(spark, data_dir))


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_rank(_zones(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.moving_average(_daily(spark, data_dir), rows=7)


def diff_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.diff_vs_yesterday(_daily(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_volume(_daily(spark, data_dir))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_drift(_daily(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weekday_vs_weekend(_metrics(spark, data_dir))


def trips_by_sunday_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trips_by_sunday_weekday(cleaning.fact_trips(_metrics(spark, data_dir)))


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.long_trips(landed_trips(spark, data_dir), miles=20.0)


def out_of_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.out_of_month_rows(landed_trips(spark, data_dir, keep_source=True))


# Functions and keys -----------------------------------------------------------------------

def trip_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances in kilometres; the same conversion is registered as the SQL function ``distance_km``."""
    register_sql_functions(spark)
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    return facts.select(
        "vendor_id", "pickup_datetime", "pu_location_id", "do_location_id", "trip_distance",
        distance_km("trip_distance").alias("distance_km"),
    )


def amounts_from_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact amounts as integer cents, and back to dollars through ``cents_to_dollars``.

    Converting back must give the stored dollar amounts exactly.
    """
    register_sql_functions(spark)
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    cents = facts.select(
        "vendor_id", "pickup_datetime",
        *[F.round(F.col(c) * 100).cast("bigint").alias(f"{c}_cents") for c in ("fare_amount", "tip_amount",
                                                                               "total_amount")],
    )
    return cents.select(
        "*", *[cents_to_dollars(f"{c}_cents").alias(f"{c}_dollars") for c in ("fare_amount", "tip_amount",
                                                                              "total_amount")]
    )


def trip_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    keyed = keys.with_surrogate_key(facts, ["vendor_id", "pickup_datetime"], "trip_key")
    return keyed.select("vendor_id", "pickup_datetime", "pu_location_id", "total_amount", "trip_key")


def trip_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = cleaning.fact_trips(_metrics(spark, data_dir)).select(
        "vendor_id", "pickup_datetime", "pu_location_id", "total_amount"
    )
    return keys.with_sequence_id(facts, "pickup_datetime", "trip_id", start=1, step=1)


# Lookups ------------------------------------------------------------------------------------

def load_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.load_seed(spark, table_path(data_dir, "zone_lookup"), RAW, "zone_lookup")


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.table_changes(_lookup(spark, data_dir, "zone_lookup_prev"), _lookup(spark, data_dir), "location_id")


def zone_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.scd2_history([
        (_lookup(spark, data_dir, "zone_lookup_prev"), PREVIOUS_RELEASE_FROM),
        (_lookup(spark, data_dir), CURRENT_RELEASE_FROM),
    ])


def zone_objects_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.zone_objects_by_borough(_lookup(spark, data_dir))


def append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lookup change feed, then append it to ``raw.zone_changes`` with a checkpoint.

    Each run works in fresh folders, so the target starts empty and ends
    with every feed row once; a second run over the same checkpoint finds
    no pending feed file and appends nothing. Without changes there is no feed,
    and no batch starts.
    """
    feed = table_changes(spark, data_dir)
    name = "zone_changes"
    storage.drop_table(spark, RAW, name)
    if feed.isEmpty():
        return spark.table(storage.ensure_table(spark, feed.schema, RAW, name))
    feed_dir = storage.new_work_dir(spark, "zone_change_feed")
    feed.write.parquet(feed_dir)
    return ingest.append_changes(spark, feed_dir, feed.schema, RAW, name,
                                 storage.new_work_dir(spark, "zone_changes_checkpoint"))


# File loads ------------------------------------------------------------------------------------

def load_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.load_matching(
        landed_trips(spark, data_dir, keep_source=True), read_input(spark, data_dir, "stage_files"), MATCH_PATTERN
    )


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_load_status(read_input(spark, data_dir, "stage_files"),
                                  read_input(spark, data_dir, "load_history"))


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One idempotent load over a copy of the load log; returns the rows it appended."""
    storage.save_table(read_input(spark, data_dir, "load_history"), RAW, "load_history")
    storage.drop_table(spark, RAW, "trips_incremental")
    return files.load_new_files(
        landed_trips(spark, data_dir, keep_source=True),
        read_input(spark, data_dir, "stage_files"),
        RAW, "load_history", RAW, "trips_incremental",
    )


def infer_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.infer_file_schema(spark, table_path(data_dir, "taxi_trips"), RAW, "trips_inferred")


def create_table_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``raw.trips_from_csv`` from the CSV exports; returns its columns."""
    return text.create_table_from_csv(read_input(spark, data_dir, "landed_lines"), RAW, "trips_from_csv")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.scan_csv(read_input(spark, data_dir, "landed_lines"))


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.scan_json(read_input(spark, data_dir, "landed_lines"))


def load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.save_table(text.load_by_name(read_input(spark, data_dir, "landed_lines")), RAW, "trips_exports")


def load_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export line once, then store good rows and quarantine bad lines."""
    parsed = storage.write_parquet(text.load_tolerant(read_input(spark, data_dir, "landed_lines")),
                                   storage.new_work_dir(spark, "tolerant_load"))
    storage.save_table(parsed.where(~F.col("is_bad")).select("file_name", "line_no", *RAW_COLUMNS),
                       RAW, "trips_exports_good")
    storage.save_table(parsed.where(F.col("is_bad")).select("file_name", "line_no", "error", "raw_line"),
                       RAW, "trips_exports_bad")
    return parsed


# Incremental and streaming -----------------------------------------------------------------------

def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw trips without those that are too old; files of old trips only are skipped by their statistics."""
    return incremental.retain_recent(landed_trips(spark, data_dir), RETENTION_DAYS, RETENTION_AS_OF, RAW, "trips")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest what has landed since the last run as a stream into ``raw.trips_stream``."""
    name, source = "trips_stream", files.as_pattern(table_path(data_dir, "taxi_trips"))
    checkpoint = storage.stream_checkpoint(spark, RAW, name, source)
    table = ingest.stream_ingest(spark, source, RAW, name, checkpoint, FILES_PER_BATCH)
    storage.keep_stream_checkpoint(spark, RAW, name, source, checkpoint)
    return table


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what has landed since the last run to the counts in ``final.daily_counts``."""
    name, source = "daily_counts", files.as_pattern(table_path(data_dir, "taxi_trips"))
    checkpoint = storage.stream_checkpoint(spark, FINAL, name, source)
    table = ingest.refresh_daily_counts(spark, source, FINAL, name, checkpoint, FILES_PER_BATCH)
    storage.keep_stream_checkpoint(spark, FINAL, name, source, checkpoint)
    return table


# Remodelled publications ------------------------------------------------------------------------

def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact keyed to date, zone and payment dimensions; stores all four tables.

    The dimensions are small: one row per date, zone id or payment code.
    Returns the fact table.
    """
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    return star.build_star(facts, _lookup(spark, data_dir), FINAL)


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fact trips with times coarsened to the hour and no exact trip fingerprint."""
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    return storage.save_table(star.mask_trips(facts), FINAL, "fact_trips_masked")


def publish_anonymous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips only in groups that cover at least ten, so that none points to a rider."""
    facts = cleaning.fact_trips(_metrics(spark, data_dir))
    groups = anonymous.anonymous_groups(facts, lookups.bounded_broadcast(_lookup(spark, data_dir)), LEAST_TRIPS)
    return storage.save_table(groups, FINAL, "public_trips")

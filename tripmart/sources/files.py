"""Landed trip Parquet files: scan, normalise, load, select and track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import storage
from tripmart.schemas import RAW_COLUMNS, SOURCE_FILE, TRIP_FILE_FIELDS, TRIP_FILE_SCHEMA, ZONE_LOOKUP_SCHEMA

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")
TRIP_FILE_SUFFIX = ".parquet"


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read landed trip Parquet files with the fixed file schema.

    The explicit schema tolerates int32/int64 widening, missing columns and
    files written in any field order, and lets the scan prune columns and push
    filters into the Parquet reader.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(TRIP_FILE_SCHEMA).parquet(*paths)


def as_pattern(path: str) -> str:
    """``path`` written as a one-match glob pattern.

    A file stream source given a plain path takes it as the folder to watch;
    as a pattern, the path may name a single landed file or a folder of them.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def normalize_raw(files: DataFrame, keep_source: bool = False) -> DataFrame:
    """Pick and cast the 20 file fields, renaming seven to snake_case."""
    cols = [F.col(f).cast(t).alias(raw) for f, raw, t in TRIP_FILE_FIELDS]
    if keep_source:
        cols.append(F.col(SOURCE_FILE))
    return files.select(*cols)


def read_landed_trips(spark: SparkSession, path: str | list[str], keep_source: bool = False) -> DataFrame:
    """The raw trips layer as a lazy DataFrame over the landed files."""
    return normalize_raw(scan_parquet(spark, path), keep_source=keep_source)


def load_raw(spark: SparkSession, path: str | list[str], layer: str = "raw", name: str = "trips") -> DataFrame:
    """Full reload: replace the raw table with every row of the landed files."""
    return storage.save_table(read_landed_trips(spark, path), layer, name)


def load_seed(spark: SparkSession, path: str, layer: str = "raw", name: str = "zone_lookup") -> DataFrame:
    """Load the zone lookup as stored (case, white space, accents, NULLs kept)."""
    seed = spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(path)
    return storage.save_table(seed, layer, name)


def infer_file_schema(spark: SparkSession, path: str, layer: str | None = None, name: str | None = None) -> DataFrame:
    """Columns and types found in a Parquet file, one row per column in file order.

    Only the file footer is read. With ``name`` set, an empty table with
    those columns is created as well.
    """
    found = spark.read.parquet(path)
    if name:
        storage.save_table(found.limit(0), layer, name)
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), True)
        for i, f in enumerate(found.schema.fields)
    ]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def matching_files(stage_files: DataFrame, pattern: str) -> DataFrame:
    """Listed files whose whole path matches a regular expression, case-sensitively."""
    return stage_files.where(F.col("file_name").rlike(f"^(?:{pattern})$")).select("file_name")


def load_matching(trips_with_source: DataFrame, stage_files: DataFrame, pattern: str) -> DataFrame:
    """Trip rows carried by the listed files that match ``pattern``.

    A semi join keeps repeated trip rows as they are; the file list is a
    small relation that the planner broadcasts when its size allows.
    """
    selected = matching_files(stage_files, pattern).withColumnRenamed("file_name", SOURCE_FILE)
    return trips_with_source.join(selected, SOURCE_FILE, "left_semi").select(*RAW_COLUMNS, SOURCE_FILE)


def _attempts(load_history: DataFrame) -> DataFrame:
    return load_history.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "last_load_time").alias("last_status"),
        F.max("last_load_time").alias("last_load_time"),
        F.bool_or(F.col("status").isin(*LOADED_STATUSES)).alias("loaded"),
    )


def pending_files(stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Listed trip files that no earlier load has taken; failed loads are retried."""
    loaded = load_history.where(F.col("status").isin(*LOADED_STATUSES)).select("file_name")
    return (
        stage_files.where(F.col("file_name").endswith(TRIP_FILE_SUFFIX))
        .select("file_name")
        .join(loaded, "file_name", "left_anti")
    )


def new_file_rows(trips_with_source: DataFrame, stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Trip rows of pending files: what one idempotent load appends."""
    pending = pending_files(stage_files, load_history).withColumnRenamed("file_name", SOURCE_FILE)
    return trips_with_source.join(pending, SOURCE_FILE, "left_semi").select(*RAW_COLUMNS, SOURCE_FILE)


def load_new_files(
    trips_with_source: DataFrame,
    stage_files: DataFrame,
    log_layer: str,
    log_name: str,
    raw_layer: str,
    raw_name: str,
    load_time=None,
) -> DataFrame:
    """Append the rows of pending files to the raw table, record each file as loaded, and return those files' rows.

    ``log_layer.log_name`` is the load history table; it must exist. Rows go
    straight to the raw table and are counted per file there, so the history
    matches what landed. A rerun finds no pending file and appends nothing. Files
    that an earlier run appended but could not record any more are only recorded.
    """
    spark = trips_with_source.sparkSession
    history = storage.read_layer(spark, log_layer, log_name)
    rows = new_file_rows(trips_with_source, stage_files, history)
    if spark.catalog.tableExists(f"`{raw_layer}`.`{raw_name}`"):
        landed = storage.read_layer(spark, raw_layer, raw_name).select(SOURCE_FILE).distinct()
        rows = rows.join(landed, SOURCE_FILE, "left_anti").select(*rows.columns)
    storage.append_table(rows, raw_layer, raw_name)
    raw = storage.read_layer(spark, raw_layer, raw_name)
    pending = pending_files(stage_files, history)
    when = F.lit(load_time).cast("timestamp_ntz") if load_time is not None else F.localtimestamp()
    counts = (raw.join(pending.withColumnRenamed("file_name", SOURCE_FILE), SOURCE_FILE, "left_semi")
              .groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("row_count")))
    # Pending files that carry no rows are recorded too, so they are not retried forever.
    log = (
        pending.join(counts, "file_name", "left")
        .select(
            "file_name",
            when.alias("last_load_time"),
            F.lit("LOADED").alias("status"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.lit(0).cast("bigint").alias("error_count"),
            F.lit(None).cast("string").alias("first_error"),
        )
    )
    log = storage.write_parquet(log, storage.new_work_dir(spark, "load_log"))
    storage.append_table(log.select(*history.columns), log_layer, log_name)
    return raw.join(log.select(F.col("file_name").alias(SOURCE_FILE)), SOURCE_FILE, "left_semi").select(*rows.columns)


def file_load_status(stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Per listed file: attempts, latest attempt, and whether a load would still take it."""
    att = _attempts(load_history)
    return stage_files.join(att, "file_name", "left").select(
        "file_name",
        "size_bytes",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
        "last_load_time",
        (F.col("file_name").endswith(TRIP_FILE_SUFFIX) & ~F.coalesce("loaded", F.lit(False))).alias("pending"),
    )


def file_month(path_col: str | F.Column) -> F.Column:
    """First day of the month named by the ``YYYY-MM`` part of a file path."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    ym = F.regexp_extract(c, r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def out_of_month_rows(trips_with_source: DataFrame) -> DataFrame:
    """Per landed file: rows whose pickup lies before or after the month in its name."""
    month = file_month(SOURCE_FILE)
    start = month.cast("timestamp_ntz")
    end = F.add_months(month, 1).cast("timestamp_ntz")
    pickup = F.col("pickup_datetime")
    return trips_with_source.groupBy(SOURCE_FILE).agg(
        F.first(month).alias("file_month"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pickup < start).alias("earlier_rows"),
        F.count_if(pickup >= end).alias("later_rows"),
    )



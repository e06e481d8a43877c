"""Structured Streaming jobs over landed files.

All streams run with ``trigger(availableNow=True)``: each run takes every
file that has landed since the last run, in as many micro-batches as the
source limits allow, then stops. The checkpoint records which files were
taken and which batches were committed, so a run that is stopped and
restarted neither loses nor repeats rows, and a run with nothing new writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import storage
from tripmart.operators.cleaning import clean_trips
from tripmart.schemas import TRIP_FILE_SCHEMA
from tripmart.sources.files import normalize_raw


def _await(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def stream_ingest(
    spark: SparkSession,
    source_path: str,
    layer: str,
    name: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append landed trip files to the raw table as they arrive.

    Files are read with the fixed file schema and normalised to the 20 raw
    columns. No watermark is set and no state is kept beyond the file log, so
    late rows are kept. Returns the raw table as stored.
    """
    reader = spark.readStream.schema(TRIP_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = normalize_raw(reader.parquet(source_path))
    target = storage.ensure_table(spark, raw.schema, layer, name)
    _await(
        raw.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(target)
    )
    return spark.table(target)


def refresh_daily_counts(
    spark: SparkSession,
    source_path: str,
    layer: str,
    name: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep clean trips per pickup date current as trip files land.

    The stream is cleaned exactly as the batch staging layer is and counted
    per date in a streaming aggregation whose state is one row per date.
    After each micro-batch the stored table is replaced with the complete
    current counts. With no watermark, a late row counts on its own date
    whenever it arrives, so once all input is processed the table equals
    the batch count.
    """
    db = storage.ensure_layer(spark, layer)
    target = f"`{db}`.`{name}`"
    reader = spark.readStream.schema(TRIP_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clean = clean_trips(normalize_raw(reader.parquet(source_path)))
    counts = clean.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        storage.save_table(batch, db, name)

    _await(
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    storage.ensure_table(spark, counts.schema, db, name)
    # Batches replace the table from the stream's own session; drop this
    # session's cached file listing so the read sees the latest files.
    spark.catalog.refreshTable(target)
    return spark.table(target)


def append_changes(
    spark: SparkSession,
    feed_path: str,
    schema: T.StructType,
    layer: str,
    name: str,
    checkpoint: str,
) -> DataFrame:
    """Append the pending rows of a stored change feed to a target table.

    The feed is a folder of Parquet files read as a stream; the checkpoint
    remembers which files were appended, so a run with no new feed files
    starts no batch and leaves the target as it was.
    """
    target = storage.ensure_table(spark, schema, layer, name)
    feed = spark.readStream.schema(schema).parquet(feed_path)
    _await(
        feed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(target)
    )
    return spark.table(target)

"""Where jobs keep tables, checkpoints and lineage cuts.

Tables go to the session catalog (``saveAsTable``), which lives under
``spark.sql.warehouse.dir``. Stream checkpoints and intermediate tables go to
the shared folder named by ``spark.checkpoint.dir``; when a session does not
name one, a folder inside the warehouse is used, never a machine-local
temporary directory.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_lock = threading.Lock()

LAYERS = ("raw", "staging", "final")


def scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tripmart_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_layer(spark: SparkSession, layer: str | None) -> str:
    """Create the database for a layer if needed.

    The layer name is trimmed and used as it is; no name falls back to the
    session's current database.
    """
    name = (layer or "").strip()
    if not name:
        return spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def new_table_dir(spark: SparkSession, db: str, name: str) -> str:
    """A fresh folder in the warehouse for one version of a table."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{db}.db/{name}-{uuid.uuid4().hex}"


#: Folders of table versions that this process wrote, by table, the latest last.
_versions: dict[str, list[str]] = {}


def _drop_old_versions(spark: SparkSession, table: str, folder: str) -> None:
    """Remove the table's versions that this process wrote, but for the latest and the one before it.

    Queries that began before the table was replaced can still read that one.
    """
    with _lock:
        kept = _versions.setdefault(table, [])
        kept.append(folder)
        old, kept[:] = kept[:-2], kept[-2:]
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, old):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def even_parts(df: DataFrame, key: Column) -> DataFrame:
    """Deal rows out by a key into parts of even size, however large the files are that they come from.

    A task sorts its rows before it writes a folder per value, so this bounds
    the memory that it takes. With a key that lies within one folder each folder
    also gets few files, not one from every task.
    """
    return df.withColumn("part_key", key).hint("rebalance", "part_key").drop("part_key")


def save_table(df: DataFrame, layer: str | None, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace a Parquet table from a query and return it as stored.

    Each version has a folder of its own, so a table can be replaced by a query
    that reads it, and by a process whose catalog doesn't know earlier versions.
    Reading the stored table back cuts the lineage, so later steps and a lost
    executor never recompute the query that built it. ``partition_by`` lays the
    table out in a folder per value of those columns. The two latest versions
    stay on disk.
    """
    spark = df.sparkSession
    db = ensure_layer(spark, layer)
    folder = new_table_dir(spark, db, name)
    if partition_by:
        fresh = f"`{db}`.`{name}_{uuid.uuid4().hex}`"
        df.write.partitionBy(*partition_by).format("parquet").option("path", folder).saveAsTable(fresh)
        drop_table(spark, db, name)
        spark.sql(f"ALTER TABLE {fresh} RENAME TO `{db}`.`{name}`")
        _drop_old_versions(spark, f"{db}.{name}", folder)
        return read_layer(spark, db, name)
    df.write.parquet(folder)
    table = f"`{db}`.`{name}`"
    if spark.catalog.tableExists(table) and _same_layout(spark, db, name, df.schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")  # in one step, so that the table is never missing
        spark.catalog.refreshTable(table)
    else:
        drop_table(spark, db, name)
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
    _drop_old_versions(spark, f"{db}.{name}", folder)
    return spark.table(table)


def _same_layout(spark: SparkSession, db: str, name: str, schema: T.StructType) -> bool:
    """Whether a table has these columns and no folders per value."""
    columns = [(f.name, f.dataType) for f in spark.table(f"`{db}`.`{name}`").schema]
    return columns == [(f.name, f.dataType) for f in schema] and not any(
        c.isPartition for c in spark.catalog.listColumns(f"`{db}`.`{name}`"))


def stream_checkpoint(spark: SparkSession, layer: str, name: str, source: str) -> str:
    """The checkpoint that belongs to a stream's target table, so that a run goes on where the last one stopped.

    A table that another source fed, or whose first run didn't end, is started
    afresh with a new checkpoint.
    """
    db = ensure_layer(spark, layer)
    if spark.catalog.tableExists(f"`{db}`.`{name}`"):
        known = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{name}`").collect()))
        if known.get("stream.source") == source:
            return known["stream.checkpoint"]
        drop_table(spark, db, name)
    return new_work_dir(spark, f"{name}_checkpoint")


def keep_stream_checkpoint(spark: SparkSession, layer: str, name: str, source: str, checkpoint: str) -> None:
    """Record on a stream's target table where it comes from."""
    spark.sql(f"ALTER TABLE `{layer}`.`{name}` SET TBLPROPERTIES ('stream.source' = '{source}', "
              f"'stream.checkpoint' = '{checkpoint}')")


def append_table(df: DataFrame, layer: str | None, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, by column name; a table that doesn't exist is created."""
    spark = df.sparkSession
    db = ensure_layer(spark, layer)
    if spark.catalog.tableExists(f"`{db}`.`{name}`"):
        df.write.mode("append").format("parquet").partitionBy(*partition_by).saveAsTable(f"`{db}`.`{name}`")
    else:
        save_table(df, db, name, partition_by)


def ensure_table(spark: SparkSession, schema: T.StructType, layer: str | None, name: str) -> str:
    """Create an empty table unless it exists; returns its full name."""
    db = ensure_layer(spark, layer)
    if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
        save_table(spark.createDataFrame([], schema), db, name)
    return f"`{db}`.`{name}`"


def save_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query that is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_layer(spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.table(f"`{layer}`.`{name}`")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame to a path and return it read back from there."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    """Storage folder of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").where("col_name = 'Location'").first()[1]


def drop_table(spark: SparkSession, layer: str, name: str) -> None:
    """Drop a table this library created, so the next run starts from an empty target."""
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")

"""Row identity for published trips: hashed surrogate keys and sequence ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import storage
from tripmart.functions.columns import surrogate_key


def with_surrogate_key(df: DataFrame, cols: list[str], out: str = "trip_key") -> DataFrame:
    """Add a text hash of ``cols``; equal tuples get equal keys on every run and partitioning."""
    return df.withColumn(out, surrogate_key(*cols))


#: Rows that one range may hold, so that tasks don't grow with the table.
RANGE_ROWS = 2_000_000


def with_sequence_id(
    df: DataFrame,
    order_by: str,
    out: str = "trip_id",
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Give every row a unique id ``start, start + step, ...`` increasing with ``order_by``.

    No task ever holds more than its range of rows:

    1. Rows are range-partitioned and sorted on (``order_by``, a per-row
       tiebreak), so even a single value carrying a large share of the rows
       is split across partitions; the order among equal values is open.
    2. Each row records its partition and its position inside it; the rows
       are written once to the shared scratch folder, which fixes those
       positions even if an executor is lost and a task reruns.
    3. Rows per partition (one row per partition) give each partition its
       starting offset, which is broadcast back to the rows.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // RANGE_ROWS + 1)
    tiebreak = "__tiebreak"
    ranged = (
        df.withColumn(tiebreak, F.monotonically_increasing_id())
        .repartitionByRange(n, F.col(order_by).asc_nulls_last(), F.col(tiebreak))
        .sortWithinPartitions(F.col(order_by).asc_nulls_last(), F.col(tiebreak))
    )
    part_col, pos_col = "__part", "__pos"
    positioned = ranged.withColumn(part_col, F.spark_partition_id()).withColumn(
        pos_col, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    staged = storage.write_parquet(positioned.drop(tiebreak), storage.new_work_dir(spark, "sequence_ids"))
    sizes = staged.groupBy(part_col).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(part_col, "__offset")
    # One row per partition: bounded by the partition count chosen above.
    ids = staged.join(F.broadcast(offsets), part_col)
    seq = (F.col("__offset") + F.col(pos_col)) * step + start
    return ids.select(seq.cast("bigint").alias(out), *df.columns)

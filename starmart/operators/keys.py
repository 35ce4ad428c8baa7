"""Surrogate keys and size-checked broadcast joins.

Dense keys: a global ``row_number()`` without a partition runs in one task,
so it only suits small tables. :func:`assign_dense_keys` range-partitions by
the business key, numbers rows inside each partition from
``monotonically_increasing_id`` and adds per-partition offsets computed from
a per-partition count (one row per partition). Every step is distributed; the
only thing brought together is the small table of partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

# Largest estimated size, in bytes, of a side that may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Largest estimated size of a table that may be numbered in a single task.
SMALL_TABLE_BYTES = 8 * 1024 * 1024


def estimated_size(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, in bytes (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    # Py4J hands the estimate back as a Python int; a JVM big integer is converted by its text.
    return size if isinstance(size, int) else int(size.toString())


def bounded_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is below the limit.

    Past the limit the frame is returned unchanged and the join falls back to a
    shuffle join, where adaptive execution still splits skewed keys.
    """
    return F.broadcast(df) if estimated_size(df) <= limit_bytes else df


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, offset: Column | int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = offset + 1, 2, 3, ... in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely for the keys to be
    reproducible. ``offset`` is usually 0 or :func:`max_key` of the table
    the new rows are added to.
    """
    base = offset if isinstance(offset, Column) else F.lit(offset)
    if estimated_size(df) <= SMALL_TABLE_BYTES:
        # A table this small is numbered in one task.
        w = Window.orderBy(*order_cols)
        return df.withColumn(key_col, (base + F.row_number().over(w)).cast("int"))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return number_rows(ranged, key_col, base).withColumn(key_col, F.col(key_col).cast("int"))


def number_rows(df: DataFrame, key_col: str, offset: Column | int = 0) -> DataFrame:
    """Add a long ``key_col`` = offset + 1, 2, 3, ... in the order of partitions and of the rows in them.

    The rows are stored once, so partition numbers and positions stay fixed; only
    the count of each partition is brought together.
    """
    placed = materialize(df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    return _numbered(placed, key_col, offset)


def _numbered(placed: DataFrame, key_col: str, offset: Column | int) -> DataFrame:
    base = offset if isinstance(offset, Column) else F.lit(offset)
    local = F.col("_mid") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_base"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(key_col, (base + F.col("_base") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_base"))


def max_key(df: DataFrame, key_col: str) -> int:
    """The largest key (0 when empty), for numbering new keys after it.

    A single aggregated value comes back to the driver.
    """
    return int(df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).first()[0])


def row_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Unique, positive, not necessarily dense fact keys without any shuffle."""
    return df.withColumn(key_col, F.monotonically_increasing_id() + 1)

"""Dense sequence numbers over a total order, computed without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted by the keys, and written with their
partition and position.  A row's number is its position plus the rows of all earlier
partitions, which are counted from the written table; only that one small row per partition is
gathered and broadcast.  What is numbered is exactly what was written, so the input may even
give other rows when it is computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.session import new_work_dir

PARTITION = "__seq_pid"
POSITION = "__seq_pos"


def write_in_order(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Write the rows sorted across partitions, and read them with their ``PARTITION`` and ``POSITION`` in it."""
    ordered = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    placed = ordered.sortWithinPartitions(*order).withColumn(PARTITION, F.spark_partition_id()).withColumn(
        POSITION, F.monotonically_increasing_id() - F.col(PARTITION).cast("long") * F.lit(1 << 33)
    )
    path = new_work_dir(df.sparkSession, "numbered-rows")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def with_sequence_id(
    df: DataFrame,
    keys: list[str],
    name: str,
    start: Column | int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending order of ``keys`` (NULLs last).

    With keys that are unique per row, the numbering is the same at any partitioning and on
    every rerun.  ``start`` may be a literal or a scalar subquery column such as
    ``df.select(max(x) + 1).scalar()``.
    """
    written = write_in_order(df, [F.col(k).asc_nulls_last() for k in keys], num_partitions)
    offsets = written.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("__seq_n")).select(
        PARTITION, (F.sum("__seq_n").over(Window.orderBy(PARTITION)) - F.col("__seq_n")).alias("__seq_offset")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        written.join(F.broadcast(offsets), PARTITION)
        .withColumn(name, (first + F.col("__seq_offset") + F.col(POSITION)).cast("long"))
        .select(*df.columns, name)
    )

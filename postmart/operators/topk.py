"""Top-k rows per group, for any k and any share of rows in one group.

A small k is written as ``row_number() <= k``.  Spark then plans a partial group limit on the
map side before the shuffle, and a hot group sends at most k rows per input partition.

Spark drops that limit for a large k and would rank a whole group in one task.  So for such a k the rows are
sorted across tasks instead.  Counts per task and group then show where each group's k-th row lies, and
only pieces before it are read again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.operators.keys import PARTITION, POSITION, write_in_order

GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1.  NULL is a group like any other."""
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_CONF, "1000")):
        return _top_k_across_tasks(df, group, order, k, rank_col)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _top_k_across_tasks(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str) -> DataFrame:
    written = write_in_order(df, [*(F.col(name).asc() for name in group), *order])
    names = {name: f"{name}__piece" for name in [*group, PARTITION]}
    pieces = written.groupBy(*group, PARTITION).agg(F.min(POSITION).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    ahead = F.sum("__rows").over(Window.partitionBy(*group).orderBy(PARTITION)) - F.col("__rows")
    pieces = pieces.withColumn("__ahead", ahead).where(F.col("__ahead") < k).drop("__rows").withColumnsRenamed(names)
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()))
    rank = F.col("__ahead") + F.col(POSITION) - F.col("__first") + 1
    return written.join(pieces, same).withColumn(rank_col, rank).where(F.col(rank_col) <= k).select(*df.columns, rank_col)

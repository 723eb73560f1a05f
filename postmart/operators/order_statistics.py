"""Exact medians of integers per group, by counting instead of sorting.

A group may hold any share of all rows, so its values are never sorted in one task.  They are counted
twice: first by their high 16 bits, which shows where the middle lies, then by their low 16 bits there.
So the running totals of a group cover 65,536 counts at most, however many rows it has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOWEST = -(1 << 31)


def exact_medians(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: ``n``, its rows with a value, and ``median``, the mean of the two middle ones if n is even.

    ``value`` is an int.  Groups without values are absent; NULL is a group like any other.
    """
    shifted = F.col(value).cast("long") - _LOWEST
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, F.shiftright(shifted, 16).alias("high"), shifted.bitwiseAND(0xFFFF).alias("low"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    groups = Window.partitionBy(*group)
    middles = F.array((F.col("total") + 1).cast("long"), (F.col("total") + 2).cast("long"))
    coarse = (
        counted.groupBy(*group, "high").agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(groups))
        .withColumn("before", F.sum("n").over(groups.orderBy("high")) - F.col("n"))
        .select("*", F.explode(F.transform(middles, lambda twice: F.floor(twice / 2))).alias("place"))
        .where("before < place AND place <= before + n")
        .groupBy(*group, "high", "total", "before").agg(F.collect_list("place").alias("places"))
    )
    # Groups may be NULL, so they are matched null-safely, under names of their own.
    names = {name: f"{name}__middle" for name in [*group, "high"]}
    coarse = coarse.withColumnsRenamed(names)
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()))
    inside = counted.join(coarse, same).drop(*names.values())
    running = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "high").orderBy("low"))
    return (
        inside.withColumn("through", running)
        .select("*", F.explode("places").alias("place"))
        .where("through - n < place AND place <= through")
        .groupBy(*group, F.col("total").alias("n"))
        .agg(F.avg(F.shiftleft("high", 16) + F.col("low") + _LOWEST).alias("median"))
    )

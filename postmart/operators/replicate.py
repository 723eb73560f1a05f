"""Expand weighted rows back into repeated rows.

Joins against repeated facts are done on (key, number of copies) so the join
never sees a hot key's copies.  When the repeated rows are really wanted, each
weighted row is expanded in two levels: first into chunks, then each chunk into
its rows.  No single generated array grows past ``chunk`` or ``weight / chunk``
elements, and the chunks can be spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1024


def replicate_rows(df: DataFrame, weight_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row repeated ``weight_col`` times (rows with weight <= 0 vanish); drops the weight."""
    w = F.col(weight_col)
    c = F.lit(chunk).cast("long")
    chunked = df.where(w > 0).withColumn(
        "__rep_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / c).cast("long")))
    )
    size = F.least(c, w - F.col("__rep_chunk") * c)
    return chunked.withColumn("__rep_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "__rep_chunk", "__rep_i", weight_col
    )

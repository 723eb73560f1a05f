"""Approximate statistics with stated error bounds.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts use HyperLogLog sketches (``hll_sketch_agg``); both combine on the
map side, so a channel holding a third of all posts is summarized in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.plans.marts import Warehouse
from postmart.plans.posts import word_counts
from postmart.plans.staging import CLEANED_MESSAGES_CTE
from postmart.tables import DETECTED_OBJECTS, read_table

# Rank error of the quantile sketch is n / QUANTILE_ACCURACY, well inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Registers (as a power of two) of the distinct-count sketch: under 1% error at any count,
# and exact for small ones.
DISTINCT_SKETCH_BITS = 14
# Words making up at least this share of all caption words are reported.
HEAVY_HITTER_SHARE = 0.01

_WS = r"'[ \t\n\x0B\f\r]+'"

APPROX_VIEW_QUANTILES_SQL = "WITH" + CLEANED_MESSAGES_CTE + """,
v AS (
    SELECT channel_name, views,
           row_number() OVER (PARTITION BY channel_name ORDER BY views) AS pos,
           count(*) OVER (PARTITION BY channel_name) AS n
    FROM cleaned WHERE channel_name IS NOT NULL AND views IS NOT NULL
)
SELECT channel_name, any_value(n) AS n,
       CAST(max(views) FILTER (WHERE pos = ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(max(views) FILTER (WHERE pos = ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(max(views) FILTER (WHERE pos = ceil(0.99 * n)) AS INTEGER) AS p99
FROM v GROUP BY channel_name
"""

APPROX_CONFIDENCE_QUANTILES_SQL = """
WITH v AS (
    SELECT object_class, confidence,
           row_number() OVER (PARTITION BY object_class ORDER BY confidence) AS pos,
           count(*) OVER (PARTITION BY object_class) AS n
    FROM detected_objects WHERE object_class IS NOT NULL AND confidence IS NOT NULL
)
SELECT object_class, any_value(n) AS n,
       max(confidence) FILTER (WHERE pos = ceil(0.25 * n)) AS q25,
       max(confidence) FILTER (WHERE pos = ceil(0.5 * n)) AS q50,
       max(confidence) FILTER (WHERE pos = ceil(0.75 * n)) AS q75
FROM v GROUP BY object_class
"""

APPROX_TOP_WORDS_SQL = "WITH" + CLEANED_MESSAGES_CTE + """,
w AS (SELECT unnest(regexp_split_to_array(message_text, """ + _WS + """)) AS word FROM cleaned),
c AS (SELECT word, count(*) AS est_occurrences FROM w WHERE word <> '' GROUP BY word)
SELECT * FROM c WHERE est_occurrences >= 0.01 * (SELECT sum(est_occurrences) FROM c)
"""


def approx_distinct_posts_per_channel(raw: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Per channel: estimated distinct message ids; repeated loads do not raise it."""
    return (
        raw.where(F.col("channel_name").isNotNull())
        .groupBy("channel_name")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("message_id", sketch_bits)).cast("double").alias("est_distinct_posts"))
    )


def approx_view_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: approximate median, 90th and 99th percentile of post views."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    g = facts.where(F.col("views").isNotNull()).groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return g.select("channel_name", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_confidence_quantiles(detections: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per object class: approximate quartiles of detection confidence."""
    q = F.percentile_approx("confidence", [0.25, 0.5, 0.75], accuracy)
    g = (
        detections.where(F.col("object_class").isNotNull() & F.col("confidence").isNotNull())
        .groupBy("object_class")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return g.select("object_class", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def approx_top_words(cleaned: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Words that make up at least ``share`` of all caption words, with their counts.

    Counting combines on the map side, so frequent words shrink before the shuffle
    and the counts reported are exact (inside any error bound).  The total word
    count is a scalar subquery run on the cluster.
    """
    counts = word_counts(cleaned, [])
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * total).select(
        "word", F.col("occurrences").alias("est_occurrences")
    )


def run_approx_distinct_posts_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_posts_per_channel(Warehouse(spark, tables_dir).raw_messages)


def run_approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_view_quantiles(Warehouse(spark, tables_dir).fact_posts)


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(Warehouse(spark, tables_dir).stg_cleaned_messages)


def run_approx_confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_confidence_quantiles(read_table(spark, tables_dir, DETECTED_OBJECTS))

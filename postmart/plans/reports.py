"""The service reports: channel summary, daily timelines, vision summary and the
classification matrix, plus their JSON documents.

Reports over published marts aggregate the facts by their keys first and join
only the small aggregates to the dimensions, so the joins never touch the fact
rows.  Run straight from the landing tables, the same reports group the post
facts by channel name and skip the dimension round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions import rounding
from postmart.plans.marts import Warehouse
from postmart.plans.staging import CLEANED_MESSAGES_CTE

DEFAULT_CHANNEL = "tenaplus_pharma"

_FACTS_CTE = "WITH" + CLEANED_MESSAGES_CTE + ",\nfacts AS (SELECT * FROM cleaned WHERE channel_name IS NOT NULL)\n"

CHANNEL_SUMMARY_SQL = _FACTS_CTE + """
SELECT channel_name, count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM facts GROUP BY channel_name
"""

CHANNEL_DAILY_METRICS_SQL = _FACTS_CTE + """
SELECT CAST(message_date AS DATE) AS full_date, count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM facts WHERE channel_name = 'tenaplus_pharma' AND message_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

ALL_CHANNEL_TIMELINES_SQL = _FACTS_CTE + """
SELECT channel_name, CAST(message_date AS DATE) AS full_date, count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM facts WHERE message_date IS NOT NULL
GROUP BY 1, 2
"""

VISION_SUMMARY_SQL = _FACTS_CTE + """,
pairs AS (
    SELECT d.object_class, d.confidence
    FROM detected_objects d
    JOIN facts m ON m.message_id IS NOT NULL AND contains(d.image_path, CAST(m.message_id AS VARCHAR))
)
SELECT object_class, count(*) AS total_detected,
       CAST(round(avg(confidence)::DECIMAL(16,15), 2) AS DECIMAL(20,2)) AS average_confidence
FROM pairs GROUP BY object_class ORDER BY total_detected DESC
"""

CLASSIFICATION_DISTRIBUTION_SQL = _FACTS_CTE + """,
pairs AS (
    SELECT d.object_class, d.confidence
    FROM detected_objects d
    JOIN facts m ON m.message_id IS NOT NULL AND contains(d.image_path, CAST(m.message_id AS VARCHAR))
)
SELECT object_class AS classification_category, count(*) AS item_count,
       CAST(round(avg(confidence)::DECIMAL(16,15), 2) AS DECIMAL(20,2)) AS mean_confidence_score
FROM pairs GROUP BY object_class ORDER BY item_count DESC
"""


def _measures() -> list:
    return [
        F.count("message_key").alias("total_messages"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    ]


def channel_summary(fct: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel: facts with a message id, and the sums of their views and forwards."""
    per_key = fct.groupBy("channel_key").agg(*_measures())
    return per_key.join(channels.select("channel_key", "channel_name"), "channel_key").select(
        "channel_name", "total_messages", "total_views", "total_forwards"
    )


def channel_daily_metrics(fct: DataFrame, channels: DataFrame, days: DataFrame, channel_name: str) -> DataFrame:
    """One channel's timeline: per posting day, fact count and sums, newest day first.

    The name is compared exactly; an unknown name gives no rows.  The selected
    dimension row is at most one row, so broadcasting it is safe at any scale.
    """
    chosen = channels.where(F.col("channel_name") == F.lit(channel_name)).select("channel_key")
    per_day = fct.join(F.broadcast(chosen), "channel_key").groupBy("date_key").agg(*_measures())
    return (
        per_day.join(days.select("date_key", "full_date"), "date_key")
        .select("full_date", "total_messages", "total_views", "total_forwards")
        .orderBy(F.desc("full_date"))
    )


def all_channel_timelines(fct: DataFrame, channels: DataFrame, days: DataFrame) -> DataFrame:
    """Every channel's timeline in one pass: per channel and posting day."""
    per_day = fct.groupBy("channel_key", "date_key").agg(*_measures())
    return (
        per_day.join(days.select("date_key", "full_date"), "date_key")
        .join(channels.select("channel_key", "channel_name"), "channel_key")
        .select("channel_name", "full_date", "total_messages", "total_views", "total_forwards")
    )


# The same reports computed straight from post facts that still carry their channel
# name.  Names and surrogate keys correspond one to one, so grouping by name gives
# the rows the mart-based reports give, without building the channel dimension.

def _posts_measures() -> list:
    return [
        F.count("message_id").alias("total_messages"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    ]


def channel_summary_from_posts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("channel_name").agg(*_posts_measures())


def channel_daily_metrics_from_posts(facts: DataFrame, channel_name: str) -> DataFrame:
    return (
        facts.where((F.col("channel_name") == F.lit(channel_name)) & F.col("message_date").isNotNull())
        .groupBy(F.to_date("message_date").alias("full_date"))
        .agg(*_posts_measures())
        .orderBy(F.desc("full_date"))
    )


def all_channel_timelines_from_posts(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("message_date").isNotNull())
        .groupBy("channel_name", F.to_date("message_date").alias("full_date"))
        .agg(*_posts_measures())
    )


def vision_summary(enrichment: DataFrame) -> DataFrame:
    """Per object class: detection-to-post links and their rounded mean confidence.

    Accepts the link rows, or the weighted link with an ``n_facts`` column, in which
    case each row stands for ``n_facts`` links and is never expanded.
    """
    if "n_facts" in enrichment.columns:
        w = F.col("n_facts")
        agg = [
            F.sum(w).alias("total_detected"),
            rounding.round_weighted_confidence_mean("confidence", w).alias("average_confidence"),
        ]
    else:
        agg = [
            F.count(F.lit(1)).alias("total_detected"),
            rounding.round_confidence_mean("confidence").alias("average_confidence"),
        ]
    return (
        enrichment.groupBy("object_class")
        .agg(*agg)
        .withColumn("total_detected", F.col("total_detected").cast("long"))
        .orderBy(F.desc("total_detected"), F.asc_nulls_last("object_class"))
    )


def classification_distribution(enrichment: DataFrame) -> DataFrame:
    """The vision summary under the classification endpoint's column names."""
    return vision_summary(enrichment).toDF("classification_category", "item_count", "mean_confidence_score")


def _document(*fields: Column) -> Column:
    """One JSON document.  Missing values are written as null, not left out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("document")


def export_report_json(
    summary: DataFrame, timelines: DataFrame, vision: DataFrame, classification: DataFrame
) -> DataFrame:
    """The four reports as the JSON documents the service returns, one row per document.

    'summary' and 'vision'/'classification' are one document each; 'daily' is one
    document per channel, built for all channels in one grouping.  Ordered lists
    are sorted inside the aggregate, never on the driver.
    """
    summary_doc = summary.agg(
        _document(F.collect_list(F.struct(*summary.columns)).alias("data"))
    ).select(F.lit("summary").alias("report"), F.lit(None).cast("string").alias("channel_name"), "document")

    per_channel = timelines.groupBy("channel_name").agg(
        F.sort_array(
            F.collect_list(F.struct("full_date", "total_messages", "total_views", "total_forwards")), asc=False
        ).alias("timeline")
    )
    # Every summarized channel gets a document; one without dated posts has an empty timeline.
    empty = F.array().cast(per_channel.schema["timeline"].dataType)
    daily_doc = summary.select("channel_name").join(per_channel, "channel_name", "left").select(
        F.lit("daily").alias("report"),
        "channel_name",
        _document(F.col("channel_name").alias("channel"), F.coalesce("timeline", empty).alias("timeline")),
    )

    def ranked(df: DataFrame, count_col: str) -> DataFrame:
        # Sort by count descending inside the array: negate the count in a leading field.
        items = F.struct(*[F.col(c) for c in df.columns])
        return df.select(F.struct((-F.col(count_col)).alias("k"), items.alias("row")).alias("e"))

    ordered_rows = F.transform(F.sort_array(F.collect_list("e")), lambda e: e["row"])

    vision_doc = ranked(vision, "total_detected").agg(
        _document(ordered_rows.alias("vision_insights"))
    ).select(F.lit("vision").alias("report"), F.lit(None).cast("string").alias("channel_name"), "document")

    class_doc = ranked(classification, "item_count").agg(
        _document(F.lit("success").alias("status"), ordered_rows.alias("classification_matrix"))
    ).select(F.lit("classification").alias("report"), F.lit(None).cast("string").alias("channel_name"), "document")

    return summary_doc.unionByName(daily_doc).unionByName(vision_doc).unionByName(class_doc)


# ---------------------------------------------------------------------------

def run_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_summary_from_posts(Warehouse(spark, tables_dir).fact_posts)


def run_channel_daily_metrics(spark: SparkSession, tables_dir: str, channel_name: str = DEFAULT_CHANNEL) -> DataFrame:
    return channel_daily_metrics_from_posts(Warehouse(spark, tables_dir).fact_posts, channel_name)


def run_all_channel_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_channel_timelines_from_posts(Warehouse(spark, tables_dir).fact_posts)


def run_vision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vision_summary(Warehouse(spark, tables_dir).image_enrichment_weighted)


def run_classification_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_distribution(Warehouse(spark, tables_dir).image_enrichment_weighted)


def run_export_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    summary = channel_summary_from_posts(w.fact_posts)
    timelines = all_channel_timelines_from_posts(w.fact_posts)
    vision = vision_summary(w.image_enrichment_weighted)
    return export_report_json(summary, timelines, vision, classification_distribution(w.image_enrichment_weighted))

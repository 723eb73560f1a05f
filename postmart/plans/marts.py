"""The star schema: channel and date dimensions, the post fact, the engagement
mart and the link from detections to post facts.

Marts are rebuilt in full from the staging views on every refresh.  The channel
key numbers every distinct channel name by byte order, so a new name renumbers
later ones; the dimension and the post fact are therefore always rebuilt together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions import dates, rounding
from postmart.operators.keys import with_sequence_id
from postmart.operators.replicate import replicate_rows
from postmart.operators.substring_join import digits_only, explode_integer_texts
from postmart.plans import staging
from postmart.plans.staging import CLEANED_MESSAGES_CTE
from postmart.session import new_work_dir
from postmart.sinks.tables import PublishedTables, commit_version, new_version_id, write_version_table
from postmart.tables import DETECTED_OBJECTS, RAW_MESSAGES, read_table

# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the marts, over the landing tables.

DIM_DATES_SQL = """
WITH days AS (SELECT DISTINCT CAST(message_date AS DATE) AS full_date FROM raw_messages WHERE message_date IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(year(full_date) AS INTEGER) AS year,
       rpad(dayname(full_date), 9, ' ') AS day_of_week
FROM days
"""

FCT_MESSAGES_SQL = "WITH" + CLEANED_MESSAGES_CTE + """,
channels AS (
    SELECT channel_name, row_number() OVER (ORDER BY channel_name ASC NULLS LAST) AS channel_key
    FROM (SELECT DISTINCT channel_name FROM raw_messages)
)
SELECT m.message_id AS message_key, CAST(c.channel_key AS BIGINT) AS channel_key,
       CAST(year(m.message_date) * 10000 + month(m.message_date) * 100 + day(m.message_date) AS INTEGER) AS date_key,
       m.views, m.forwards, m.character_count, m.word_count, m.has_media
FROM cleaned m JOIN channels c ON m.channel_name = c.channel_name
"""

FCT_CHANNEL_ENGAGEMENT_SQL = "WITH" + CLEANED_MESSAGES_CTE + """
SELECT channel_name,
       count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards,
       CAST(((200 * sum(character_count) + count(character_count)) // (2 * count(character_count))) / 100 AS DECIMAL(20,2)) AS avg_character_count,
       CAST(((200 * sum(word_count) + count(word_count)) // (2 * count(word_count))) / 100 AS DECIMAL(20,2)) AS avg_word_count
FROM cleaned
GROUP BY channel_name
"""

# Key texts are compared as strings, exactly as the link is defined.
FCT_IMAGE_ENRICHMENT_SQL = "WITH" + CLEANED_MESSAGES_CTE + """
SELECT d.detection_id, m.message_id AS message_key, d.object_class, d.confidence, d.box_coordinates
FROM detected_objects d
JOIN cleaned m ON m.channel_name IS NOT NULL AND m.message_id IS NOT NULL
               AND contains(d.image_path, CAST(m.message_id AS VARCHAR))
"""


# ---------------------------------------------------------------------------
# Models.

def dim_channels(stg_messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per distinct channel name (NULL included), keyed 1..n by byte order, NULL last.

    ``date_added`` is ``as_of`` when given, else the run's start time.
    """
    names = stg_messages.select("channel_name").distinct()
    keyed = with_sequence_id(names, ["channel_name"], "channel_key")
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return keyed.select("channel_key", "channel_name", stamp.alias("date_added"))


def dim_dates(stg_messages: DataFrame) -> DataFrame:
    """One row per calendar day with a dated post; days without posts are absent."""
    days = (
        stg_messages.where(F.col("message_date").isNotNull())
        .select(F.to_date("message_date").alias("full_date"))
        .distinct()
    )
    d = F.col("full_date")
    return days.select(
        dates.date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        dates.weekday_name(d).alias("day_of_week"),
    )


def fct_messages(cleaned: DataFrame, channels: DataFrame) -> DataFrame:
    """Each cleaned post with a channel, with its channel key and computed date key.

    The join drops NULL channels.  Undated posts stay, with a NULL date key.
    """
    joined = cleaned.join(channels.select("channel_name", "channel_key"), "channel_name")
    return joined.select(
        F.col("message_id").alias("message_key"),
        "channel_key",
        dates.date_key(F.col("message_date")).alias("date_key"),
        "views",
        "forwards",
        "character_count",
        "word_count",
        "has_media",
    )


def fct_channel_engagement(cleaned: DataFrame) -> DataFrame:
    """Per channel (NULL its own group): counts, sums and rounded mean text measures."""
    return cleaned.groupBy("channel_name").agg(
        F.count("message_id").alias("total_messages"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
        rounding.round_integer_mean("character_count").alias("avg_character_count"),
        rounding.round_integer_mean("word_count").alias("avg_word_count"),
    )


def linked_detections(detections: DataFrame, facts: DataFrame, key_bounds_from: DataFrame | None = None) -> DataFrame:
    """Each detection that has a link, once, with its ``links``: (message_key, n_facts) by ascending key.

    A link is a message key whose text occurs in the detection's path, and ``n_facts`` is how many fact rows
    carry that key.  The fact side is reduced to its distinct keys before the join, so a post loaded many
    times is one row there and cannot skew the join.  Only the digits of a path matter, and the boxes of an
    image share them.  So keys are looked for once for each distinct text of digits, and the detections meet
    the finished lists.

    ``key_bounds_from`` (a frame with a ``message_id`` column covering every fact
    key, such as the landing table) prunes candidates outside the keys' range
    before the shuffle; the bounds are one scalar subquery over that narrow column.
    """
    keys = (
        facts.where(F.col("message_key").isNotNull())
        .groupBy("message_key")
        .agg(F.count(F.lit(1)).alias("n_facts"))
    )
    boxes = detections.select(
        "detection_id", "object_class", "confidence", "box_coordinates", digits_only(F.col("image_path")).alias("digits")
    )
    candidates = explode_integer_texts(boxes.select("digits").distinct(), "digits", "message_key")
    if key_bounds_from is not None:
        bounds = key_bounds_from.select(
            F.struct(F.min("message_id").alias("lo"), F.max("message_id").alias("hi"))
        ).scalar()
        candidates = candidates.where(F.col("message_key").between(bounds["lo"], bounds["hi"]))
    links = candidates.join(keys, "message_key").groupBy("digits").agg(
        F.sort_array(F.collect_list(F.struct("message_key", "n_facts"))).alias("links")
    )
    return boxes.join(links, "digits").drop("digits")


def link_rows(linked: DataFrame) -> DataFrame:
    """One row per detection and message key, from :func:`linked_detections`."""
    return linked.select("*", F.inline("links")).select(
        "detection_id", "message_key", "object_class", "confidence", "box_coordinates", "n_facts"
    )


def image_enrichment_weighted(detections: DataFrame, facts: DataFrame, key_bounds_from: DataFrame | None = None) -> DataFrame:
    """The detection-to-fact link with repeated facts folded into a weight, ``n_facts``."""
    return link_rows(linked_detections(detections, facts, key_bounds_from))


def expand_link(weighted: DataFrame) -> DataFrame:
    """The weighted link with one row per fact again.

    There may be far more of these rows than detections and facts.  The weighted rows are dealt and sorted by
    detection first.  So the tasks share the work, and a written file has equal values in long runs, which
    take hardly any space.
    """
    return replicate_rows(weighted.repartition("detection_id").sortWithinPartitions("detection_id", "message_key"), "n_facts")


def expand_linked_detections(linked: DataFrame) -> DataFrame:
    """The same rows as :func:`expand_link`, in such runs too, but each detection is dealt as one row with its links."""
    return replicate_rows(link_rows(linked.repartition("detection_id")), "n_facts")


def fct_image_enrichment(detections: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per (detection, fact row) whose message key text occurs in the image path."""
    return expand_linked_detections(linked_detections(detections, facts))


# ---------------------------------------------------------------------------
# The whole model graph over one tables folder.

@dataclass
class Warehouse:
    """Lazily built models over a tables folder; each relation is built on first use."""

    spark: SparkSession
    tables_dir: str
    as_of: dt.datetime | None = None

    @classmethod
    def over(cls, raw_messages: DataFrame, detected_objects: DataFrame, as_of: dt.datetime | None = None) -> Warehouse:
        """The models over landing tables that are given instead of read from a folder."""
        models = cls(raw_messages.sparkSession, "", as_of)
        models.raw_messages, models.detected_objects = raw_messages, detected_objects
        return models

    @cached_property
    def raw_messages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, RAW_MESSAGES)

    @cached_property
    def detected_objects(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, DETECTED_OBJECTS)

    @cached_property
    def stg_telegram_messages(self) -> DataFrame:
        return staging.stg_telegram_messages(self.raw_messages)

    @cached_property
    def stg_detected_objects(self) -> DataFrame:
        return staging.stg_detected_objects(self.detected_objects)

    @cached_property
    def stg_cleaned_messages(self) -> DataFrame:
        return staging.stg_cleaned_messages(self.stg_telegram_messages)

    @cached_property
    def fact_posts(self) -> DataFrame:
        """Post facts with their channel name instead of the surrogate key."""
        return staging.fact_posts(self.stg_cleaned_messages)

    @cached_property
    def dim_channels(self) -> DataFrame:
        return dim_channels(self.stg_telegram_messages, self.as_of)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.stg_telegram_messages)

    @cached_property
    def fct_messages(self) -> DataFrame:
        return fct_messages(self.stg_cleaned_messages, self.dim_channels)

    @cached_property
    def fct_channel_engagement(self) -> DataFrame:
        return fct_channel_engagement(self.stg_cleaned_messages)

    @cached_property
    def linked_detections(self) -> DataFrame:
        facts = self.fact_posts.select(F.col("message_id").alias("message_key"))
        return linked_detections(self.stg_detected_objects, facts, key_bounds_from=self.raw_messages)

    @cached_property
    def image_enrichment_weighted(self) -> DataFrame:
        return link_rows(self.linked_detections)

    @cached_property
    def fct_image_enrichment(self) -> DataFrame:
        return expand_linked_detections(self.linked_detections)


def publish(spark: SparkSession, mart: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Replace a mart's table in full by a new committed version, and return what was written."""
    root = root or new_work_dir(spark, "marts")
    version = new_version_id()
    write_version_table(mart, root, version, table)
    commit_version(spark, root, version)
    return PublishedTables(spark, root).read(table)


def run_dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, Warehouse(spark, tables_dir).dim_channels, "dim_channels")


def run_dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, Warehouse(spark, tables_dir).dim_dates, "dim_dates")


def run_fct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the channel dimension, then the facts keyed by it, and commit both together.

    Spark knows the size of a written dimension, so it needn't shuffle the posts to join it.
    """
    w = Warehouse(spark, tables_dir)
    root, version = new_work_dir(spark, "marts"), new_version_id()
    channels = spark.read.parquet(write_version_table(w.dim_channels, root, version, "dim_channels"))
    write_version_table(fct_messages(w.stg_cleaned_messages, channels), root, version, "fct_messages")
    commit_version(spark, root, version)
    return PublishedTables(spark, root).read("fct_messages")


def run_fct_channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, Warehouse(spark, tables_dir).fct_channel_engagement, "fct_channel_engagement")


def run_fct_image_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, Warehouse(spark, tables_dir).fct_image_enrichment, "fct_image_enrichment")

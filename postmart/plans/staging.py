"""Staging views over the landing tables.

The two pass-through views pin the column set the models rely on; the cleaned
view drops blank captions and adds two text measures used downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions import text
from postmart.tables import (
    DETECTED_OBJECTS,
    DETECTION_COLUMNS,
    MESSAGE_COLUMNS,
    RAW_MESSAGES,
    read_table,
)

CLEANED_MESSAGES_CTE = r"""
cleaned AS (
    SELECT message_id, channel_name, message_date, message_text, views, forwards, has_media,
           CAST(length(message_text) AS INTEGER) AS character_count,
           CAST(len(regexp_split_to_array(trim(message_text, ' '), '[ \t\n\x0B\f\r]+')) AS INTEGER) AS word_count
    FROM raw_messages
    WHERE message_text IS NOT NULL AND length(trim(message_text, ' ')) > 0
)"""

STG_TELEGRAM_MESSAGES_SQL = """
SELECT message_id, channel_name, message_date, message_text, views, forwards, has_media
FROM raw_messages
"""

STG_DETECTED_OBJECTS_SQL = """
SELECT detection_id, image_path, object_class, confidence, box_coordinates
FROM detected_objects
"""

STG_CLEANED_MESSAGES_SQL = "WITH" + CLEANED_MESSAGES_CTE + "\nSELECT * FROM cleaned\n"


def stg_telegram_messages(raw: DataFrame) -> DataFrame:
    """The seven landed post columns, unchanged: nothing filtered, cast or deduplicated."""
    return raw.select(*MESSAGE_COLUMNS)


def stg_detected_objects(detections: DataFrame) -> DataFrame:
    """The five landed detection columns, unchanged."""
    return detections.select(*DETECTION_COLUMNS)


def stg_cleaned_messages(stg_messages: DataFrame) -> DataFrame:
    """Posts whose caption is not blank, with character and word counts.

    Splitting captions into words is the heaviest per-row work of the models, so
    rows that arrive in fewer partitions than there are cores are spread first.
    """
    t = F.col("message_text")
    return stg_messages.where(text.has_text(t)).withColumns({
        "character_count": text.character_count(t).cast("int"),
        "word_count": text.word_count(t).cast("int"),
    })


def fact_posts(cleaned: DataFrame) -> DataFrame:
    """The cleaned posts that become post facts: those with a channel name."""
    return cleaned.where(F.col("channel_name").isNotNull())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging result under ``name`` for later SQL and models."""
    df.createOrReplaceTempView(name)
    return df


def run_stg_telegram_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_view(stg_telegram_messages(read_table(spark, tables_dir, RAW_MESSAGES)), "stg_telegram_messages")


def run_stg_detected_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_view(stg_detected_objects(read_table(spark, tables_dir, DETECTED_OBJECTS)), "stg_detected_objects")


def run_stg_cleaned_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = stg_telegram_messages(read_table(spark, tables_dir, RAW_MESSAGES))
    return publish_view(stg_cleaned_messages(stg), "stg_cleaned_messages")

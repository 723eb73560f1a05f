"""Landing-file writers: the day's lake snapshots and the image store.

Snapshots are written as JSON Lines, one folder per scrape day and channel
(``scrape_date=<day>/channel=<name>/``), with the channel also kept inside each
record.  Dynamic partition overwrite makes a rerun on the same day replace only
that day's snapshots of the channels it writes.  Non-ASCII text is written as is.  The
lake loaders (``sources/lake``) read these files like any other snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmart.plans.media import DEFAULT_SCRAPE_DAY, scrape_feed_to_lake, store_channel_media
from postmart.session import new_work_dir
from postmart.sinks.claims import UNMARKED
from postmart.tables import FEED_POSTS, IMAGE_FILES, TELEGRAM_MESSAGES_SCHEMA, read_table

SNAPSHOT_PARTITIONS = ["scrape_date", "channel"]


def write_lake_snapshots(records: DataFrame, lake_root: str, mark: bool = True) -> None:
    """Write scrape records (see ``scrape_feed_to_lake``) as the day's snapshots.

    Without ``mark`` there is no success marker, for a folder that is committed later.
    """
    out = records.withColumn("channel", F.col("channel_name"))
    options = {} if mark else dict([UNMARKED])
    (
        out.repartition(*SNAPSHOT_PARTITIONS)
        .write.mode("overwrite").options(**options)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SNAPSHOT_PARTITIONS)
        .json(lake_root, ignoreNullFields=False)
    )


def read_lake_snapshots(spark: SparkSession, lake_root: str) -> DataFrame:
    """Snapshot records written by :func:`write_lake_snapshots`, with their scrape day."""
    schema = StructType([*TELEGRAM_MESSAGES_SCHEMA.fields]).add("scrape_date", "date").add("channel", "string")
    return spark.read.schema(schema).json(lake_root).drop("channel")


def store_images(pending: DataFrame, store_root: str) -> None:
    """Append pending photos to the image store, partitioned by channel.

    The caller passes only photos not stored yet (``store_channel_media``), so no
    stored photo is ever rewritten and a rerun after completion stores nothing.
    """
    (
        pending.select("image_path", "channel_name", "message_id", "content")
        .withColumn("stored_at", F.current_timestamp())
        .write.mode("append")
        .partitionBy("channel_name")
        .parquet(store_root)
    )


# ---------------------------------------------------------------------------

def run_scrape_feed_to_lake(spark: SparkSession, tables_dir: str, scrape_day: dt.date = DEFAULT_SCRAPE_DAY) -> DataFrame:
    """Write a feed pull as the day's snapshots in a new lake, and return their records."""
    root = new_work_dir(spark, "lake")
    records = scrape_feed_to_lake(read_table(spark, tables_dir, FEED_POSTS), scrape_day)
    write_lake_snapshots(records, root)
    return read_lake_snapshots(spark, root).select(*records.columns)


def run_store_channel_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feed's photos that the image store lacks in a new folder, and return them."""
    root = new_work_dir(spark, "images")
    pending = store_channel_media(read_table(spark, tables_dir, FEED_POSTS), read_table(spark, tables_dir, IMAGE_FILES))
    store_images(pending, root)
    stored = spark.read.schema("image_path string, message_id long, content binary, channel_name string").parquet(root)
    return stored.withColumn("n_bytes", F.length("content").cast("long")).select(*pending.columns)

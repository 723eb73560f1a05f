"""Feed pulls, photos and the detector.

* the newest posts per channel as the scraper keeps them, and the day's lake
  snapshots built from a feed pull;
* photos of feed posts not yet in the image store;
* the image listing the detector reads;
* the detector itself as a distributed batch job over the stored images.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.dates import lake_time_text
from postmart.operators.topk import top_k_per_group
from postmart.session import ship_package
from postmart.sources.images import list_images
from postmart.tables import BOX_SCHEMA, FEED_POSTS, IMAGE_FILES, read_table

SCRAPE_LIMIT = 500
DEFAULT_SCRAPE_DAY = dt.date(2026, 12, 31)

LATEST_POSTS_PER_CHANNEL_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY id DESC) AS pos FROM feed_posts)
SELECT channel_name, id, date, text, views, forwards, photo FROM r WHERE pos <= 500
"""

SCRAPE_FEED_TO_LAKE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY id DESC) AS pos FROM feed_posts)
SELECT DATE '2026-12-31' AS scrape_date, channel_name, id AS message_id,
       strftime(timezone('UTC', date), '%Y-%m-%d %H:%M:%S') || '+00:00' AS message_date,
       coalesce(text, '') AS message_text, coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards,
       photo IS NOT NULL AS has_media
FROM r WHERE pos <= 500
"""

STORE_CHANNEL_MEDIA_SQL = """
SELECT channel_name || '/' || CAST(id AS VARCHAR) || '.jpg' AS image_path, channel_name, id AS message_id,
       CAST(octet_length(photo) AS BIGINT) AS n_bytes, photo AS content
FROM feed_posts f
WHERE photo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM image_files i WHERE i.image_path = f.channel_name || '/' || CAST(f.id AS VARCHAR) || '.jpg')
"""

LIST_CHANNEL_IMAGES_SQL = r"""
SELECT image_path, regexp_extract(image_path, '^(.*)/[^/]*$', 1) AS folder, CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM image_files
WHERE regexp_full_match(image_path, '[^/]+/[^/]+') AND regexp_matches(lower(image_path), '\.(png|jpg|jpeg)$')
"""


def latest_posts_per_channel(feed: DataFrame, n: int = SCRAPE_LIMIT) -> DataFrame:
    """Per channel, the n posts with the largest ids (each id occurs once per channel)."""
    ranked = top_k_per_group(feed, ["channel_name"], [F.desc("id")], n, rank_col="__pos")
    return ranked.drop("__pos")


def scrape_feed_to_lake(feed: DataFrame, scrape_day: dt.date = DEFAULT_SCRAPE_DAY, n: int = SCRAPE_LIMIT) -> DataFrame:
    """The day's lake records from a feed pull, with the scraper's defaults."""
    # Only whether there is a photo matters here, so its bytes are dropped before the ranking.
    kept = latest_posts_per_channel(feed.withColumn("photo", F.col("photo").isNotNull()), n)
    return kept.select(
        F.lit(scrape_day).cast("date").alias("scrape_date"),
        "channel_name",
        F.col("id").cast("long").alias("message_id"),
        lake_time_text(F.col("date")).alias("message_date"),
        F.coalesce(F.col("text"), F.lit("")).alias("message_text"),
        F.coalesce(F.col("views"), F.lit(0)).cast("int").alias("views"),
        F.coalesce(F.col("forwards"), F.lit(0)).cast("int").alias("forwards"),
        F.col("photo").alias("has_media"),
    )


def media_target_path(channel, message_id):
    return F.concat(channel, F.lit("/"), message_id.cast("string"), F.lit(".jpg"))


def media_manifest(messages: DataFrame) -> DataFrame:
    """One row per landed photo post with the path its photo is stored under.

    Posts are distinct (channel, message id) pairs with the media flag in some load.
    """
    posts = (
        messages.where((F.col("has_media") == 1) & F.col("channel_name").isNotNull() & F.col("message_id").isNotNull())
        .select("channel_name", "message_id")
        .distinct()
    )
    return posts.withColumn("image_path", media_target_path(F.col("channel_name"), F.col("message_id")))


def store_channel_media(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed photos whose target '<channel>/<id>.jpg' is not in the store yet.

    Only the stored paths are read from the store; the anti-join compares paths
    exactly, so a stored '.JPG' or '.png' does not count.
    """
    photos = feed.where(F.col("photo").isNotNull()).select(
        media_target_path(F.col("channel_name"), F.col("id")).alias("image_path"),
        "channel_name",
        F.col("id").cast("long").alias("message_id"),
        F.length("photo").cast("long").alias("n_bytes"),
        F.col("photo").alias("content"),
    )
    return photos.join(stored.select("image_path"), "image_path", "left_anti")


def list_channel_images(images: DataFrame, folder: str | None = None) -> DataFrame:
    return list_images(images, folder)


# ---------------------------------------------------------------------------
# Distributed detection.

# A detector factory returns a function from a list of image bytes to one list of
# boxes per image; each box is a dict with class_id, confidence and xyxy.
DetectorFactory = Callable[[], Callable[[list[bytes]], list[list[dict]]]]


def detect_objects(images: DataFrame, factory: DetectorFactory, batch_rows: int = 64) -> DataFrame:
    """Run a detector over (image_path, content) rows; one output row per image.

    The detector is built once per task and fed at most ``batch_rows`` images at a
    time, cut from the Arrow batches.  An image with no box gives an empty list.
    A detector error fails the job, so a partial run is never landed.
    """

    ship_package(images.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = factory()
        for batch in batches:
            for lo in range(0, len(batch), batch_rows):
                part = batch.iloc[lo:lo + batch_rows]
                found = detector([bytes(b) if b is not None else b"" for b in part["content"]])
                yield pd.DataFrame({"image_path": part["image_path"].to_numpy(), "boxes": found})

    schema = f"image_path string, boxes {BOX_SCHEMA.simpleString()}"
    return images.select("image_path", "content").mapInPandas(run, schema)


# ---------------------------------------------------------------------------

def run_latest_posts_per_channel(spark: SparkSession, tables_dir: str, n: int = SCRAPE_LIMIT) -> DataFrame:
    return latest_posts_per_channel(read_table(spark, tables_dir, FEED_POSTS), n)


def run_list_channel_images(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return list_channel_images(read_table(spark, tables_dir, IMAGE_FILES), folder)

"""From a feed pull to the current posts: snapshots into the lake, the lake into the posts table.

A pull writes one JSON snapshot per channel into a folder of its own and then takes the lake's next
turn.  Readers take each snapshot from the newest pull that has it.  So a pull that repeats a day replaces that day's
snapshots of its channels all at once, and whoever reads the lake meanwhile keeps the old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.paths import scrape_day as path_day
from postmart.plans.media import DEFAULT_SCRAPE_DAY, SCRAPE_FEED_TO_LAKE_SQL, scrape_feed_to_lake
from postmart.plans.snapshots import MERGE_LATEST_POSTS_SQL, merge_into_posts_table, read_posts_table
from postmart.session import new_work_dir
from postmart.sinks import landing
from postmart.sinks.claims import last_claim
from postmart.sinks.files import write_lake_snapshots
from postmart.sinks.tables import new_version_id
from postmart.sources import lake
from postmart.tables import FEED_POSTS, FILE_ROW_SCHEMA, LAKE_FILES, read_table

SNAPSHOT_FOLDER = "telegram_messages"

_PULLED_FILES = f"""
SELECT '{SNAPSHOT_FOLDER}/2026-12-31/' || channel_name || '.json' AS file_path, TIMESTAMPTZ '9999-01-01' AS modified_at,
       CAST(to_json(list({{'message_id': message_id, 'channel_name': channel_name, 'message_date': message_date,
                          'message_text': message_text, 'views': views, 'forwards': forwards, 'has_media': has_media}})) AS VARCHAR) AS body
FROM ({SCRAPE_FEED_TO_LAKE_SQL}) GROUP BY channel_name
"""

SCRAPE_TO_CURRENT_POSTS_SQL = f"""
WITH pulled AS ({_PULLED_FILES}),
lake_files AS (
    SELECT file_path, modified_at, body FROM pulled
    UNION ALL
    SELECT file_path, modified_at, body FROM main.lake_files WHERE file_path NOT IN (SELECT file_path FROM pulled)
)
SELECT * FROM ({MERGE_LATEST_POSTS_SQL})
"""


def write_pull(records: DataFrame, lake_root: str) -> str:
    """Write scrape records as snapshots of a new pull and make them the lake's current ones; return the pull."""
    pull = new_version_id()
    write_lake_snapshots(records, landing.load_path(lake_root, pull), mark=False)
    landing.commit_load(records.sparkSession, lake_root, pull)
    return pull


def pulled_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The current snapshots of all pulls as lake files, with the ``pull`` that wrote each."""
    pulls = landing.committed_loads(spark, lake_root)
    if not pulls:
        return spark.createDataFrame([], FILE_ROW_SCHEMA).withColumn("pull", F.lit(None).cast("string"))
    files = (
        spark.read.schema(f"value string, {landing.LOAD_COLUMN} string, scrape_date date, channel string")
        .option("basePath", lake_root).text(pulls, wholetext=True)
        .select("*", F.col("_metadata.file_modification_time").alias("modified_at"))
    )
    names = ["scrape_date", "channel"]
    newest = files.groupBy(*names).agg(F.max(landing.LOAD_COLUMN).alias("pull")).withColumnsRenamed({n: f"newest_{n}" for n in names})
    current = (F.col(landing.LOAD_COLUMN) == F.col("pull")) & (F.col("scrape_date") == F.col("newest_scrape_date")) & (
        F.col("channel").eqNullSafe(F.col("newest_channel")))
    path = F.concat_ws("/", F.lit(SNAPSHOT_FOLDER), F.col("scrape_date").cast("string"), F.concat(F.coalesce("channel", F.lit("")), F.lit(".json")))
    return files.join(newest, current).select(path.alias("file_path"), "modified_at", lake.lines_as_array(F.col("value")).alias("body"), "pull")


def lake_with_pulls(earlier: DataFrame, pulled: DataFrame) -> DataFrame:
    """All lake files: those pulled, and the earlier ones that no pull replaced.

    A pulled snapshot counts as its day's last modified file, whatever the clocks say.
    """
    last = earlier.groupBy(path_day("file_path").alias("day")).agg(F.max("modified_at").alias("last"))
    after = F.greatest("modified_at", F.col("last") + F.expr("INTERVAL 1 SECOND"))
    dated = pulled.join(last, path_day(pulled["file_path"]) == F.col("day"), "left").select("file_path", after.alias("modified_at"), "body")
    kept = earlier.select("file_path", "modified_at", "body").join(pulled.select("file_path"), "file_path", "left_anti")
    return kept.unionByName(dated)


def scrape_to_current_posts(feed: DataFrame, earlier: DataFrame, store: str, day: dt.date = DEFAULT_SCRAPE_DAY) -> DataFrame:
    """Land a feed pull in the lake and bring the current posts table up to date; return the table.

    ``earlier`` are lake files from before the first pull.  Usually just the new snapshots are merged into
    the table.  If they replace others, the posts only those had must go too, so the table is built
    anew from the whole lake.  Files and records that can't be loaded go to ``quarantine``.
    """
    spark = feed.sparkSession
    lake_root, posts = f"{store}/lake", f"{store}/posts"
    before = earlier.select("file_path").unionByName(pulled_files(spark, lake_root).select("file_path"))
    pull = write_pull(scrape_feed_to_lake(feed, day), lake_root)
    pulled = pulled_files(spark, lake_root)
    new = pulled.where(F.col("pull") == pull)
    anew = last_claim(spark, f"{posts}/versions")[0] == 0 or not before.join(new, "file_path", "left_semi").isEmpty()
    files = lake_with_pulls(earlier, pulled if anew else new)
    if not anew:
        files = files.join(new.select("file_path"), "file_path", "left_semi")
    landing.append_load(lake.set_aside(lake.parsed_files(files)), f"{store}/quarantine", pull)
    merge_into_posts_table(files, posts, anew)
    return read_posts_table(spark, posts)


def run_scrape_to_current_posts(spark: SparkSession, tables_dir: str, scrape_day: dt.date = DEFAULT_SCRAPE_DAY) -> DataFrame:
    """Take the feed pull of a tables folder into a new store that starts with the folder's lake."""
    return scrape_to_current_posts(
        read_table(spark, tables_dir, FEED_POSTS), read_table(spark, tables_dir, LAKE_FILES), new_work_dir(spark, "store"), scrape_day
    )

"""Repeated loads and daily snapshots.

The same post lands many times: a load appended twice, overlapping exports, and
one lake snapshot per day that repeats recent posts with grown counters.  These
reports collapse or inspect the copies per (channel, message id).  Each one is a
single grouping whose aggregates (max_by, min_by, counts) combine on the map
side, so even a post copied into a third of all rows is reduced before the
shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from postmart.operators.order_statistics import exact_medians
from postmart.plans.loads import _LAKE_RECORDS_CTE
from postmart.session import materialize, new_work_dir
from postmart.sinks import tables as sink
from postmart.sinks.claims import claim, last_claim
from postmart.sources import lake
from postmart.tables import LAKE_FILES, MESSAGE_COLUMNS, RAW_MESSAGES, RAW_MESSAGES_SCHEMA, read_table

KEY = ["channel_name", "message_id"]

#: What a reader needs of the posts table; its files also keep each row's apply order.
POSTS_SCHEMA = StructType([
    StructField("channel_name", StringType()), *(field for field in RAW_MESSAGES_SCHEMA.fields if field.name != "channel_name"),
    StructField("scrape_day", DateType()),
])

#: The same of the history table.
HISTORY_SCHEMA = StructType([*POSTS_SCHEMA.fields, StructField("starts", BooleanType()), StructField("valid_to", DateType())])

_LAKE_ACCEPTED_CTE = "WITH" + _LAKE_RECORDS_CTE + r""",
accepted AS (
    SELECT TRY_CAST(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS scrape_day,
           modified_at, file_path, idx,
           TRY_CAST(json_extract_string(r, '$.message_id') AS BIGINT) AS message_id,
           json_extract_string(r, '$.channel_name') AS channel_name,
           TRY_CAST(regexp_replace(json_extract_string(r, '$.message_date'), '([Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP) AS message_date,
           json_extract_string(r, '$.message_text') AS message_text,
           TRY_CAST(json_extract_string(r, '$.views') AS INTEGER) AS views,
           TRY_CAST(json_extract_string(r, '$.forwards') AS INTEGER) AS forwards,
           CASE json_extract_string(r, '$.has_media') WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS has_media
    FROM checked WHERE NOT missing AND NOT bad
),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY channel_name, message_id ORDER BY scrape_day NULLS FIRST, modified_at NULLS FIRST, file_path, idx) AS first_pos,
           row_number() OVER (PARTITION BY channel_name, message_id ORDER BY scrape_day DESC NULLS LAST, modified_at DESC NULLS LAST, file_path DESC, idx DESC) AS last_pos,
           count(*) OVER (PARTITION BY channel_name, message_id) AS n
    FROM accepted WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
)"""

MERGE_LATEST_POSTS_SQL = _LAKE_ACCEPTED_CTE + """
SELECT channel_name, message_id, message_date, message_text, views, forwards, has_media, scrape_day AS last_seen
FROM ordered WHERE last_pos = 1
"""

POST_HISTORY_SQL = _LAKE_ACCEPTED_CTE + """,
captures AS (
    SELECT *, {'d': message_date, 't': message_text, 'v': views, 'f': forwards, 'm': has_media} AS state,
           row_number() OVER (PARTITION BY channel_name, message_id, scrape_day
                              ORDER BY modified_at DESC NULLS LAST, file_path DESC, idx DESC) AS place
    FROM ordered
),
compared AS (
    SELECT *, lag(state) OVER (PARTITION BY channel_name, message_id ORDER BY scrape_day NULLS FIRST) AS before
    FROM captures WHERE place = 1
)
SELECT channel_name, message_id, scrape_day AS valid_from,
       lead(scrape_day) OVER (PARTITION BY channel_name, message_id ORDER BY scrape_day NULLS FIRST) AS valid_to,
       message_date, message_text, views, forwards, has_media
FROM compared WHERE before IS DISTINCT FROM state
"""

VIEW_GROWTH_ACROSS_SNAPSHOTS_SQL = _LAKE_ACCEPTED_CTE + """
SELECT f.channel_name, f.message_id, f.n AS snapshots, f.scrape_day AS first_seen, l.scrape_day AS last_seen,
       f.views AS first_views, l.views AS last_views, l.views - f.views AS growth
FROM ordered f JOIN ordered l ON f.channel_name = l.channel_name AND f.message_id = l.message_id
WHERE f.first_pos = 1 AND l.last_pos = 1
"""

POST_FIRST_SEEN_LATENCY_SQL = _LAKE_ACCEPTED_CTE + """
SELECT channel_name, count(*) AS posts,
       avg(scrape_day - CAST(message_date AS DATE)) AS avg_latency_days,
       CAST(max(scrape_day - CAST(message_date AS DATE)) AS INTEGER) AS max_latency_days
FROM ordered WHERE first_pos = 1 GROUP BY channel_name
"""

LAKE_SNAPSHOT_COVERAGE_SQL = _LAKE_ACCEPTED_CTE + """,
per_day AS (SELECT channel_name, scrape_day, count(*) AS records FROM ordered GROUP BY 1, 2),
firsts AS (SELECT channel_name, scrape_day, count(*) AS new_posts FROM ordered WHERE first_pos = 1 GROUP BY 1, 2)
SELECT p.channel_name, p.scrape_day, p.records, coalesce(f.new_posts, 0) AS new_posts
FROM per_day p LEFT JOIN firsts f
  ON f.channel_name = p.channel_name AND f.scrape_day IS NOT DISTINCT FROM p.scrape_day
"""

POST_ENGAGEMENT_DECAY_SQL = _LAKE_ACCEPTED_CTE + """,
captures AS (
    SELECT channel_name, scrape_day - CAST(message_date AS DATE) AS age_days, views,
           row_number() OVER (PARTITION BY channel_name, message_id, scrape_day
                              ORDER BY modified_at DESC NULLS LAST, file_path DESC, idx DESC) AS place
    FROM ordered WHERE views IS NOT NULL AND message_date IS NOT NULL AND scrape_day IS NOT NULL
)
SELECT channel_name, CAST(age_days AS INTEGER) AS age_days, count(*) AS posts, median(views) AS median_views
FROM captures WHERE place = 1 GROUP BY channel_name, age_days
"""

SNAPSHOT_GAPS_SQL = _LAKE_ACCEPTED_CTE + """,
days AS (
    SELECT channel_name, scrape_day, min(message_id) AS first_id, max(message_id) AS top_id
    FROM ordered WHERE scrape_day IS NOT NULL GROUP BY channel_name, scrape_day
),
earlier AS (
    SELECT d.channel_name, d.scrape_day, d.first_id, max(e.scrape_day) AS previous_day, max(e.top_id) AS last_id
    FROM days d JOIN days e ON e.channel_name = d.channel_name AND e.scrape_day < d.scrape_day
    GROUP BY d.channel_name, d.scrape_day, d.first_id
)
SELECT channel_name, scrape_day, previous_day, last_id, first_id, first_id - last_id - 1 AS missing_ids
FROM earlier WHERE first_id - last_id - 1 > 0
"""

DEDUPE_LATEST_SNAPSHOT_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY channel_name, message_id
                                 ORDER BY views DESC NULLS LAST, forwards DESC NULLS LAST, message_date DESC NULLS LAST,
                                          message_text DESC NULLS LAST, has_media DESC NULLS LAST) AS pos,
              count(*) OVER (PARTITION BY channel_name, message_id) AS copies
    FROM raw_messages WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
)
SELECT channel_name, message_id, message_date, message_text, views, forwards, has_media, copies FROM r WHERE pos = 1
"""

DUPLICATE_LOAD_REPORT_SQL = """
WITH k AS (SELECT * FROM raw_messages WHERE channel_name IS NOT NULL AND message_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM k)
SELECT k.channel_name, k.message_id, count(*) AS copies,
       count(*) - (SELECT count(*) FROM d WHERE d.channel_name = k.channel_name AND d.message_id = k.message_id) AS exact_repeats,
       min(views) AS min_views, max(views) AS max_views
FROM k GROUP BY k.channel_name, k.message_id HAVING count(*) >= 2
"""


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("channel_name").isNotNull() & F.col("message_id").isNotNull())


def dedupe_latest_snapshot(raw: DataFrame) -> DataFrame:
    """One row per (channel, message id): the copy with the highest views, then forwards
    (NULL lowest), and how many copies there were."""
    # Counters decide; remaining ties go to the latest date, then text, then flag,
    # so the chosen copy is the same on every run.
    # The row is its own rank (NULL is lowest), so each caption is carried once.
    row = F.struct("views", "forwards", "message_date", "message_text", "has_media")
    best = _keyed(raw).groupBy(*KEY).agg(F.max(row).alias("best"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "channel_name", "message_id",
        "best.message_date", "best.message_text", "best.views", "best.forwards", "best.has_media",
        "copies",
    )


def duplicate_load_report(raw: DataFrame) -> DataFrame:
    """Per post landed two or more times: copies, exact repeats and the views range.

    Identical rows are counted in a first grouping on all seven columns (NULLs
    group together, the caption by its digest), so exact repeats collapse on the
    map side.
    """
    # Rows are compared through a SHA-256 digest of the caption, so the grouping
    # shuffles 32 bytes per row instead of captions of up to 20,000 characters.
    row_key = [c for c in MESSAGE_COLUMNS if c != "message_text"] + [F.sha2(F.col("message_text"), 256).alias("text_digest")]
    distinct_rows = _keyed(raw).groupBy(*row_key).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy(*KEY)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
        .where(F.col("copies") >= 2)
        .select(*KEY, "copies", (F.col("copies") - F.col("distinct_rows")).alias("exact_repeats"), "min_views", "max_views")
    )


# ---------------------------------------------------------------------------
# Lake snapshots in apply order: scrape day, then file time, then path, then position.

def snapshot_records(files: DataFrame) -> DataFrame:
    """Accepted lake records with a key, in landing form plus their apply order."""
    recs = lake.accepted_records(files)
    return recs.select(
        *lake.landing_columns(F.col("record")),
        F.struct("scrape_day", "modified_at", "file_path", "record_index").alias("applied"),
        "scrape_day",
    ).where(F.col("channel_name").isNotNull() & F.col("message_id").isNotNull())


def _post_state() -> Column:
    """A post's row, led by its apply order: the greatest one is the latest."""
    return F.struct(
        "applied", "message_date", "message_text", "views", "forwards", "has_media", "scrape_day"
    )


def merge_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of snapshot records into a current-state table.

    Both sides carry each row's apply order, and each key keeps its latest row by
    that order, so applying a batch twice changes nothing and a batch arriving
    late still yields scrape-day order.
    """
    rows = batch if state is None else state.unionByName(batch)
    latest = rows.groupBy(*KEY).agg(F.max(_post_state()).alias("s"))
    return latest.select(*KEY, "s.message_date", "s.message_text", "s.views", "s.forwards", "s.has_media",
                         "s.scrape_day", "s.applied")


#: Message ids that lie together in one part of the posts table, and parts of a new table.
PART_IDS = 1000
PARTS = 256


def _part(parts: int) -> Column:
    """The part of the posts table that holds a post: one for each run of ids of a channel.

    A scrape brings a channel's newest posts, which lie in one or two parts, and no channel fills one.
    """
    return F.pmod(F.xxhash64("channel_name", F.floor(F.col("message_id") / PART_IDS)), F.lit(parts)).cast("int")


def _read_parts(spark: SparkSession, table_root: str, folders: dict[str, str], schema: StructType) -> DataFrame:
    paths = [f"{table_root}/data/{version}/part={part}" for part, version in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merge_into_parts(
    batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], table_root: str, anew: bool = False
) -> int:
    """Merge snapshot records into a table of parts; return its new version number.

    Only the parts that the batch touches are read and written again; the new version names the folder of
    every part.  A version is one small file, so readers never see a half-merged table, and if another
    merge commits first, this one starts over from its result.
    """
    spark, schema = batch.sparkSession, merge(None, batch).schema
    while True:
        number, text = last_claim(spark, f"{table_root}/versions")
        table = json.loads(text) if text and not anew else {"parts": PARTS, "folders": {}}
        folders, part = table["folders"], _part(table["parts"])
        touched = [str(row[0]) for row in batch.select(part).distinct().collect()]
        current = _read_parts(spark, table_root, {one: folders[one] for one in touched if one in folders}, schema)
        data = sink.new_version_id()
        merged = merge(current, batch).withColumn("part", part)
        merged.repartition("part").write.partitionBy("part").parquet(f"{table_root}/data/{data}")
        table["folders"] = folders | dict.fromkeys(touched, data)
        if claim(spark, f"{table_root}/versions", number + 1, json.dumps(table)):
            return number + 1


def merge_into_posts_table(files: DataFrame, table_root: str, anew: bool = False) -> int:
    """Merge a batch of lake files into the current-state posts table; return its new version number.

    Applying a batch twice leaves the rows unchanged, and a batch that arrives late still ends in
    scrape-day order.  With ``anew`` the table is built from these files alone.
    """
    return _merge_into_parts(materialize(snapshot_records(files), "merge-batch"), merge_batch, table_root, anew)


def _read_table(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    text = last_claim(spark, f"{table_root}/versions")[1]
    return _read_parts(spark, table_root, json.loads(text)["folders"] if text else {}, schema)


def read_posts_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-state posts table in its published columns."""
    return _read_table(spark, table_root, POSTS_SCHEMA).select(
        *KEY, "message_date", "message_text", "views", "forwards", "has_media", F.col("scrape_day").alias("last_seen")
    )


def merge_history(captures: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add snapshot records to posts' captures, one for each scrape day, and mark where a new version starts.

    A version starts with the first capture and with each one that differs from the capture before it.
    All captures are kept, since one that arrives late may split a version.
    """
    rows = batch if captures is None else captures.select(batch.columns).unionByName(batch)
    daily = rows.groupBy(*KEY, "scrape_day").agg(F.max(_post_state()).alias("s"))
    values = F.struct("s.message_date", "s.message_text", "s.views", "s.forwards", "s.has_media")
    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("scrape_day"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumn("starts", ~F.lead(values).over(newest_first).eqNullSafe(values))
        .withColumn("valid_to", F.min(F.when(F.col("starts"), F.col("scrape_day"))).over(later))
        .select(*KEY, "s.message_date", "s.message_text", "s.views", "s.forwards", "s.has_media",
                "scrape_day", "s.applied", "starts", "valid_to")
    )


def merge_into_history(files: DataFrame, table_root: str) -> int:
    """Add a batch of lake files to the history table; return its new version number.

    The same files give the same history in any order and number of batches, also if some come twice.
    """
    return _merge_into_parts(materialize(snapshot_records(files), "history-batch"), merge_history, table_root)


def read_history(spark: SparkSession, table_root: str) -> DataFrame:
    """Every version of each post with the scrape days it held: from ``valid_from`` until before ``valid_to``.

    ``valid_to`` is NULL for a post's newest version.  The state of a past day are the rows with
    ``valid_from <= day AND (valid_to IS NULL OR valid_to > day)``.  Snapshots outside of a day's folder
    count as earlier than all days; their ``valid_from`` is NULL.
    """
    return _read_table(spark, table_root, HISTORY_SCHEMA).where("starts").select(
        *KEY, F.col("scrape_day").alias("valid_from"), "valid_to", "message_date", "message_text", "views", "forwards", "has_media"
    )


def view_growth_across_snapshots(files: DataFrame) -> DataFrame:
    """Per post: how many snapshots saw it, first and last sighting and views at each."""
    recs = snapshot_records(files)
    seen = F.struct("scrape_day", "views")
    g = recs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(seen, F.col("applied")).alias("first"),
        F.max_by(seen, F.col("applied")).alias("last"),
    )
    return g.select(
        *KEY, "snapshots",
        F.col("first.scrape_day").alias("first_seen"), F.col("last.scrape_day").alias("last_seen"),
        F.col("first.views").alias("first_views"), F.col("last.views").alias("last_views"),
        (F.col("last.views") - F.col("first.views")).alias("growth"),
    )


def post_first_seen_latency(files: DataFrame) -> DataFrame:
    """Per channel: days from a post's date to the first snapshot that captured it."""
    recs = snapshot_records(files)
    first = recs.groupBy(*KEY).agg(
        F.min_by(F.struct("scrape_day", "message_date"), F.col("applied")).alias("first")
    )
    latency = F.datediff(F.col("first.scrape_day"), F.to_date(F.col("first.message_date")))
    return first.withColumn("latency", latency).groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("latency").alias("avg_latency_days"),
        F.max("latency").cast("int").alias("max_latency_days"),
    )


def lake_snapshot_coverage(files: DataFrame) -> DataFrame:
    """Per channel and scrape day: records captured and posts seen for the first time.

    Shows how much each daily scrape adds beyond re-capturing known posts.  Both
    counts come from one grouping by post and day, so files are parsed once.  A post
    is new on its first scrape day, which leads the apply order of the merge.
    """
    per_post = snapshot_records(files).groupBy(*KEY, "scrape_day").agg(F.count(F.lit(1)).alias("n"))
    sighting = F.row_number().over(Window.partitionBy(*KEY).orderBy("scrape_day"))
    return per_post.withColumn("sighting", sighting).groupBy("channel_name", "scrape_day").agg(
        F.sum("n").alias("records"), F.count_if(F.col("sighting") == 1).alias("new_posts")
    )


def daily_captures(files: DataFrame) -> DataFrame:
    """A post's date and views on each scrape day that captured both, from its last record of that day."""
    recs = snapshot_records(files).where("views IS NOT NULL AND message_date IS NOT NULL AND scrape_day IS NOT NULL")
    last = recs.groupBy(*KEY, "scrape_day").agg(F.max_by(F.struct("message_date", "views"), F.col("applied")).alias("last"))
    return last.select(*KEY, "scrape_day", "last.message_date", "last.views")


def post_engagement_decay(files: DataFrame) -> DataFrame:
    """Per channel and age of its posts in days, when captured: captures and their median views.

    A post counts once for each scrape day that captured it, with its last record of that day.
    """
    captures = daily_captures(files).select(
        "channel_name", F.datediff("scrape_day", F.to_date("message_date")).alias("age_days"), "views"
    )
    medians = exact_medians(materialize(captures, "captures"), ["channel_name", "age_days"], "views")
    return medians.select("channel_name", "age_days", F.col("n").alias("posts"), F.col("median").alias("median_views"))


def snapshot_gaps(files: DataFrame) -> DataFrame:
    """Snapshots that don't reach back to the newest post captured before them.

    Records are first reduced to one row per channel and scrape day, from which the largest id of
    all earlier days follows.  ``missing_ids`` bounds the lost posts from above: channels skip ids too.
    """
    days = snapshot_records(files).where("scrape_day IS NOT NULL").groupBy("channel_name", "scrape_day").agg(
        F.min("message_id").alias("first_id"), F.max("message_id").alias("top_id")
    )
    by_day = Window.partitionBy("channel_name").orderBy("scrape_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("previous_day", F.lag("scrape_day").over(by_day)).withColumn("last_id", F.max("top_id").over(earlier))
        .withColumn("missing_ids", F.col("first_id") - F.col("last_id") - 1)
        .where("missing_ids > 0")
        .select("channel_name", "scrape_day", "previous_day", "last_id", "first_id", "missing_ids")
    )


# ---------------------------------------------------------------------------

def run_post_engagement_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_engagement_decay(read_table(spark, tables_dir, LAKE_FILES))


def run_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_gaps(read_table(spark, tables_dir, LAKE_FILES))


def run_lake_snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_snapshot_coverage(read_table(spark, tables_dir, LAKE_FILES))


def run_dedupe_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_latest_snapshot(read_table(spark, tables_dir, RAW_MESSAGES))


def run_duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_load_report(read_table(spark, tables_dir, RAW_MESSAGES))


def run_merge_latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all lake files into a posts table and return the table."""
    root = new_work_dir(spark, "posts")
    merge_into_posts_table(read_table(spark, tables_dir, LAKE_FILES), root)
    return read_posts_table(spark, root)


def run_post_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history table from all lake files and return it."""
    root = new_work_dir(spark, "post-history")
    merge_into_history(read_table(spark, tables_dir, LAKE_FILES), root)
    return read_history(spark, root)


def run_view_growth_across_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_growth_across_snapshots(read_table(spark, tables_dir, LAKE_FILES))


def run_post_first_seen_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_first_seen_latency(read_table(spark, tables_dir, LAKE_FILES))

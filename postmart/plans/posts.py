"""Engagement and posting analytics over the landed posts.

Most reports read the post facts (cleaned posts with a channel, repeats
included).  Aggregations combine partially on the map side, so a channel holding
a large share of all posts does not become one hot task; per-channel rankings
use a group limit that also runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmart.functions import dates, rounding, text
from postmart.operators.keys import with_sequence_id
from postmart.operators.topk import top_k_per_group
from postmart.plans.marts import Warehouse
from postmart.plans.staging import CLEANED_MESSAGES_CTE

_FACTS = "WITH" + CLEANED_MESSAGES_CTE + ",\nfacts AS (SELECT * FROM cleaned WHERE channel_name IS NOT NULL)\n"
_WS = r"'[ \t\n\x0B\f\r]+'"

TOP_POSTS_BY_VIEWS_SQL = """
WITH posts AS (
    SELECT channel_name, message_id, max(views) AS views FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND views IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY views DESC, message_id ASC) AS rank FROM posts
)
SELECT channel_name, CAST(rank AS INTEGER) AS rank, message_id, views FROM ranked WHERE rank <= 10
"""

MEDIA_ENGAGEMENT_LIFT_SQL = _FACTS + """
, g AS (
    SELECT channel_name,
           count(*) FILTER (WHERE has_media = 1) AS media_posts,
           count(*) FILTER (WHERE has_media = 0) AS text_posts,
           avg(views) FILTER (WHERE has_media = 1) AS avg_views_media,
           avg(views) FILTER (WHERE has_media = 0) AS avg_views_text
    FROM facts GROUP BY channel_name
)
SELECT *, CASE WHEN avg_views_text <> 0 THEN avg_views_media / avg_views_text END AS lift FROM g
"""

HOURLY_POSTING_PROFILE_SQL = _FACTS + """
SELECT channel_name, CAST(isodow(message_date) AS INTEGER) AS day_of_week, CAST(hour(message_date) AS INTEGER) AS hour,
       count(*) AS posts
FROM facts WHERE message_date IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_CHANNEL_TREND_SQL = _FACTS + """
, m AS (
    SELECT channel_name, CAST(date_trunc('month', message_date) AS DATE) AS month,
           count(message_id) AS posts, CAST(sum(views) AS BIGINT) AS views, CAST(sum(forwards) AS BIGINT) AS forwards
    FROM facts WHERE message_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, p.posts AS prev_posts, a.posts - p.posts AS posts_change
FROM m a LEFT JOIN m p ON p.channel_name = a.channel_name AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

CHANNEL_ACTIVITY_GAPS_SQL = """
WITH d AS (
    SELECT DISTINCT channel_name, CAST(message_date AS DATE) AS day FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_date IS NOT NULL
), g AS (
    SELECT channel_name, day, day - lag(day) OVER (PARTITION BY channel_name ORDER BY day) AS gap FROM d
)
SELECT channel_name, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY channel_name
"""

TEXT_LENGTH_BUCKETS_SQL = _FACTS + """
SELECT channel_name,
       CASE WHEN character_count < 50 THEN '1-49' WHEN character_count < 200 THEN '50-199'
            WHEN character_count < 1000 THEN '200-999' ELSE '1000+' END AS bucket,
       count(*) AS posts
FROM facts GROUP BY 1, 2
"""

SCRIPT_MIX_PER_CHANNEL_SQL = _FACTS + r"""
, s AS (
    SELECT channel_name,
           CASE WHEN regexp_matches(message_text, '[\x{1200}-\x{139F}]') AND regexp_matches(message_text, '[A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}]') THEN 'mixed'
                WHEN regexp_matches(message_text, '[\x{1200}-\x{139F}]') THEN 'ethiopic'
                WHEN regexp_matches(message_text, '[A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}]') THEN 'latin'
                ELSE 'other' END AS script
    FROM facts
)
SELECT channel_name, script, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_name) AS share
FROM s GROUP BY 1, 2
"""

TOP_WORDS_PER_CHANNEL_SQL = _FACTS + """
, w AS (
    SELECT channel_name, unnest(regexp_split_to_array(message_text, """ + _WS + """)) AS word FROM facts
), c AS (
    SELECT channel_name, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY occurrences DESC, word ASC) AS rank FROM c
)
SELECT channel_name, CAST(rank AS INTEGER) AS rank, word, occurrences FROM r WHERE rank <= 20
"""

CHANNEL_FORWARD_RATE_SQL = _FACTS + """
, g AS (
    SELECT channel_name, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards
    FROM facts GROUP BY channel_name
), r AS (
    SELECT *, CASE WHEN total_views <> 0 THEN CAST(total_forwards AS DOUBLE) / total_views END AS forward_rate FROM g
)
SELECT channel_name, total_views, total_forwards, forward_rate,
       CASE WHEN forward_rate IS NOT NULL THEN CAST(rank() OVER (ORDER BY forward_rate DESC NULLS LAST) AS INTEGER) END AS rate_rank
FROM r
"""

ENGAGEMENT_BY_SCRIPT_SQL = _FACTS + r"""
, s AS (
    SELECT channel_name, views,
           CASE WHEN regexp_matches(message_text, '[\x{1200}-\x{139F}]') AND regexp_matches(message_text, '[A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}]') THEN 'mixed'
                WHEN regexp_matches(message_text, '[\x{1200}-\x{139F}]') THEN 'ethiopic'
                WHEN regexp_matches(message_text, '[A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}]') THEN 'latin'
                ELSE 'other' END AS script
    FROM facts
)
SELECT channel_name, script, count(*) AS posts, avg(views) AS avg_views FROM s GROUP BY 1, 2
"""

NEW_CHANNELS_BY_MONTH_SQL = """
WITH f AS (
    SELECT channel_name, CAST(date_trunc('month', min(message_date)) AS DATE) AS month FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_date IS NOT NULL GROUP BY 1
)
SELECT month, count(*) AS new_channels FROM f GROUP BY month
"""

CHANNEL_POST_AVERAGES_SQL = """
SELECT channel_name, count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards,
       CAST(CASE WHEN count(views) > 0 THEN round(CAST(sum(views) AS DECIMAL(38,0)) / count(views), 2) END AS DECIMAL(20,2)) AS avg_views_per_post,
       CAST(CASE WHEN count(forwards) > 0 THEN round(CAST(sum(forwards) AS DECIMAL(38,0)) / count(forwards), 2) END AS DECIMAL(20,2)) AS avg_forwards_per_post,
       CAST(sum(has_media) AS BIGINT) AS total_media_messages
FROM raw_messages GROUP BY channel_name
"""

CROSS_CHANNEL_DUPLICATE_TEXT_SQL = _FACTS + """
SELECT message_text, count(DISTINCT channel_name) AS channels, count(*) AS posts
FROM facts GROUP BY message_text HAVING count(DISTINCT channel_name) >= 2
"""


def top_posts_by_views(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per channel, the k most viewed posts; repeated loads collapse to their largest views."""
    posts = (
        raw.where(F.col("channel_name").isNotNull() & F.col("message_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("channel_name", "message_id")
        .agg(F.max("views").alias("views"))
    )
    ranked = top_k_per_group(posts, ["channel_name"], [F.desc("views"), F.asc("message_id")], k)
    return ranked.select("channel_name", F.col("rank").cast("int"), "message_id", "views")


def media_engagement_lift(facts: DataFrame) -> DataFrame:
    """Per channel: mean views of media posts against text posts, and their ratio."""
    media = F.col("has_media") == 1
    plain = F.col("has_media") == 0
    g = facts.groupBy("channel_name").agg(
        F.count_if(media).alias("media_posts"),
        F.count_if(plain).alias("text_posts"),
        F.avg(F.when(media, F.col("views"))).alias("avg_views_media"),
        F.avg(F.when(plain, F.col("views"))).alias("avg_views_text"),
    )
    return g.withColumn(
        "lift",
        F.when(F.col("avg_views_text") != 0, F.col("avg_views_media") / F.col("avg_views_text")),
    )


def hourly_posting_profile(facts: DataFrame) -> DataFrame:
    """Per channel, ISO weekday and hour of the wall clock: number of cleaned posts."""
    d = F.col("message_date")
    return (
        facts.where(d.isNotNull())
        .groupBy("channel_name", dates.iso_weekday(d).alias("day_of_week"), F.hour(d).alias("hour"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def monthly_channel_trend(facts: DataFrame) -> DataFrame:
    """Per channel and month: counts and sums, and the change from the month before.

    The window runs over one row per channel and month, never over posts.
    """
    m = (
        facts.where(F.col("message_date").isNotNull())
        .groupBy("channel_name", dates.month_start(F.col("message_date")).alias("month"))
        .agg(
            F.count("message_id").alias("posts"),
            F.sum("views").alias("views"),
            F.sum("forwards").alias("forwards"),
        )
    )
    w = Window.partitionBy("channel_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_posts = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("posts").over(w))
    return m.withColumn("prev_posts", prev_posts).withColumn("posts_change", F.col("posts") - F.col("prev_posts"))


def channel_activity_gaps(raw: DataFrame) -> DataFrame:
    """Per channel: active days, first and last, and the longest silence between them."""
    days = (
        raw.where(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull())
        .select("channel_name", F.to_date("message_date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("channel_name").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def text_length_buckets(facts: DataFrame) -> DataFrame:
    return facts.groupBy("channel_name", text.length_bucket("character_count").alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def script_mix_per_channel(facts: DataFrame) -> DataFrame:
    """Per channel and writing system: posts and their share of the channel."""
    counts = facts.groupBy("channel_name", text.script_class("message_text").alias("script")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    total = F.sum("posts").over(Window.partitionBy("channel_name"))
    return counts.withColumn("share", F.col("posts") / total)


def engagement_by_script(facts: DataFrame) -> DataFrame:
    """Per channel and writing system of the caption: posts and their mean views.

    Compares how Ethiopic, Latin and mixed captions are viewed within a channel.
    """
    return facts.groupBy("channel_name", text.script_class("message_text").alias("script")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("views").alias("avg_views")
    )


def word_counts(facts: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each whitespace-separated word, per ``by`` group."""
    exploded = facts.select(*by, F.explode(text.words("message_text")).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words_per_channel(facts: DataFrame, k: int = 20) -> DataFrame:
    """Per channel, the k most frequent words, ties by byte order."""
    counts = word_counts(facts, ["channel_name"])
    ranked = top_k_per_group(counts, ["channel_name"], [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("channel_name", F.col("rank").cast("int"), "word", "occurrences")


def channel_forward_rate(facts: DataFrame) -> DataFrame:
    """Forwards per view per channel, ranked (1 = highest rate, ties share a rank).

    The ranking runs without a global window: rated channels are numbered by
    (rate descending, name) with the distributed numbering, and a channel's rank is
    the smallest number among channels with the same rate, which is one more than
    the number of channels with a higher rate.
    """
    g = facts.groupBy("channel_name").agg(
        F.sum("views").alias("total_views"), F.sum("forwards").alias("total_forwards")
    )
    g = g.withColumn(
        "forward_rate",
        F.when(F.col("total_views") != 0, F.col("total_forwards").cast("double") / F.col("total_views")),
    )
    rated = g.where(F.col("forward_rate").isNotNull()).select(
        "channel_name", (-F.col("forward_rate")).alias("__neg_rate")
    )
    numbered = with_sequence_id(rated, ["__neg_rate", "channel_name"], "__pos")
    ranks = numbered.groupBy("__neg_rate").agg(F.min("__pos").cast("int").alias("rate_rank"))
    ranked = numbered.join(ranks, "__neg_rate").select("channel_name", "rate_rank")
    return g.join(ranked, "channel_name", "left").select(
        "channel_name", "total_views", "total_forwards", "forward_rate", "rate_rank"
    )


def new_channels_by_month(raw: DataFrame) -> DataFrame:
    """Per month: channels whose earliest dated post falls in it."""
    first = (
        raw.where(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull())
        .groupBy("channel_name")
        .agg(F.min("message_date").alias("first_post"))
    )
    return first.groupBy(dates.month_start(F.col("first_post")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_channels")
    )


def channel_post_averages(raw: DataFrame) -> DataFrame:
    """The earlier engagement mart over all landed posts (blank and repeated included)."""
    return raw.groupBy("channel_name").agg(
        F.count("message_id").alias("total_messages"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
        rounding.round_integer_mean("views").alias("avg_views_per_post"),
        rounding.round_integer_mean("forwards").alias("avg_forwards_per_post"),
        F.sum("has_media").cast("long").alias("total_media_messages"),
    )


def cross_channel_duplicate_text(facts: DataFrame) -> DataFrame:
    """Captions used verbatim in two or more channels.

    Captions are counted through their SHA-256 digest, per (digest, channel) first
    so repeated posts combine on the map side; the shuffles carry 32-byte digests,
    not captions.  Only for the digests that qualify is one caption text fetched
    back.
    """
    digested = facts.withColumn("text_digest", F.sha2(F.col("message_text"), 256))
    per_channel = digested.groupBy("text_digest", "channel_name").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        per_channel.groupBy("text_digest")
        .agg(F.count(F.lit(1)).alias("channels"), F.sum("n").alias("posts"))
        .where(F.col("channels") >= 2)
    )
    texts = (
        digested.join(shared.select("text_digest"), "text_digest", "left_semi")
        .groupBy("text_digest")
        .agg(F.any_value("message_text").alias("message_text"))
    )
    return shared.join(texts, "text_digest").select("message_text", "channels", "posts")


# ---------------------------------------------------------------------------

def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_posts


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).raw_messages


def run_top_posts_by_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_posts_by_views(_raw(spark, tables_dir), k)


def run_media_engagement_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_engagement_lift(_facts(spark, tables_dir))


def run_hourly_posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_posting_profile(_facts(spark, tables_dir))


def run_monthly_channel_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_channel_trend(_facts(spark, tables_dir))


def run_channel_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_activity_gaps(_raw(spark, tables_dir))


def run_text_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_length_buckets(_facts(spark, tables_dir))


def run_script_mix_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return script_mix_per_channel(_facts(spark, tables_dir))


def run_engagement_by_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_by_script(_facts(spark, tables_dir))


def run_top_words_per_channel(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_words_per_channel(_facts(spark, tables_dir), k)


def run_channel_forward_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_forward_rate(_facts(spark, tables_dir))


def run_new_channels_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_channels_by_month(_raw(spark, tables_dir))


def run_channel_post_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_post_averages(_raw(spark, tables_dir))


def run_cross_channel_duplicate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_channel_duplicate_text(_facts(spark, tables_dir))

"""What channels begin to talk about: words whose share of posts rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmart.functions import text
from postmart.operators.topk import top_k_per_group
from postmart.plans.marts import Warehouse
from postmart.plans.staging import CLEANED_MESSAGES_CTE

POST = ["channel_name", "message_id"]

TRENDING_WORDS_SQL = "WITH" + CLEANED_MESSAGES_CTE + r""",
kept AS (SELECT * FROM cleaned WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND message_date IS NOT NULL),
posts AS (
    SELECT channel_name, message_id, CAST(date_trunc('month', min(message_date)) AS DATE) AS month FROM kept GROUP BY 1, 2
),
used AS (
    SELECT DISTINCT channel_name, message_id, unnest(regexp_split_to_array(message_text, '[ \t\n\x0B\f\r]+')) AS word FROM kept
),
counts AS (
    SELECT month, word, count(*) AS posts FROM used JOIN posts USING (channel_name, message_id) WHERE word <> '' GROUP BY 1, 2
),
totals AS (SELECT month, count(*) AS total FROM posts GROUP BY 1),
earlier AS (SELECT t.month, t.total, sum(e.total) AS earlier_total FROM totals t JOIN totals e ON e.month < t.month GROUP BY 1, 2),
both_shares AS (
    SELECT c.month, c.word, c.posts, total, earlier_total,
           coalesce((SELECT sum(b.posts) FROM counts b WHERE b.word = c.word AND b.month < c.month), 0) AS before
    FROM counts c JOIN earlier USING (month)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY posts * earlier_total - before * total DESC, word) AS rank
    FROM both_shares WHERE posts * earlier_total > before * total
)
SELECT month, CAST(rank AS INTEGER) AS rank, word, posts, posts / total AS share, CAST(before AS DOUBLE) / earlier_total AS earlier_share
FROM ranked WHERE rank <= 20
"""


def trending_words(facts: DataFrame, k: int = 20) -> DataFrame:
    """Per calendar month but the first, the k words whose share of posts rose most against all earlier months.

    A post counts in the month of its earliest date and has the words of all its copies, each once.  Words
    whose share didn't rise are left out.  Equal rises are ordered by the word's bytes.
    """
    copies = facts.where("message_id IS NOT NULL AND message_date IS NOT NULL")
    posts = copies.groupBy(*POST).agg(F.to_date(F.date_trunc("month", F.min("message_date"))).alias("month"))
    used = copies.select(*POST, F.explode(F.array_distinct(text.words("message_text"))).alias("word")).distinct()
    counts = used.join(posts, POST).groupBy("month", "word").agg(F.count(F.lit(1)).alias("posts"))

    # One row per month and per word and month: running totals over them stay small in every task.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = posts.groupBy("month").agg(F.count(F.lit(1)).alias("total")).withColumn("earlier_total", F.sum("total").over(before))
    by_word = Window.partitionBy("word").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    shares = counts.withColumn("before", F.coalesce(F.sum("posts").over(by_word), F.lit(0))).join(totals, "month")

    def product(a: str, b: str):
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    # Within a month both shares have fixed denominators, so their difference is ordered by whole numbers.
    risen = shares.withColumn("rise", product("posts", "earlier_total") - product("before", "total")).where("rise > 0")
    return top_k_per_group(risen, ["month"], [F.desc("rise"), F.asc("word")], k).select(
        "month", F.col("rank").cast("int"), "word", "posts",
        (F.col("posts") / F.col("total")).alias("share"), (F.col("before") / F.col("earlier_total")).alias("earlier_share"),
    )


def run_trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return trending_words(Warehouse(spark, tables_dir).fact_posts, k)

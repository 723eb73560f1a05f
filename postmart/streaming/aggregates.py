"""Engagement totals and daily timelines maintained as posts stream in.

Stateful streaming aggregations keep one running row per group in the
checkpointed state store.  In update mode each micro-batch emits only the groups
it changed; they are appended to an update log under the batch id, and the
current table is each key's newest row.  Every ``FULL_EVERY`` batches the log gets all
groups again, so readers need only the batches from there on.  No watermark is set: a
late post still counts in its own day, and nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postmart.plans.staging import CLEANED_MESSAGES_CTE, stg_cleaned_messages, stg_telegram_messages
from postmart.session import new_work_dir
from postmart.sources.files import stream_table_rows
from postmart.streaming.common import BATCH_COLUMN, batch_folder, latest_per_key, read_batches, start, write_batch
from postmart.tables import RAW_MESSAGES, RAW_MESSAGES_SCHEMA, path_exists

MEASURES = ["total_messages", "total_views", "total_forwards"]
#: The log holds all groups in every batch of this many, counted from the first.
FULL_EVERY = 50

STREAMING_CHANNEL_ENGAGEMENT_SQL = "WITH" + CLEANED_MESSAGES_CTE + """
SELECT channel_name, count(message_id) AS total_messages,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM cleaned GROUP BY channel_name
"""


def _measures():
    return [
        F.count("message_id").alias("total_messages"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    ]


def _start_updates(aggregated: DataFrame, schema: T.StructType, out_path: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % FULL_EVERY == 0:
            log = read_batches(batch.sparkSession, out_path, schema)
            earlier = log.where(F.col(BATCH_COLUMN).between(batch_id - FULL_EVERY, batch_id - 1))
            updates = earlier.unionByName(batch.withColumn(BATCH_COLUMN, F.lit(batch_id)))
            batch = latest_per_key(updates, _keys(schema), MEASURES)
        write_batch(batch, out_path, batch_id)

    return start(aggregated, handle, checkpoint, trigger, output_mode="update")


def start_channel_engagement(posts: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per channel (NULL its own group) over cleaned posts: count and sums."""
    cleaned = stg_cleaned_messages(stg_telegram_messages(posts))
    return _start_updates(cleaned.groupBy("channel_name").agg(*_measures()), _ENGAGEMENT_SCHEMA, out_path, checkpoint, trigger)


def start_daily_metrics(posts: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per channel and posting day over cleaned, dated posts with a channel."""
    cleaned = stg_cleaned_messages(stg_telegram_messages(posts)).where(
        F.col("channel_name").isNotNull() & F.col("message_date").isNotNull()
    )
    per_day = cleaned.groupBy("channel_name", F.to_date("message_date").alias("full_date")).agg(*_measures())
    return _start_updates(per_day, _DAILY_SCHEMA, out_path, checkpoint, trigger)


_ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("channel_name", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in MEASURES],
    T.StructField(BATCH_COLUMN, T.IntegerType()),
])
_DAILY_SCHEMA = T.StructType([
    T.StructField("channel_name", T.StringType()),
    T.StructField("full_date", T.DateType()),
    *[T.StructField(m, T.LongType()) for m in MEASURES],
    T.StructField(BATCH_COLUMN, T.IntegerType()),
])


def _keys(schema: T.StructType) -> list[str]:
    return [name for name in schema.names if name not in (*MEASURES, BATCH_COLUMN)]


def _read_current(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """Each group's newest row, read from the newest complete batch that holds all groups."""
    full = -1
    while path_exists(spark, f"{batch_folder(out_path, full + FULL_EVERY)}/_SUCCESS"):
        full += FULL_EVERY
    updates = read_batches(spark, out_path, schema).where(F.col(BATCH_COLUMN) >= full)
    return latest_per_key(updates, _keys(schema), MEASURES)


def read_channel_engagement(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_current(spark, out_path, _ENGAGEMENT_SCHEMA)


def read_daily_metrics(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_current(spark, out_path, _DAILY_SCHEMA)


def _run(spark: SparkSession, tables_dir: str, purpose: str, starter, reader) -> DataFrame:
    root = new_work_dir(spark, purpose)
    posts = stream_table_rows(spark, tables_dir, RAW_MESSAGES, RAW_MESSAGES_SCHEMA)
    starter(posts, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return reader(spark, f"{root}/table")


def run_streaming_channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-engagement", start_channel_engagement, read_channel_engagement)


def run_streaming_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-daily", start_daily_metrics, read_daily_metrics)

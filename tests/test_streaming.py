"""Streaming jobs stop and restart without losing or repeating rows.

Inputs arrive as Parquet files dropped into a folder in several rounds; each
round runs the job to completion from the same checkpoint.  The file bodies are
made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from postmart.plans import staging
from postmart.plans.marts import fct_image_enrichment
from postmart.streaming import aggregates
from postmart.tables import (
    RAW_MESSAGES_SCHEMA,
)


def _drop(spark, folder, table, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage-{part}")
    src = [f for f in os.listdir(f"{folder}/stage-{part}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/stage-{part}/{src}", f"{folder}/{table}.parquet" if part == 0 else f"{folder}/sub{part}-{table}.parquet")


def _stream(spark, folder, table, schema):
    return spark.readStream.schema(schema).option("pathGlobFilter", f"*{table}.parquet").parquet(folder)


@pytest.mark.parametrize("full_every", [2, 50])
def test_streaming_aggregates_equal_batch(spark, data_root, monkeypatch, full_every):
    monkeypatch.setattr(aggregates, "FULL_EVERY", full_every)
    root = tempfile.mkdtemp(prefix="agg-stream-")
    src = f"{root}/src"
    os.makedirs(src)
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_messages.parquet"))
    rows = [tuple(r) for r in raw.collect()]
    third = len(rows) // 3
    for part, chunk in enumerate([rows[:third], rows[third : 2 * third], rows[2 * third :]]):
        _drop(spark, src, "raw_messages", chunk, RAW_MESSAGES_SCHEMA, part)
        posts = _stream(spark, src, "raw_messages", RAW_MESSAGES_SCHEMA)
        aggregates.start_channel_engagement(posts, f"{root}/eng", f"{root}/ck-eng").awaitTermination()
        posts = _stream(spark, src, "raw_messages", RAW_MESSAGES_SCHEMA)
        aggregates.start_daily_metrics(posts, f"{root}/daily", f"{root}/ck-daily").awaitTermination()

    cleaned = staging.stg_cleaned_messages(raw)
    want_eng = cleaned.groupBy("channel_name").agg(
        F.count("message_id"), F.sum("views"), F.sum("forwards"))
    got_eng = aggregates.read_channel_engagement(spark, f"{root}/eng")
    assert sorted(map(tuple, got_eng.collect()), key=str) == sorted(map(tuple, want_eng.collect()), key=str)

    facts = staging.fact_posts(cleaned).where(F.col("message_date").isNotNull())
    want_daily = facts.groupBy("channel_name", F.to_date("message_date")).agg(
        F.count("message_id"), F.sum("views"), F.sum("forwards"))
    got_daily = aggregates.read_daily_metrics(spark, f"{root}/daily")
    assert sorted(map(tuple, got_daily.collect()), key=str) == sorted(map(tuple, want_daily.collect()), key=str)


def test_streams_read_a_table_of_one_file_and_a_folder_of_files_alike(spark, data_root):
    single = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="folder-table-")
    raw = spark.read.parquet(f"{single}/raw_messages.parquet")
    raw.repartition(3).write.parquet(f"{folder}/raw_messages.parquet")
    got = aggregates.run_streaming_channel_engagement(spark, folder)
    want = aggregates.run_streaming_channel_engagement(spark, single)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str) != []

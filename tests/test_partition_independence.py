"""Results do not depend on the number of shuffle partitions."""

import os

import pytest
from postmart.plans import marts, posts, reports, snapshots

QUERIES = [
    marts.run_dim_channels,
    marts.run_fct_messages,
    marts.run_fct_image_enrichment,
    reports.run_channel_summary,
    reports.run_vision_summary,
    snapshots.run_dedupe_latest_snapshot,
    snapshots.run_merge_latest_posts,
    posts.run_channel_forward_rate,
    posts.run_top_words_per_channel,
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__.removeprefix("run_") for q in QUERIES])
def test_same_result_at_any_partition_count(spark, data_root, query):
    tables = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = query(spark, tables)
            if "date_added" in df.columns:
                df = df.drop("date_added")
            results.append(_rows(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

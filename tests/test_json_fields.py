"""Untyped export fields read through VARIANT: missing, null and false stay apart."""

import json

import pytest
from pyspark.sql import functions as F

from postmart.functions import json_fields as J

MEDIA_CASES = [
    # (entry, has_media)
    ({}, 0),
    ({"photo": None}, 0),
    ({"photo": False}, 0),
    ({"photo": 0}, 0),
    ({"photo": 0.0}, 0),
    ({"photo": ""}, 0),
    ({"photo": []}, 0),
    ({"photo": {}}, 0),
    ({"photo": "false"}, 1),
    ({"photo": "0"}, 1),
    ({"photo": "photos/p.jpg"}, 1),
    ({"photo": True}, 1),
    ({"photo": 2}, 1),
    ({"media_type": "video_file"}, 1),
    ({"media_type": None, "photo": False}, 0),
]


@pytest.mark.parametrize("entry,flag", MEDIA_CASES, ids=[json.dumps(c[0]) for c in MEDIA_CASES])
def test_media_flag(spark, entry, flag):
    df = spark.createDataFrame([(json.dumps(entry),)], "j string").select(F.parse_json("j").alias("e"))
    assert df.select(J.media_flag(F.col("e"))).first()[0] == flag


@pytest.mark.parametrize("entry,views", [({}, 0), ({"views": None}, None), ({"views": 7}, 7), ({"views": "12"}, 12)])
def test_counter_missing_is_zero_null_stays_null(spark, entry, views):
    df = spark.createDataFrame([(json.dumps(entry),)], "j string").select(F.parse_json("j").alias("e"))
    assert df.select(J.counter_or_zero_when_missing(F.col("e"), "views")).first()[0] == views


@pytest.mark.parametrize("entry,text", [
    ({}, None),
    ({"text": None}, None),
    ({"text": "plain"}, "plain"),
    ({"text": ["a ", {"type": "bold", "text": "b"}, " c", {"type": "link", "text": "d", "href": "x"}]}, "a b cd"),
    ({"text": []}, ""),
])
def test_rich_text_joined(spark, entry, text):
    df = spark.createDataFrame([(json.dumps(entry),)], "j string").select(F.parse_json("j").alias("e"))
    assert df.select(J.rich_text(F.col("e"))).first()[0] == text

"""Path parts of detection, image and lake file paths, on awkward paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postmart.functions import paths

DETECTION_CASES = [
    # (path, folder, stem, message id)
    ("data/images/chan/123.jpg", "chan", "123", 123),
    ("C:\\proj\\data\\raw\\images\\chan\\0042.JPG", "chan", "0042", 42),
    ("/mnt/vol2/scrape/images/2056100.png", "images", "2056100", 2056100),
    ("123.jpg", None, "123", 123),
    ("chan/123", "chan", "123", 123),
    ("chan/12.3.jpg", "chan", "12.3", None),
    ("chan/123_thumb.txt", "chan", "123_thumb", None),
    ("chan/.jpg", "chan", "", None),
    ("chan/99999999999999999999.jpg", "chan", "99999999999999999999", None),
]


@pytest.mark.parametrize("path,folder,stem,ref", DETECTION_CASES)
def test_detection_path_parts(spark, path, folder, stem, ref):
    df = spark.createDataFrame([(path,)], "p string")
    f, s, r = paths.detection_post_ref(F.col("p"))
    assert tuple(df.select(f, s, r).first()) == (folder, stem, ref)


def test_parent_path_keeps_all_folders(spark):
    df = spark.createDataFrame([("a/b/1.jpg",), ("1.jpg",)], "p string")
    assert [r[0] for r in df.select(paths.parent_path(F.col("p"))).collect()] == ["a/b", None]


@pytest.mark.parametrize("path,day", [
    ("telegram_messages/2026-05-13/chan.json", dt.date(2026, 5, 13)),
    ("telegram_messages/2026-05-13/retry/chan.json", dt.date(2026, 5, 13)),
    ("file:/lake/telegram_messages/2025-11-16/chan.json", dt.date(2025, 11, 16)),
    ("telegram_messages/chan.json", None),
    ("telegram_messages/2026-13-45/chan.json", None),
])
def test_scrape_day(spark, path, day):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(paths.scrape_day(F.col("p"))).first()[0] == day

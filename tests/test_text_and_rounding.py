"""Text measures, dates and rounding on hand-made rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart.functions import dates, text
from postmart.functions.rounding import round_confidence_mean, round_integer_mean

TEXT_CASES = [
    # (caption, kept, characters, words)
    (None, False, None, None),
    ("", False, None, None),
    ("   ", False, None, None),
    ("  a   b ", True, 8, 2),
    ("a b\n", True, 4, 3),
    ("\n", True, 1, 2),
    ("\t", True, 1, 2),
    ("a\x0bb", True, 3, 2),
    ("\xa0", True, 1, 1),
    ("a\N{EM SPACE}b", True, 3, 1),
    ("ሀ፡ለ", True, 3, 1),
    ("\U0001F48A x", True, 3, 2),
]


@pytest.mark.parametrize("caption,kept,chars,words", TEXT_CASES)
def test_text_measures(spark, caption, kept, chars, words):
    df = spark.createDataFrame([(caption,)], "t string")
    row = df.select(
        text.has_text(F.col("t")).alias("kept"),
        text.character_count(F.col("t")).alias("chars"),
        text.word_count(F.col("t")).alias("words"),
    ).first()
    assert bool(row.kept) is kept
    if kept:
        assert (row.chars, row.words) == (chars, words)


def test_words_drop_empty_pieces(spark):
    df = spark.createDataFrame([("  Hey\tHey\n\nhey  ",)], "t string")
    assert df.select(text.words(F.col("t"))).first()[0] == ["Hey", "Hey", "hey"]


def test_script_classes(spark):
    rows = [("ሰላም",), ("hello",), ("ሰላም hello",), ("123 !!",), ("é",), ("×÷",), ("é",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(text.script_class(F.col("t"))).collect()]
    assert got == ["ethiopic", "latin", "mixed", "other", "latin", "other", "latin"]


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 30),), (dt.date(2026, 7, 1),), (None,)], "d date")
    got = df.select(dates.date_key(F.col("d")), dates.weekday_name(F.col("d")), dates.iso_weekday(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(20260630, "Tuesday  ", 2), (20260701, "Wednesday", 3), (None, None, None)]


def test_offset_is_dropped_wall_clock_kept(spark):
    df = spark.createDataFrame(
        [("2026-01-01T23:30:00-03:00",), ("2025-01-01T08:41:43",), ("2026-11-29 09:08:58+00:00",), ("garbage",)], "s string"
    )
    got = [r[0] for r in df.select(dates.text_to_wall_clock(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 1, 1, 23, 30), dt.datetime(2025, 1, 1, 8, 41, 43), dt.datetime(2026, 11, 29, 9, 8, 58), None]


def test_utc_wall_clock_ignores_session_zone(spark):
    instant = dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(dates.utc_wall_clock(F.col("ts")), dates.lake_time_text(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2026, 3, 1, 23, 59, 59)
    assert row[1] == "2026-03-01 23:59:59+00:00"


@pytest.mark.parametrize("total,count,expected", [(201, 200, "1.01"), (100, 20001, "0.00"), (14, 3, "4.67"), (75, 3, "25.00")])
def test_integer_mean_rounds_once(spark, total, count, expected):
    values = [total - (count - 1)] + [1] * (count - 1)
    df = spark.createDataFrame([(v,) for v in values], "x int")
    assert df.agg(round_integer_mean("x")).first()[0] == Decimal(expected)


def test_integer_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert df.agg(round_integer_mean("x")).first()[0] is None


def test_confidence_mean_cut_to_15_digits(spark):
    df = spark.createDataFrame([(0.28499999999999992,)], "x double")
    assert df.agg(round_confidence_mean("x")).first()[0] == Decimal("0.29")

"""Forecasts of views against posts that grow along a known curve.  The posts are made up."""

import datetime as dt
import json
import math

import pytest

from postmart.plans.forecast import forecast_errors, forecast_post_views
from postmart.tables import FILE_ROW_SCHEMA

CUTOFF = dt.date(2026, 3, 20)
WHEN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _files(spark, days, views):
    rows = []
    for day in days:
        records = [
            {"message_id": i, "channel_name": "a", "message_date": f"{CUTOFF - dt.timedelta(20 - i)} 12:00:00+00:00", "message_text": "",
             "views": views(i, day), "forwards": 0, "has_media": False}
            for i in range(40) if CUTOFF - dt.timedelta(20 - i) < day
        ]
        rows.append((f"telegram_messages/{day}/a.json", WHEN, json.dumps(records)))
    return spark.createDataFrame(rows, FILE_ROW_SCHEMA)


def _grown(i, day):
    age = (day - (CUTOFF - dt.timedelta(20 - i))).days - 0.5
    return round(1000 * (i + 1) * (1 - math.exp(-0.2 * age)))


def test_growth_is_learned_from_earlier_captures_alone(spark):
    days = [CUTOFF + dt.timedelta(n) for n in (-9, -5, -2, 3, 6)]
    got = forecast_post_views(_files(spark, days, _grown), CUTOFF)
    errors = forecast_errors(got).first()
    assert errors.captures > 40 and errors.error < 0.1 * errors.unchanged_error
    # A later capture's own views don't enter its forecast, nor those of other posts.
    last = days[-1]
    other = forecast_post_views(_files(spark, days, lambda i, day: 7 if day == last else _grown(i, day)), CUTOFF)
    assert {(r.message_id, r.scrape_day): r.expected_views for r in got.collect()} == {
        (r.message_id, r.scrape_day): r.expected_views for r in other.collect()
    }


def test_without_earlier_pairs_views_are_expected_to_stay(spark):
    days = [CUTOFF, CUTOFF + dt.timedelta(3)]
    rows = forecast_post_views(_files(spark, days, _grown), CUTOFF).collect()
    assert rows and all(r.expected_views == pytest.approx(r.previous_views) for r in rows)
    assert forecast_post_views(spark.createDataFrame([], FILE_ROW_SCHEMA)).count() == 0

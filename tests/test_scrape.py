"""Repeated pulls replace snapshots at once, and merges rewrite only the parts they touch.  The posts are made up."""

import datetime as dt
import json

from postmart.plans.scrape import pulled_files, scrape_to_current_posts
from postmart.plans.snapshots import merge_into_history, merge_into_posts_table, read_history, read_posts_table
from postmart.tables import FILE_ROW_SCHEMA

DAY = dt.date(2026, 5, 2)
WHEN = dt.datetime(2026, 5, 1, 10, tzinfo=dt.timezone.utc)
FEED = "channel_name string, id long, date timestamp, text string, views int, forwards int, photo binary"


def _feed(spark, *posts):
    return spark.createDataFrame([(channel, i, WHEN, text, views, 0, None) for channel, i, text, views in posts], FEED)


def _file(day, channel, *posts):
    records = [{"message_id": i, "channel_name": channel, "message_date": "2026-05-01 10:00:00+00:00", "message_text": "old",
                "views": views, "forwards": 0, "has_media": False} for i, views in posts]
    return f"telegram_messages/{day}/{channel}.json", dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc), json.dumps(records)


def _posts(df):
    return sorted((r.channel_name, r.message_id, r.message_text, r.views) for r in df.collect())


def test_a_repeated_pull_replaces_only_its_own_snapshots(spark, tmp_path):
    earlier = spark.createDataFrame([
        _file("2026-05-01", "a", (1, 5)), _file("2026-05-02", "a", (1, 6), (2, 6)), _file("2026-05-02", "b", (9, 1)),
    ], FILE_ROW_SCHEMA)
    store, text = str(tmp_path), "ሰላም \"x\"\n\\n   end "
    first = _posts(scrape_to_current_posts(_feed(spark, ("a", 1, text, 7), ("c/d %", 3, None, None)), earlier, store, DAY))
    # Post 2 was only in the replaced snapshot.
    assert first == [("a", 1, text, 7), ("b", 9, "old", 1), ("c/d %", 3, "", 0)]
    reader = pulled_files(spark, f"{store}/lake")
    again = _posts(scrape_to_current_posts(_feed(spark, ("a", 1, text, 7), ("c/d %", 3, None, None)), earlier, store, DAY))
    assert again == first
    assert _posts(scrape_to_current_posts(_feed(spark, ("a", 4, "new", 1)), earlier, store, DAY)) == [
        ("a", 1, "old", 5), ("a", 4, "new", 1), ("b", 9, "old", 1), ("c/d %", 3, "", 0)]
    assert reader.count() == 2 and {r.file_path for r in reader.collect()} == {
        "telegram_messages/2026-05-02/a.json", "telegram_messages/2026-05-02/c/d %.json"}
    next_day = scrape_to_current_posts(_feed(spark, ("b", 9, "b", 2)), earlier, store, DAY + dt.timedelta(1))
    assert ("b", 9, "b", 2) in _posts(next_day) and next_day.count() == 4


def test_history_is_the_same_in_any_order_of_batches(spark, tmp_path):
    files = [
        _file("2026-05-01", "a", (1, 5), (2, 1)), _file("2026-05-02", "a", (1, 6), (1, 5)), _file("2026-05-03", "a", (1, 7), (2, 1)),
        _file("2026-05-05", "a", (1, 5)),
    ]
    days = [dt.date(2026, 5, n) for n in range(6)[1:]]
    want = [("a", 1, days[0], days[2], 5), ("a", 1, days[2], days[4], 7), ("a", 1, days[4], None, 5), ("a", 2, days[0], None, 1)]
    for name, batches in {"once": [files], "late": [files[3:], files[:1], files[2:], files[1:2], files[1:3]]}.items():
        root = f"{tmp_path}/{name}"
        for batch in batches:
            merge_into_history(spark.createDataFrame(batch, FILE_ROW_SCHEMA), root)
        rows = read_history(spark, root).collect()
        assert sorted((r.channel_name, r.message_id, r.valid_from, r.valid_to, r.views) for r in rows) == want

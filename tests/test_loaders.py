"""Export and lake parsing on hand-made files, including broken ones.

All file bodies here are made up for the test, some deliberately truncated.
"""

import datetime as dt
import json
import tempfile

from postmart.plans import snapshots

EXPORT_SCHEMA = "file_path string, channel_name string, body string"
LAKE_SCHEMA = "file_path string, modified_at timestamp, body string"


def _export(spark, bodies):
    return spark.createDataFrame([(f"e/{i}.json", "chan", b) for i, b in enumerate(bodies)], EXPORT_SCHEMA)


def _lake(spark, files):
    when = dt.datetime(2026, 1, 2, 0, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, when, b) for p, b in files], LAKE_SCHEMA)


def _record(i, views=10, **over):
    r = {"message_id": i, "channel_name": "c", "message_date": "2026-01-01 08:00:00+00:00",
         "message_text": "t", "views": views, "forwards": 1, "has_media": False}
    r.update(over)
    return r


def test_merge_is_idempotent_and_order_independent(spark):
    early = _lake(spark, [("lake/2026-01-01/c.json", json.dumps([_record(1, views=5)]))])
    late = _lake(spark, [("lake/2026-01-03/c.json", json.dumps([_record(1, views=9)]))])
    state = snapshots.merge_batch(None, snapshots.snapshot_records(late))
    state = snapshots.merge_batch(state, snapshots.snapshot_records(early))
    state = snapshots.merge_batch(state, snapshots.snapshot_records(early))
    rows = state.select("message_id", "views", "scrape_day").collect()
    assert [tuple(r) for r in rows] == [(1, 9, dt.date(2026, 1, 3))]


def test_posts_table_merges_batches_idempotently_in_scrape_day_order(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="posts-")
    day1 = _lake(spark, [("lake/2026-01-01/c.json", json.dumps([_record(1, views=5), _record(2, views=7)]))])
    day3 = _lake(spark, [("lake/2026-01-03/c.json", json.dumps([_record(1, views=9)]))])
    snapshots.merge_into_posts_table(day3, root)
    snapshots.merge_into_posts_table(day1, root)
    first = sorted(tuple(r) for r in snapshots.read_posts_table(spark, root).collect())
    snapshots.merge_into_posts_table(day1, root)
    again = sorted(tuple(r) for r in snapshots.read_posts_table(spark, root).collect())
    assert first == again
    assert [(r[1], r[4], r[7]) for r in first] == [(1, 9, dt.date(2026, 1, 3)), (2, 7, dt.date(2026, 1, 1))]


BODIES = [
    '{"messages": [{"id": 1, "type": "message"}]}', '{"messages": []} \n', '{"messages": [{"id": 1}, {"id": 2, "id": 3, "type": "message"}]}',
    '{"name": "y"}', '{"messages": 5}', "null", "7", '"text"', '{"messages": [{"text": "\\ud800", "n": 1e999}]}', '{"messages": [1], "messages": []}',
    "", "[", '{"messages": [', '\ufeff{"messages": []}', '{"messages": []} junk', '{"messages": []}{}', "{'messages': []}", '{"messages": [NaN]}',
    '{"messages": [-Infinity]}', '{"messages": []},"x":1', '{"messages": []},"end":1}', '{"messages": []},"value":{"messages": []}',
    '{"messages": []}}', '{"messages": [],}', '{"messages": [01]}', '{"messages": ["a\tb"]}', '{"messages": []} // note',
]

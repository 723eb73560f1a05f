"""Versioned publication, the refresh job, the image store and the detector job."""

import os
import tempfile

import pytest

from postmart.plans import detections, media
from postmart.sinks import tables as sink
from postmart.sources.images import list_images, scan_image_folder


def test_uncommitted_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    first = sink.new_version_id()
    sink.write_version_table(spark.range(3), root, first, "t")
    assert sink.current_version(spark, root) is None
    sink.commit_version(spark, root, first)
    second = sink.new_version_id()
    sink.write_version_table(spark.range(5), root, second, "t")
    assert sink.read_published(spark, root, "t").count() == 3
    sink.commit_version(spark, root, second)
    assert sink.read_published(spark, root, "t").count() == 5


def test_binary_file_listing(spark):
    root = tempfile.mkdtemp(prefix="images-")
    os.makedirs(f"{root}/chan/sub")
    for name in ["1.JPG", "2.png", "x.gif", "a_thumb.txt", "sub/3.jpg", "4.jpeg"]:
        with open(f"{root}/chan/{name}", "wb") as fh:
            fh.write(b"\xff\xd8\xff\xe0 made-up image bytes")
    flat = sorted(os.path.basename(r.image_path) for r in scan_image_folder(spark, f"{root}/chan").collect())
    assert flat == ["1.JPG", "2.png", "4.jpeg"]
    deep = sorted(os.path.basename(r.image_path) for r in scan_image_folder(spark, f"{root}/chan", recursive=True).collect())
    assert deep == ["1.JPG", "2.png", "3.jpg", "4.jpeg"]


def test_image_listing_from_store_table(spark):
    images = spark.createDataFrame(
        [("c/1.JPG", b"ab"), ("c/2.png", b""), ("c/x.gif", b"a"), ("c/sub/3.jpg", b"a"), ("d/4.jpeg", b"abc"), ("5.jpg", b"a")],
        "image_path string, content binary",
    )
    assert sorted(tuple(r) for r in list_images(images).collect()) == [("c/1.JPG", "c", 2), ("c/2.png", "c", 0), ("d/4.jpeg", "d", 3)]
    assert [r.image_path for r in list_images(images, "c/sub").collect()] == ["c/sub/3.jpg"]


def test_store_media_second_run_stores_nothing(spark):
    feed = spark.createDataFrame(
        [("c", 1, b"\x01"), ("c", 2, None), ("c", 3, b"\x03\x03"), ("d", 1, b"\x04")],
        "channel_name string, id bigint, photo binary",
    )
    stored = spark.createDataFrame([("c/3.JPG",), ("d/1.jpg",)], "image_path string")
    pending = media.store_channel_media(feed, stored)
    assert sorted((r.image_path, r.n_bytes) for r in pending.collect()) == [("c/1.jpg", 1), ("c/3.jpg", 2)]
    store = tempfile.mkdtemp(prefix="store-") + "/images"
    sink.append(pending.select("image_path", "content"), store)
    again = media.store_channel_media(feed, stored.unionByName(spark.read.parquet(store).select("image_path")))
    assert again.count() == 0


def _fixed_detector():
    # Stand-in for a real model: one box per image, its class from the first byte.
    def detect(images):
        return [[{"class_id": (b[0] if b else 0) % 2, "confidence": 0.5, "xyxy": [0.0, 0.0, 2.0, 1.0]}] for b in images]
    return detect


@pytest.mark.parametrize("parts", [1, 3])
def test_detector_job_runs_per_partition(spark, parts):
    images = spark.createDataFrame(
        [(f"c/{i}.jpg", bytes([i])) for i in range(10)], "image_path string, content binary"
    ).repartition(parts)
    out = media.detect_objects(images, _fixed_detector, batch_rows=3)
    names = spark.createDataFrame([(0, "person"), (1, "bottle")], "class_id int, class_name string")
    rows = detections.explode_detections(out, names)
    got = sorted((r.image_path, r.object_class, r.box_coordinates) for r in rows.collect())
    assert len(got) == 10
    assert got[0] == ("c/0.jpg", "person", "[0.0, 0.0, 2.0, 1.0]")
    assert {g[1] for g in got} == {"person", "bottle"}


def test_lake_snapshot_round_trip_and_same_day_rerun(spark):
    import datetime as dt

    from postmart.sinks.files import read_lake_snapshots, write_lake_snapshots

    feed = spark.createDataFrame(
        [("c", i, dt.datetime(2026, 12, 1, 10, tzinfo=dt.timezone.utc), "ሰላም" if i % 2 else None, i, None, None)
         for i in range(1, 8)]
        + [("d", 1, dt.datetime(2026, 12, 2, 10, tzinfo=dt.timezone.utc), "x", 1, 1, b"\x01")],
        "channel_name string, id bigint, date timestamp, text string, views int, forwards int, photo binary",
    )
    root = tempfile.mkdtemp(prefix="lake-") + "/telegram_messages"
    day = dt.date(2026, 12, 31)
    write_lake_snapshots(media.scrape_feed_to_lake(feed, day, n=5), root)
    back = read_lake_snapshots(spark, root)
    assert back.count() == 6
    assert sorted(r.message_id for r in back.where("channel_name = 'c'").collect()) == [3, 4, 5, 6, 7]
    raw_text = "".join(open(os.path.join(dp, f), encoding="utf-8").read()
                       for dp, _, fs in os.walk(root) for f in fs if f.endswith(".json"))
    assert "ሰላም" in raw_text
    # A rerun that day for channel c only replaces c's snapshot and keeps d's.
    write_lake_snapshots(media.scrape_feed_to_lake(feed.where("channel_name = 'c'"), day, n=2), root)
    back = read_lake_snapshots(spark, root)
    assert sorted((r.channel_name, r.message_id) for r in back.collect()) == [("c", 6), ("c", 7), ("d", 1)]


def test_media_manifest_one_row_per_photo_post(spark):
    raw = spark.createDataFrame(
        [("c", 1, 1), ("c", 1, 1), ("c", 2, 0), ("d", 1, 1), (None, 3, 1), ("c", None, 1)],
        "channel_name string, message_id bigint, has_media int",
    )
    got = sorted(tuple(r) for r in media.media_manifest(raw).collect())
    assert got == [("c", 1, "c/1.jpg"), ("d", 1, "d/1.jpg")]


def test_image_store_round_trip(spark):
    from postmart.sinks.files import store_images

    feed = spark.createDataFrame(
        [("c", 1, b"\xff\xd8 made-up photo"), ("d", 7, b"\x89PNG made-up photo"), ("d", 8, None)],
        "channel_name string, id bigint, photo binary",
    )
    store = tempfile.mkdtemp(prefix="store-") + "/images"
    empty = spark.createDataFrame([], "image_path string")
    store_images(media.store_channel_media(feed, empty), store)
    stored = spark.read.parquet(store)
    assert sorted((r.image_path, r.channel_name, r.message_id) for r in stored.collect()) == [
        ("c/1.jpg", "c", 1), ("d/7.jpg", "d", 7)
    ]
    assert media.store_channel_media(feed, stored.select("image_path")).count() == 0

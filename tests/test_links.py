"""The substring-key link, the exact path link, sequence ids and channel keys."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postmart.operators.keys import with_sequence_id
from postmart.operators.replicate import replicate_rows
from postmart.plans import detections, marts
from postmart.sinks.tables import write_version_table

FACT_SCHEMA = "message_key bigint"
DET_SCHEMA = "detection_id bigint, image_path string, object_class string, confidence double, box_coordinates string"


def _brute_force(spark, dets, facts):
    d = spark.createDataFrame(dets, DET_SCHEMA)
    f = spark.createDataFrame(facts, FACT_SCHEMA)
    return d.join(f, F.col("message_key").isNotNull() & F.col("image_path").contains(F.col("message_key").cast("string"))).select(
        "detection_id", "message_key", "object_class", "confidence", "box_coordinates"
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_substring_link_cases(spark):
    facts = [(1,), (7,), (10,), (1002,), (1002,), (None,)]
    dets = [
        (1, "a/1002.jpg", "cup", 0.5, "[0, 0, 1, 1]"),
        (2, "chan123/55.jpg", "cup", 0.5, "[0, 0, 1, 1]"),
        (3, "a/007.jpg", "cup", 0.5, "[0, 0, 1, 1]"),
        (4, "a/11.jpg", "cup", 0.5, "[0, 0, 1, 1]"),
        (5, "a/logo.png", "cup", 0.5, "[0, 0, 1, 1]"),
        (6, None, "cup", 0.5, "[0, 0, 1, 1]"),
    ]
    got = marts.fct_image_enrichment(spark.createDataFrame(dets, DET_SCHEMA), spark.createDataFrame(facts, FACT_SCHEMA))
    pairs = sorted((r.detection_id, r.message_key) for r in got.collect())
    assert pairs == [(1, 1), (1, 10), (1, 1002), (1, 1002), (2, 1), (3, 7), (4, 1)]
    assert _rows(got) == _rows(_brute_force(spark, dets, facts))


def test_substring_link_equals_brute_force_on_random_paths(spark):
    rng = random.Random(7)
    facts = [(rng.choice([0, 1, 5, 12, 99, 100, 123, 2024, -3, 987654321, 10**18]),) for _ in range(40)]
    alphabet = "0123456789-/_.abc\\"
    dets = [
        (i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))), "x", 0.25 + (i % 3) / 4, "[]")
        for i in range(300)
    ]
    got = marts.fct_image_enrichment(spark.createDataFrame(dets, DET_SCHEMA), spark.createDataFrame(facts, FACT_SCHEMA))
    assert _rows(got) == _rows(_brute_force(spark, dets, facts))


def test_enrichment_plan_has_no_nested_loop(spark):
    d = spark.createDataFrame([(1, "a/1.jpg", "x", 0.5, "[]")], DET_SCHEMA)
    f = spark.createDataFrame([(1,)], FACT_SCHEMA)
    plan = marts.fct_image_enrichment(d, f)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_written_link_grows_with_its_pairs_not_with_repeated_facts(spark, tmp_path):
    boxes = spark.range(20_000).select(
        F.col("id").alias("detection_id"), F.lit("a/7.jpg").alias("image_path"), F.lit("cup").alias("object_class"),
        F.rand(1).alias("confidence"), F.sha2(F.col("id").cast("string"), 256).alias("box_coordinates"),
    )
    sizes = []
    for copies in (20, 200):
        facts = spark.range(copies).select(F.lit(7).cast("long").alias("message_key"))
        path = write_version_table(marts.fct_image_enrichment(boxes, facts), str(tmp_path), str(copies), "link")
        assert spark.read.parquet(path).count() == 20_000 * copies
        sizes.append(sum(file.stat().st_size for file in Path(path).glob("*.parquet")))
    assert sizes[1] < 1.5 * sizes[0]


def test_long_runs_of_the_written_link_take_hardly_any_space(spark, tmp_path):
    boxes = spark.createDataFrame([(i, "a/7.jpg", "cup", 0.5, f"[{i}, 0, 9, 9]") for i in range(20)], DET_SCHEMA)
    sizes = []
    for copies in (1_000, 200_000):
        facts = spark.range(copies).select(F.lit(7).cast("long").alias("message_key"))
        link = marts.fct_image_enrichment(boxes, facts).coalesce(1)
        path = write_version_table(link, str(tmp_path), str(copies), "link")
        assert spark.read.parquet(path).count() == 20 * copies
        sizes.append(sum(file.stat().st_size for file in Path(path).glob("*.parquet")))
    assert sizes[1] < 5 * sizes[0]


def _shuffled_bytes(df):
    """Runs the query and sums the data that its exchanges wrote."""
    df.collect()

    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_boxes_are_shuffled_once_however_many_keys_their_paths_hold(spark):
    sizes = []
    for digits in ("1", "123456789"):  # one key, and 45 of them
        boxes = spark.range(2_000).select(
            F.col("id").alias("detection_id"), F.lit(f"a/{digits}.jpg").alias("image_path"), F.lit("cup").alias("object_class"),
            F.lit(0.5).alias("confidence"), F.sha2(F.col("id").cast("string"), 512).alias("box_coordinates"),
        )
        found = sorted({int(digits[i:j]) for i in range(len(digits)) for j in range(i + 1, len(digits) + 1)})
        link = marts.fct_image_enrichment(boxes, spark.createDataFrame([(key,) for key in found], FACT_SCHEMA))
        assert link.count() == 2_000 * len(found)
        sizes.append(_shuffled_bytes(link))
    assert 0 < sizes[1] < 10 * sizes[0]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_replicate_rows(spark, parts):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2500), ("d", 3)], "k string, n long").repartition(parts)
    got = replicate_rows(df, "n", chunk=1000).groupBy("k").count()
    assert sorted(tuple(r) for r in got.collect()) == [("b", 1), ("c", 2500), ("d", 3)]


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_sequence_ids_dense_and_stable(spark, parts):
    names = ["b", "Z", None, "a", "DawaLink", "DawaLink ", "dawalink"]
    df = spark.createDataFrame([(n,) for n in names], "channel_name string").repartition(parts)
    keyed = with_sequence_id(df, ["channel_name"], "k", num_partitions=parts)
    got = {r.channel_name: r.k for r in keyed.collect()}
    assert got == {"DawaLink": 1, "DawaLink ": 2, "Z": 3, "a": 4, "b": 5, "dawalink": 6, None: 7}


def test_channel_keys_by_byte_order_null_last(spark):
    stg = spark.createDataFrame([("b",), ("Z",), (None,), ("a",), ("a",)], "channel_name string")
    got = {r.channel_name: r.channel_key for r in marts.dim_channels(stg).collect()}
    assert got == {"Z": 1, "a": 2, "b": 3, None: 4}


def test_append_detection_ids_continue_and_do_not_depend_on_partitions(spark):
    out = spark.createDataFrame(
        [("c/2.jpg", [(1, 0.5, [1.0, 2.0, 3.0, 4.0]), (99, 0.75, [0.0, 0.0, 1.0, 1.0])]),
         ("c/1.jpg", []),
         ("a/3.jpg", [(0, 1.0, [5e-4, 2.5, 3.0, 4.0])])],
        "image_path string, boxes array<struct<class_id:int,confidence:double,xyxy:array<double>>>",
    )
    names = spark.createDataFrame([(0, "person"), (1, "bottle")], "class_id int, class_name string")
    existing = spark.createDataFrame([(10,), (41,)], "detection_id bigint")
    runs = []
    for parts in (1, 4):
        got = detections.append_detections(out.repartition(parts), names, existing)
        runs.append(sorted((r.detection_id, r.image_path, r.object_class) for r in got.collect()))
    assert runs[0] == runs[1]
    assert [r[0] for r in runs[0]] == [42, 43, 44]
    assert {r[2] for r in runs[0]} == {"person", "bottle", None}
    empty = spark.createDataFrame([], "detection_id bigint")
    got = detections.append_detections(out, names, empty)
    assert sorted(r.detection_id for r in got.collect()) == [1, 2, 3]


def test_exact_link_by_folder_and_id(spark):
    dets = spark.createDataFrame(
        [(1, "data/images/a/7.jpg", "x", 0.5, "[]"), (2, "C:\\img\\b\\7.png", "x", 0.5, "[]"),
         (3, "/mnt/vol2/7.jpg", "x", 0.5, "[]"), (4, "a/07x.jpg", "x", 0.5, "[]"), (5, "7.jpg", "x", 0.5, "[]")],
        DET_SCHEMA,
    )
    facts = spark.createDataFrame([("a", 7), ("a", 7), ("b", 7), ("vol2", 7)], "channel_name string, message_id bigint")
    got = sorted((r.detection_id, r.channel_name) for r in detections.exact_image_enrichment(dets, facts).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b"), (3, "vol2")]


def test_sequence_ids_dense_when_range_bounds_are_sampled(spark):
    # 200,000 keys in 6 input partitions: the range partitioner samples a few
    # hundred keys, so both passes must share one exchange to agree on bounds.
    df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"), F.lit("x").alias("payload")).repartition(6)
    numbered = with_sequence_id(df, ["k"], "seq", start=1, num_partitions=16)
    stats = numbered.agg(
        F.count("*").alias("n"), F.count_distinct("seq").alias("d"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    ).first()
    assert tuple(stats) == (200_000, 200_000, 1, 200_000)
    ordered = numbered.where(F.col("seq") <= 5).orderBy("seq").select("k").collect()
    assert [r.k for r in ordered] == sorted(r.k for r in df.orderBy("k").limit(5).collect())


def test_forward_rate_ranks_share_ties(spark):
    from postmart.plans import posts

    facts = spark.createDataFrame(
        [("a", 100, 50), ("b", 10, 5), ("b", 10, 5), ("c", 4, 1), ("d", None, 3), ("e", 0, 0), ("f", 8, 8)],
        "channel_name string, views int, forwards int",
    )
    got = {r.channel_name: (r.forward_rate, r.rate_rank) for r in posts.channel_forward_rate(facts).collect()}
    assert got == {"f": (1.0, 1), "a": (0.5, 2), "b": (0.5, 2), "c": (0.25, 4), "d": (None, None), "e": (None, None)}


def test_orphan_image_reasons(spark):
    images = spark.createDataFrame(
        [("c/1.jpg",), ("c/2.jpg",), ("c/x.jpg",), ("3.jpg",), ("c/99999999999999999999999.jpg",), ("d/1.png",)],
        "image_path string",
    )
    raw = spark.createDataFrame([("c", 1), ("d", 2)], "channel_name string, message_id bigint")
    got = dict(map(tuple, detections.orphan_images(images, raw).collect()))
    assert got == {
        "c/2.jpg": "no_post",
        "c/x.jpg": "not_a_post_name",
        "3.jpg": "not_a_post_name",
        "c/99999999999999999999999.jpg": "no_post",
        "d/1.png": "no_post",
    }

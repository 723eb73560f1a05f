"""Detections: flattening detector output, landing it with serial ids, linking
boxes to posts by the channel folder and message id in the image path, and
reports on classes, confidences and box geometry.

Links use equi-joins on (channel, message id) against the *distinct* post keys,
so repeated loads of a post never multiply a join key; where repeated facts must
show in the output they travel as a count and are expanded at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions import boxes, paths
from postmart.operators.keys import with_sequence_id
from postmart.operators.replicate import replicate_rows
from postmart.plans.marts import Warehouse
from postmart.plans.staging import CLEANED_MESSAGES_CTE
from postmart.tables import (
    CLASS_NAMES,
    DETECTED_OBJECTS,
    DETECTION_COLUMNS,
    DETECTOR_OUTPUT,
    IMAGE_FILES,
    RAW_MESSAGES,
    read_table,
)

# DuckDB spelling of the detection path parts.
_DET_REF_CTE = r"""
refs AS (
    SELECT d.*,
           CASE WHEN contains(replace(image_path, '\', '/'), '/')
                THEN regexp_extract(replace(image_path, '\', '/'), '([^/]*)/[^/]*$', 1) END AS folder,
           regexp_extract(replace(image_path, '\', '/'), '([^/]*)$', 1) AS file
    FROM detected_objects d
),
refs2 AS (
    SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM refs
),
det AS (
    SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS ref_id FROM refs2
)"""

EXPLODE_DETECTIONS_SQL = """
SELECT d.image_path, CAST(r.i AS INTEGER) AS box_index, c.class_name AS object_class,
       d.boxes[r.i + 1].confidence AS confidence,
       '[' || array_to_string(list_transform(d.boxes[r.i + 1].xyxy, lambda x: CAST(x AS VARCHAR)), ', ') || ']' AS box_coordinates
FROM detector_output d, range(len(d.boxes)) AS r(i)
LEFT JOIN class_names c ON c.class_id = d.boxes[r.i + 1].class_id
"""

EXACT_IMAGE_ENRICHMENT_SQL = "WITH" + CLEANED_MESSAGES_CTE + "," + _DET_REF_CTE + """
SELECT det.detection_id, m.channel_name, m.message_id AS message_key, det.object_class, det.confidence, det.box_coordinates
FROM det JOIN cleaned m ON m.channel_name = det.folder AND m.message_id = det.ref_id
"""

ORPHAN_IMAGES_SQL = r"""
WITH f AS (
    SELECT image_path,
           CASE WHEN contains(image_path, '/') THEN regexp_extract(image_path, '^(.*)/[^/]*$', 1) END AS folder,
           regexp_extract(image_path, '([^/]*)$', 1) AS file
    FROM image_files
), s AS (
    SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM f
), k AS (
    SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS ref_id FROM s
)
SELECT image_path, CASE WHEN folder IS NULL OR NOT regexp_full_match(stem, '[0-9]+') THEN 'not_a_post_name' ELSE 'no_post' END AS reason
FROM k
WHERE NOT EXISTS (SELECT 1 FROM raw_messages r WHERE r.channel_name = k.folder AND r.message_id = k.ref_id)
"""

UNMATCHED_DETECTIONS_SQL = "WITH" + _DET_REF_CTE + """
SELECT detection_id, image_path,
       CASE WHEN NOT regexp_full_match(stem, '[0-9]+') THEN 'bad_name'
            WHEN folder IS NULL OR NOT EXISTS (SELECT 1 FROM raw_messages r WHERE r.channel_name = det.folder) THEN 'no_channel'
            ELSE 'no_post' END AS reason
FROM det
WHERE NOT EXISTS (SELECT 1 FROM raw_messages r WHERE r.channel_name = det.folder AND r.message_id = det.ref_id)
"""

MEDIA_POSTS_WITHOUT_DETECTIONS_SQL = "WITH" + _DET_REF_CTE + """
SELECT DISTINCT channel_name, message_id FROM raw_messages r
WHERE has_media = 1 AND channel_name IS NOT NULL AND message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM det WHERE det.folder = r.channel_name AND det.ref_id = r.message_id)
"""

DETECTION_CLASS_BY_CHANNEL_SQL = "WITH" + _DET_REF_CTE + """
SELECT folder AS channel_name, object_class, count(*) AS detections, avg(confidence) AS avg_confidence
FROM det WHERE folder IN (SELECT channel_name FROM raw_messages WHERE channel_name IS NOT NULL)
GROUP BY 1, 2
"""

DETECTIONS_PER_POST_SQL = "WITH" + _DET_REF_CTE + """,
linked AS (
    SELECT det.* FROM det
    WHERE EXISTS (SELECT 1 FROM raw_messages r WHERE r.channel_name = det.folder AND r.message_id = det.ref_id)
),
per_class AS (
    SELECT folder, ref_id, object_class, count(*) AS n FROM linked WHERE object_class IS NOT NULL GROUP BY 1, 2, 3
),
top AS (
    SELECT folder, ref_id, object_class AS top_class,
           row_number() OVER (PARTITION BY folder, ref_id ORDER BY n DESC, object_class ASC) AS pos
    FROM per_class
)
SELECT l.folder AS channel_name, l.ref_id AS message_id, count(*) AS detections,
       count(DISTINCT l.object_class) AS classes, any_value(t.top_class) AS top_class
FROM linked l LEFT JOIN top t ON t.folder = l.folder AND t.ref_id = l.ref_id AND t.pos = 1
GROUP BY 1, 2
"""

MEDIA_PIPELINE_COVERAGE_SQL = "WITH" + _DET_REF_CTE + r""",
media AS (
    SELECT DISTINCT channel_name, message_id FROM raw_messages
    WHERE has_media = 1 AND channel_name IS NOT NULL AND message_id IS NOT NULL
),
files AS (
    SELECT CASE WHEN contains(image_path, '/') THEN regexp_extract(image_path, '^(.*)/[^/]*$', 1) END AS folder,
           regexp_extract(image_path, '([^/]*)$', 1) AS file
    FROM image_files
),
stored AS (
    SELECT DISTINCT folder, TRY_CAST(stem AS BIGINT) AS ref_id FROM (
        SELECT folder, CASE WHEN contains(file, '.') THEN regexp_extract(file, '^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM files
    ) WHERE regexp_full_match(stem, '[0-9]+')
),
boxes AS (SELECT folder, ref_id, count(*) AS n FROM det WHERE ref_id IS NOT NULL GROUP BY 1, 2)
SELECT m.channel_name, count(*) AS photo_posts,
       count(s.ref_id) AS photos_stored,
       count(b.ref_id) AS photos_detected,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS boxes_landed
FROM media m
LEFT JOIN stored s ON s.folder = m.channel_name AND s.ref_id = m.message_id
LEFT JOIN boxes b ON b.folder = m.channel_name AND b.ref_id = m.message_id
GROUP BY m.channel_name
"""

DETECTION_CLASS_MONTHLY_SQL = "WITH" + _DET_REF_CTE + """,
post_month AS (
    SELECT channel_name, message_id, CAST(date_trunc('month', min(message_date)) AS DATE) AS month
    FROM raw_messages WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND message_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT det.object_class, p.month, count(*) AS detections, avg(det.confidence) AS avg_confidence
FROM det JOIN post_month p ON p.channel_name = det.folder AND p.message_id = det.ref_id
GROUP BY 1, 2
"""

CONFIDENCE_HISTOGRAM_SQL = """
SELECT object_class,
       0.05 * CASE WHEN confidence = 1 THEN 19 ELSE floor(confidence / 0.05) END AS bin_low,
       count(*) AS detections
FROM detected_objects WHERE confidence IS NOT NULL AND object_class IS NOT NULL
GROUP BY 1, 2
"""

IMAGE_DETECTION_COUNTS_SQL = """
SELECT image_path, count(*) AS boxes, count(DISTINCT object_class) AS classes, max(confidence) AS max_confidence
FROM detected_objects GROUP BY image_path
"""

DETECTION_RERUN_DUPLICATES_SQL = """
SELECT image_path, object_class, confidence, box_coordinates, count(*) AS copies,
       min(detection_id) AS first_id, max(detection_id) AS last_id
FROM detected_objects GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

_BOX_CTE = """
parsed AS (
    SELECT d.*, TRY_CAST(box_coordinates AS JSON) AS j FROM detected_objects d
),
typed AS (
    SELECT *, json_valid(box_coordinates) AND json_type(j) = 'ARRAY' AND json_array_length(j) = 4
              AND json_type(j, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND json_type(j, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND json_type(j, '$[2]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND json_type(j, '$[3]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS numeric4
    FROM parsed
),
b AS (
    SELECT *, CASE WHEN coalesce(numeric4, false) THEN CAST(json_extract_string(j, '$[0]') AS DOUBLE) END AS x1,
              CASE WHEN coalesce(numeric4, false) THEN CAST(json_extract_string(j, '$[1]') AS DOUBLE) END AS y1,
              CASE WHEN coalesce(numeric4, false) THEN CAST(json_extract_string(j, '$[2]') AS DOUBLE) END AS x2,
              CASE WHEN coalesce(numeric4, false) THEN CAST(json_extract_string(j, '$[3]') AS DOUBLE) END AS y2
    FROM typed
)"""

BOX_GEOMETRY_STATS_SQL = "WITH" + _BOX_CTE + """
SELECT object_class, count(*) AS boxes, avg((x2 - x1) * (y2 - y1)) AS avg_area, avg((x2 - x1) / (y2 - y1)) AS avg_aspect
FROM b WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2) AND x2 > x1 AND y2 > y1
GROUP BY object_class
"""

INVALID_BOX_COORDINATES_SQL = "WITH" + _BOX_CTE + """,
p AS (
    SELECT detection_id, box_coordinates,
           CASE WHEN x1 IS NULL OR NOT (isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) THEN 'unparseable'
                WHEN x1 < 0 OR y1 < 0 OR x2 < 0 OR y2 < 0 THEN 'negative'
                WHEN x2 < x1 OR y2 < y1 THEN 'inverted' END AS problem
    FROM b
)
SELECT * FROM p WHERE problem IS NOT NULL
"""

CLASS_COOCCURRENCE_SQL = """
WITH c AS (SELECT DISTINCT image_path, object_class FROM detected_objects WHERE object_class IS NOT NULL)
SELECT a.object_class AS class_a, b.object_class AS class_b, count(*) AS images
FROM c a JOIN c b ON a.image_path = b.image_path AND a.object_class < b.object_class
GROUP BY 1, 2
"""


OBJECT_CLASS_ENGAGEMENT_SQL = r"""
WITH posts AS (
    SELECT channel_name, message_id, max(views) AS views FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND views IS NOT NULL GROUP BY ALL
),
named AS (SELECT object_class, replace(image_path, chr(92), '/') AS path FROM detected_objects),
files AS (
    SELECT object_class, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file
    FROM named WHERE contains(path, '/')
),
refs AS (
    SELECT DISTINCT object_class, folder, CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS id
    FROM (SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM files)
),
pictured AS (SELECT r.object_class, p.* FROM refs r JOIN posts p ON p.channel_name = r.folder AND p.message_id = r.id),
norms AS (
    SELECT channel_name, avg(views) AS norm FROM (SELECT DISTINCT channel_name, message_id, views FROM pictured) GROUP BY channel_name
)
SELECT object_class, count(*) AS posts, avg(views) AS avg_views, avg(views / nullif(norm, 0)) AS relative_views
FROM pictured JOIN norms USING (channel_name) WHERE object_class IS NOT NULL GROUP BY object_class
"""


# ---------------------------------------------------------------------------
# Detector output -> detection rows.

def explode_detections(output: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per detected box with its class label and box text; empty lists give none.

    The label list is the detector's fixed vocabulary, so it is broadcast.
    """
    exploded = output.select("image_path", F.posexplode("boxes").alias("box_index", "box"))
    labels = F.broadcast(class_names.select(F.col("class_id").alias("box_class_id"), F.col("class_name").alias("object_class")))
    return (
        exploded.join(labels, F.col("box.class_id") == F.col("box_class_id"), "left")
        .select(
            "image_path",
            F.col("box_index").cast("int"),
            "object_class",
            F.col("box.confidence").alias("confidence"),
            boxes.box_text(F.col("box.xyxy")).alias("box_coordinates"),
        )
    )


def append_detections(output: DataFrame, class_names: DataFrame, existing: DataFrame) -> DataFrame:
    """New detection rows with ids M+1..M+n after the existing largest id M (0 if none).

    Ids follow (image_path, box_index), so a rerun on the same inputs assigns the
    same ids at any partitioning.  M is a scalar subquery evaluated on the cluster.
    """
    start = existing.select(F.coalesce(F.max("detection_id"), F.lit(0)).cast("long") + 1).scalar()
    return number_detections(output, class_names, start)


def number_detections(output: DataFrame, class_names: DataFrame, start: Column | int) -> DataFrame:
    """Detection rows of a detector run with ids from ``start`` on, by image path and box."""
    numbered = with_sequence_id(explode_detections(output, class_names), ["image_path", "box_index"], "detection_id", start)
    return numbered.select(*DETECTION_COLUMNS)


# ---------------------------------------------------------------------------
# Links between detections, images and posts.

def _refs(detections: DataFrame) -> DataFrame:
    folder, stem, ref_id = paths.detection_post_ref(F.col("image_path"))
    return detections.withColumns({"folder": folder, "stem": stem, "ref_id": ref_id})


def post_keys(raw: DataFrame) -> DataFrame:
    """Distinct (channel_name, message_id) pairs, both present."""
    return (
        raw.where(F.col("channel_name").isNotNull() & F.col("message_id").isNotNull())
        .select("channel_name", "message_id")
        .distinct()
    )


def channel_names(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("channel_name").isNotNull()).select("channel_name").distinct()


def exact_image_enrichment(detections: DataFrame, facts: DataFrame) -> DataFrame:
    """Detections linked to post facts by channel folder and message id in the path.

    ``facts`` carries channel_name and message_id (repeats included); repeated
    facts are joined as a count and expanded after the join.
    """
    keyed = (
        facts.where(F.col("message_id").isNotNull())
        .groupBy("channel_name", "message_id")
        .agg(F.count(F.lit(1)).alias("n_facts"))
    )
    refs = _refs(detections).where(F.col("ref_id").isNotNull())
    joined = refs.join(
        keyed, (refs.folder == keyed.channel_name) & (refs.ref_id == keyed.message_id)
    ).select(
        "detection_id", keyed.channel_name, F.col("message_id").alias("message_key"),
        "object_class", "confidence", "box_coordinates", "n_facts",
    )
    return replicate_rows(joined, "n_facts")


def orphan_images(images: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored image files that belong to no landed post."""
    p = F.col("image_path")
    st = paths.stem(paths.file_name(p))
    files = images.select(
        "image_path",
        paths.parent_path(p).alias("folder"),
        st.rlike("^[0-9]+$").alias("digit_stem"),
        paths.numeric_stem_value(st).alias("ref_id"),
    )
    keys = post_keys(raw)
    unmatched = files.join(
        keys, (files.folder == keys.channel_name) & (files.ref_id == keys.message_id), "left_anti"
    )
    # A digit stem too long for an id still names a post that does not exist.
    reason = F.when(F.col("folder").isNull() | ~F.col("digit_stem"), "not_a_post_name").otherwise("no_post")
    return unmatched.select("image_path", reason.alias("reason"))


def unmatched_detections(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Detections that name no landed post, with the first reason that applies.

    A detection without a path counts as one without a channel folder.
    """
    refs = _refs(detections).select("detection_id", "image_path", "folder", "stem", "ref_id")
    keys = post_keys(raw).withColumn("post_found", F.lit(True))
    names = channel_names(raw).withColumn("channel_found", F.lit(True))
    linked = (
        refs.join(keys, (refs.folder == keys.channel_name) & (refs.ref_id == keys.message_id), "left")
        .drop("channel_name", "message_id")
        .join(names, F.col("folder") == names.channel_name, "left")
    )
    reason = (
        F.when(~F.col("stem").rlike("^[0-9]+$"), "bad_name")
        .when(F.col("channel_found").isNull(), "no_channel")
        .when(F.col("post_found").isNull(), "no_post")
    )
    return linked.select("detection_id", "image_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def media_posts_without_detections(raw: DataFrame, detections: DataFrame) -> DataFrame:
    """Posts that had a photo in some load but that no detection refers to."""
    media = post_keys(raw.where(F.col("has_media") == 1))
    refs = _refs(detections).where(F.col("ref_id").isNotNull()).select("folder", "ref_id").distinct()
    return media.join(
        refs, (media.channel_name == refs.folder) & (media.message_id == refs.ref_id), "left_anti"
    )


def detection_class_by_channel(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Per channel folder known to the posts and object class: detections and mean confidence."""
    per_folder = _refs(detections).groupBy(F.col("folder").alias("channel_name"), "object_class").agg(
        F.count(F.lit(1)).alias("detections"), F.avg("confidence").alias("avg_confidence")
    )
    # Joined after the grouping, so a busy folder is a few rows here.
    return per_folder.join(channel_names(raw), "channel_name", "left_semi")


def detections_per_post(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Per referred post: boxes, distinct classes and the most frequent class."""
    refs = _refs(detections).where(F.col("ref_id").isNotNull())
    keys = post_keys(raw)
    linked = refs.join(
        keys, (refs.folder == keys.channel_name) & (refs.ref_id == keys.message_id), "left_semi"
    )
    per_class = linked.groupBy("folder", "ref_id", "object_class").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, ties to the smallest name: the minimum of (-n, class).
    pick = F.struct((-F.col("n")).alias("neg_n"), F.col("object_class"))
    return per_class.groupBy(F.col("folder").alias("channel_name"), F.col("ref_id").alias("message_id")).agg(
        F.sum("n").cast("long").alias("detections"),
        F.count("object_class").alias("classes"),
        F.min_by(F.col("object_class"), F.when(F.col("object_class").isNotNull(), pick)).alias("top_class"),
    )


def media_pipeline_coverage(raw: DataFrame, images: DataFrame, detections: DataFrame) -> DataFrame:
    """Per channel: photo posts, how many have a stored photo, how many were detected,
    and the boxes landed for them, showing where the photo pipeline loses posts.

    Photo posts are the distinct (channel, message id) pairs with a media flag in
    some load.  Stored photos and detections are matched by folder and numeric
    file stem; each side is reduced to one row per post before the joins.
    """
    media = post_keys(raw.where(F.col("has_media") == 1))
    p = F.col("image_path")
    st = paths.stem(paths.file_name(p))
    stored = (
        images.select(paths.parent_path(p).alias("folder"), paths.numeric_stem_value(st).alias("ref_id"))
        .where(F.col("ref_id").isNotNull())
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    boxes_per_post = (
        _refs(detections).where(F.col("ref_id").isNotNull())
        .groupBy("folder", "ref_id")
        .agg(F.count(F.lit(1)).alias("n_boxes"))
    )
    joined = (
        media.join(stored, (media.channel_name == stored.folder) & (media.message_id == stored.ref_id), "left")
        .drop("folder", "ref_id")
        .join(boxes_per_post, (F.col("channel_name") == boxes_per_post.folder) & (F.col("message_id") == boxes_per_post.ref_id), "left")
    )
    return joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("photo_posts"),
        F.count_if(F.col("stored").isNotNull()).alias("photos_stored"),
        F.count_if(F.col("n_boxes").isNotNull()).alias("photos_detected"),
        F.coalesce(F.sum("n_boxes"), F.lit(0)).cast("long").alias("boxes_landed"),
    )


def detection_class_monthly(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Per object class and calendar month of the linked post: detections and mean confidence.

    Detections link to posts by channel folder and message id in the path; a post's
    month is that of its earliest landed date.  Posts are reduced to one row each
    before the join.
    """
    months = (
        raw.where(F.col("channel_name").isNotNull() & F.col("message_id").isNotNull() & F.col("message_date").isNotNull())
        .groupBy("channel_name", "message_id")
        .agg(F.trunc(F.min("message_date").cast("date"), "month").alias("month"))
    )
    refs = _refs(detections).where(F.col("ref_id").isNotNull())
    linked = refs.join(months, (refs.folder == months.channel_name) & (refs.ref_id == months.message_id))
    return linked.groupBy("object_class", "month").agg(
        F.count(F.lit(1)).alias("detections"), F.avg("confidence").alias("avg_confidence")
    )


# ---------------------------------------------------------------------------
# Class, confidence and box reports.

def confidence_histogram(detections: DataFrame) -> DataFrame:
    c = F.col("confidence")
    bucket = F.when(c == 1.0, F.lit(19.0)).otherwise(F.floor(c / 0.05))
    return (
        detections.where(c.isNotNull() & F.col("object_class").isNotNull())
        .groupBy("object_class", (F.lit(0.05) * bucket).alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("detections"))
    )


def image_detection_counts(detections: DataFrame) -> DataFrame:
    return detections.groupBy("image_path").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.count_distinct("object_class").alias("classes"),
        F.max("confidence").alias("max_confidence"),
    )


def box_geometry_stats(detections: DataFrame) -> DataFrame:
    """Per class: well-formed boxes, their mean area and width-to-height ratio.

    Boxes are parsed once in a projection; the aggregates take only well-formed
    boxes through conditional expressions.  A row filter on the parsed box would
    be pushed down and re-parse the text once for every use of the box.
    """
    parsed = detections.select("object_class", boxes.parse_box(F.col("box_coordinates")).alias("b"))
    x1, y1, x2, y2 = (F.get(F.col("b"), F.lit(i)) for i in range(4))
    ok = F.col("b").isNotNull() & (x2 > x1) & (y2 > y1)
    w = x2 - x1
    h = y2 - y1
    return (
        parsed.groupBy("object_class")
        .agg(
            F.count_if(ok).alias("boxes"),
            F.avg(F.when(ok, w * h)).alias("avg_area"),
            F.avg(F.when(ok, w / h)).alias("avg_aspect"),
        )
        .where(F.col("boxes") > 0)
    )


def invalid_box_coordinates(detections: DataFrame) -> DataFrame:
    """Detections whose box text does not parse or describes no proper box.

    The box is parsed once in a projection and the problem emitted through a
    generator, which drops valid rows without a filter on the parsed box.
    """
    parsed = detections.select(
        "detection_id", "box_coordinates", boxes.parse_box(F.col("box_coordinates")).alias("b")
    )
    problem = boxes.problem_of_parsed(F.col("b"))
    return parsed.select(
        "detection_id", "box_coordinates", F.explode(F.array_compact(F.array(problem))).alias("problem")
    )


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Per pair of classes, the images in which both were detected.

    An image's distinct classes are a subset of the detector's fixed label list, so
    the pairs generated per image are bounded by that list, whatever the data size.
    """
    per_image = (
        detections.where(F.col("object_class").isNotNull() & F.col("image_path").isNotNull())
        .groupBy("image_path")
        .agg(F.array_sort(F.collect_set("object_class")).alias("classes"))
    )
    pairs = F.flatten(
        F.transform(
            "classes",
            lambda a: F.transform(F.filter("classes", lambda b: a < b), lambda b: F.struct(a.alias("class_a"), b.alias("class_b"))),
        )
    )
    return (
        per_image.select(F.explode(pairs).alias("p"))
        .groupBy("p.class_a", "p.class_b")
        .agg(F.count(F.lit(1)).alias("images"))
    )


def detection_rerun_duplicates(detections: DataFrame) -> DataFrame:
    return (
        detections.groupBy("image_path", "object_class", "confidence", "box_coordinates")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("detection_id").alias("first_id"),
            F.max("detection_id").alias("last_id"),
        )
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------------------

def _det(spark, tables_dir):
    return read_table(spark, tables_dir, DETECTED_OBJECTS)


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, RAW_MESSAGES)


def object_class_engagement(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Per object class: the posts picturing it, their mean views, and their views against their channel's norm.

    Posts count once, with their highest views, however often they landed or were detected.  The norm is the
    mean of a channel's pictured posts.  Each pictured post is one row with its few classes.
    """
    key = ["channel_name", "message_id"]
    refs = _refs(detections).where("ref_id IS NOT NULL").select(
        F.col("folder").alias("channel_name"), F.col("ref_id").alias("message_id"), "object_class"
    )
    classes = refs.groupBy(*key).agg(F.collect_set("object_class").alias("classes"))
    views = raw.where("channel_name IS NOT NULL AND message_id IS NOT NULL AND views IS NOT NULL").groupBy(*key).agg(F.max("views").alias("views"))
    pictured = views.join(classes, key)
    norms = pictured.groupBy("channel_name").agg(F.avg("views").alias("norm"))
    return (
        pictured.join(norms, "channel_name")
        .select("views", "norm", F.explode("classes").alias("object_class"))
        .groupBy("object_class")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("views").alias("avg_views"),
            F.avg(F.when(F.col("norm") != 0, F.col("views") / F.col("norm"))).alias("relative_views"),
        )
    )


def run_object_class_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return object_class_engagement(read_table(spark, tables_dir, DETECTED_OBJECTS), read_table(spark, tables_dir, RAW_MESSAGES))


def run_explode_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_detections(read_table(spark, tables_dir, DETECTOR_OUTPUT), read_table(spark, tables_dir, CLASS_NAMES))


def run_exact_image_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_image_enrichment(_det(spark, tables_dir), Warehouse(spark, tables_dir).fact_posts)


def run_orphan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_images(read_table(spark, tables_dir, IMAGE_FILES).select("image_path"), _raw(spark, tables_dir))


def run_unmatched_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_detections(_det(spark, tables_dir), _raw(spark, tables_dir))


def run_media_posts_without_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_posts_without_detections(_raw(spark, tables_dir), _det(spark, tables_dir))


def run_detection_class_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection_class_by_channel(_det(spark, tables_dir), _raw(spark, tables_dir))


def run_detections_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detections_per_post(_det(spark, tables_dir), _raw(spark, tables_dir))


def run_media_pipeline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = read_table(spark, tables_dir, IMAGE_FILES).select("image_path")
    return media_pipeline_coverage(_raw(spark, tables_dir), images, _det(spark, tables_dir))


def run_detection_class_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection_class_monthly(_det(spark, tables_dir), _raw(spark, tables_dir))


def run_confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confidence_histogram(_det(spark, tables_dir))


def run_image_detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_detection_counts(_det(spark, tables_dir))


def run_box_geometry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_geometry_stats(_det(spark, tables_dir))


def run_invalid_box_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_box_coordinates(_det(spark, tables_dir))


def run_class_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_cooccurrence(_det(spark, tables_dir))


def run_detection_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection_rerun_duplicates(_det(spark, tables_dir))

"""Landing tables: names, schemas and how to read them.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_MESSAGES = "raw_messages"
EXPORT_FILES = "export_files"
LAKE_FILES = "lake_files"
FEED_POSTS = "feed_posts"
IMAGE_FILES = "image_files"
DETECTED_OBJECTS = "detected_objects"
DETECTOR_OUTPUT = "detector_output"
CLASS_NAMES = "class_names"

# The post landing schema every ingest path produces.
RAW_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_date", T.TimestampNTZType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("forwards", T.IntegerType()),
    T.StructField("has_media", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in RAW_MESSAGES_SCHEMA.fields]

# The snapshot table written from lake files keeps the lake's own types.
TELEGRAM_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_date", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("forwards", T.IntegerType()),
    T.StructField("has_media", T.BooleanType()),
])

DETECTED_OBJECTS_SCHEMA = T.StructType([
    T.StructField("detection_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("object_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("box_coordinates", T.StringType()),
])
DETECTION_COLUMNS = [f.name for f in DETECTED_OBJECTS_SCHEMA.fields]

FILE_ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
EXPORT_FILE_ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BOX_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("xyxy", T.ArrayType(T.DoubleType())),
]))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    """The file system's entry for a path, or None if nothing is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))

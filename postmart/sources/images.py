"""The image store: photos at ``<channel>/<message id>.<ext>`` under an image root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions the detector reads, in any letter case.
IMAGE_EXTENSIONS = ["png", "jpg", "jpeg"]
IMAGE_NAME_PATTERN = "(?i)\\.(png|jpg|jpeg)$"
IMAGE_GLOB = "*.{[pP][nN][gG],[jJ][pP][gG],[jJ][pP][eE][gG]}"


def is_image_name(path: Column) -> Column:
    return path.rlike(IMAGE_NAME_PATTERN)


def scan_image_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Image files of a folder, as (image_path, modified_at, content).

    Only files directly in the folder unless ``recursive``.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", IMAGE_GLOB)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.load(folder).select(
        F.col("path").alias("image_path"), F.col("modificationTime").alias("modified_at"), "content"
    )


def is_listed_image(path: Column, folder: str | None = None) -> Column:
    """Whether the detector reads an image: directly in ``folder`` (default: in any top-level folder)."""
    if folder is None:
        inside = path.rlike("^[^/]+/[^/]+$")
    else:
        inside = path.contains("/") & (F.regexp_extract(path, "^(.*)/[^/]*$", 1) == F.lit(folder.rstrip("/")))
    return inside & is_image_name(path)


def list_images(images: DataFrame, folder: str | None = None) -> DataFrame:
    """Image files directly inside ``folder`` (default: inside any top-level folder).

    Paths are relative to the image root; a file in a subfolder is not listed,
    empty files are.
    """
    path = F.col("image_path")
    folder_part = F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    return images.where(is_listed_image(path, folder)).select(
        "image_path", folder_part.alias("folder"), F.length("content").cast("long").alias("n_bytes")
    )

"""The corpus tables, and how jobs of this subpackage keep intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.session import new_work_dir, ship_package
from postmart.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

#: One whitespace byte of the word definition shared by all operators (Java regex).
SPACE = r"[ \t-\r]"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared work folder and read it back, which cuts its lineage.

    The written files outlive any executor, so later steps never recompute it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_python(df: DataFrame) -> DataFrame:
    """Make sure the executors can import this package before Python runs on them."""
    ship_package(df.sparkSession)
    return df


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``: a stable split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus

"""Table publication on a shared file system or object store.

* ``append``: one write job; Spark's commit protocol makes a failed job leave
  nothing behind, so a failed run appends nothing.
* ``commit_version`` / ``PublishedTables``: a set of tables is written under a
  new version folder, then a small commit marker names that version.  Readers
  resolve the newest committed version once and read all tables from it, so they see
  either all old or all new tables; a run stopped midway leaves no marker and the previous version in
  place, and rerunning simply writes a new version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"
VERSIONS = "versions"

#: How tables are written in which equal values follow each other: runs stay runs, even of very many different texts.
#: A page ends any run and has a header of its own, so it holds up to a million rows instead of 20,000.
RUNS = {
    "compression": "zstd", "parquet.dictionary.page.size": str(1 << 24),
    "parquet.page.row.count.limit": str(1 << 20), "parquet.page.size": str(1 << 22),
}


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_id() -> str:
    """Sortable by time, unique across concurrent writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}/{table}"


def write_version_table(df: DataFrame, root: str, version: str, table: str) -> str:
    path = version_path(root, version, table)
    df.write.mode("overwrite").options(**RUNS).parquet(path)
    return path


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    marker, fs = _fs(spark, f"{root.rstrip('/')}/{COMMITTED}/{version}")
    return fs.exists(marker)


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Mark a fully written version as the current one (a single atomic file create)."""
    marker, fs = _fs(spark, f"{root.rstrip('/')}/{COMMITTED}/{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    folder, fs = _fs(spark, f"{root.rstrip('/')}/{COMMITTED}")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return max(names) if names else None


class PublishedTables:
    """The tables of one committed version, fixed when the reader is opened.

    Later commits don't change what it reads, so its tables always fit together.
    """

    def __init__(self, spark: SparkSession, root: str):
        version = current_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
        self.spark, self.root, self.version = spark, root, version

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(version_path(self.root, self.version, table))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the newest version.  To read several that fit together, open ``PublishedTables``."""
    return PublishedTables(spark, root).read(table)

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  All but the last return documents
again, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm import decontamination, near_duplicates, packing, quality_model, secrets
from postmart.llm.tables import BENCHMARK, read_documents, stored, with_python
from postmart.llm.tokens import tokenizer_path
from postmart.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.  Null texts are scored like empty ones."""
    model = quality_model.fit_from_tables(spark, sf_dir)
    score = quality_model.quality_score(F.col("text"), model)
    return with_python(docs).filter(score >= quality_model.THRESHOLD)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of that new column.

    Rows are told apart by it, since ids may be missing or repeated.  It is written with them, so that it
    stays the same however often they are read.
    """
    name = "own_row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "corpus-numbered"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates.

    Of repeated rows one stays.  Null and empty texts are like no other, so all of them stay.
    """
    numbered, row = _numbered(docs)
    found = near_duplicates.classes(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = found.filter("NOT kept").select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whatever their ids.  Null texts contain none."""
    numbered, row = _numbered(docs)
    items = read_table(spark, sf_dir, BENCHMARK)
    leaks = decontamination.find_contamination(numbered.select(F.col(row).alias("doc_id"), "text"), items)
    return numbered.join(leaks.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask.  All documents stay, and null texts stay null."""
    redacted = docs.withColumn("text", secrets.redact(F.col("text")))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences.  A null text is an empty document."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

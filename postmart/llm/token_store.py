"""A compressed token store: documents as token ids, in blocks of grammar-compressed ids.

The store is a Parquet table, one row per block, so it lies on any file system that Spark
writes to.  A block holds whole documents of about ``BLOCK_TOKENS`` ids, its own rules with
their expansion lengths, and the symbols.  Documents are in ascending id order over the
whole store.  Ids are stored in 16 bits plus a byte for rule symbols.

Columns: ``shard`` (the writing task), ``shard_start`` (ids of the shard before the block),
``doc_ids`` and ``doc_ends`` (each document's id, and the ids of the block up to its end),
``symbols_low``/``symbols_high``, ``rules_left``/``rules_right``/``rules_length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.grammar import Grammar, compress, expand, expand_range
from postmart.llm.tables import read_documents, with_python
from postmart.llm.tokens import encoder, ids_crc32, tokenizer_path
from postmart.llm.word_hashes import slices
from postmart.session import new_work_dir

BLOCK_TOKENS = 1 << 20
#: Stands for the end id inside a block, so that no rule spans two documents.
BARRIER = 1 << 16

BLOCKS = (
    "shard long, shard_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "symbols_low binary, symbols_high binary, rules_left binary, rules_right binary, rules_length binary"
)
DOCUMENT_TOKENS = "doc_id long, shard long, shard_offset long, n_tokens long, ids_crc32 long"


def _block(shard: int, shard_start: int, doc_ids: list, encoded: list[bytes]) -> dict:
    ends = np.cumsum([len(ids) // 4 + 1 for ids in encoded])
    ids = np.frombuffer((BARRIER.to_bytes(4, "little")).join([*encoded, b""]), dtype="<u4")
    grammar = compress(ids, BARRIER)
    return {
        "shard": shard,
        "shard_start": shard_start,
        "n_tokens": int(ends[-1]),
        "doc_ids": doc_ids,
        "doc_ends": ends.tolist(),
        "symbols_low": (grammar.symbols & np.uint32(0xFFFF)).astype("<u2").tobytes(),
        "symbols_high": (grammar.symbols >> np.uint32(16)).astype("<u1").tobytes(),
        "rules_left": grammar.left.astype("<u4").tobytes(),
        "rules_right": grammar.right.astype("<u4").tobytes(),
        "rules_length": grammar.lengths.astype("<u4").tobytes(),
    }


def block_grammar(block: dict) -> Grammar:
    """The grammar of a stored block (a row as a dict)."""
    low = np.frombuffer(block["symbols_low"], "<u2").astype(np.uint32)
    high = np.frombuffer(block["symbols_high"], "<u1").astype(np.uint32)
    rules = [np.frombuffer(block[name], "<u4") for name in ("rules_left", "rules_right", "rules_length")]
    return Grammar(low | (high << np.uint32(16)), *rules, first_rule=BARRIER + 1)


def read_tokens(block: dict, document: int, end_id: int = 2) -> np.ndarray:
    """Ids of one document of a block, by its position there, without decoding the rest."""
    start = block["doc_ends"][document - 1] if document else 0
    ids = expand_range(block_grammar(block), start, block["doc_ends"][document])
    return np.where(ids == BARRIER, np.uint32(end_id), ids)


def write_store(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode all documents and write the store to a new folder.

    A null text is an empty document.  Rows without ``doc_id`` come first; repeated ids
    are all stored, next to each other.  Rows with equal ids are ordered by text.
    """
    schema = pa.schema([
        ("shard", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
        *((name, pa.binary()) for name in ("symbols_low", "symbols_high", "rules_left", "rules_right", "rules_length")),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        shard = TaskContext.get().partitionId()
        before = size = 0
        doc_ids, encoded = [], []
        for batch in batches:
            for part in slices(batch):
                found = encode(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), found, strict=True):
                    doc_ids.append(doc_id)
                    encoded.append(ids)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield pa.RecordBatch.from_pylist([_block(shard, before, doc_ids, encoded)], schema)
                        before, size, doc_ids, encoded = before + size, 0, [], []
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(shard, before, doc_ids, encoded)], schema)

    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    ordered = with_python(narrow).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_store(spark: SparkSession, path: str, end_id: int = 2) -> DataFrame:
    """Decode a store: per document its place among all ids, its length and its ids' crc32."""
    schema = pa.schema([(name.split()[0], pa.int64()) for name in DOCUMENT_TOKENS.split(", ")])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (block,) = batch.slice(row, 1).to_pylist()
                grammar = block_grammar(block)
                ids = expand(grammar.symbols, grammar).copy()
                ids[ids == BARRIER] = end_id
                ids = memoryview(ids.astype("<u4", copy=False)).cast("B")
                ends = np.array(block["doc_ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [ids_crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                columns = [block["doc_ids"], [block["shard"]] * len(ends), starts + block["shard_start"], ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    store = spark.read.schema(BLOCKS).parquet(path)
    totals = store.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # One row per writing task: few enough to number in one place.
    starts = totals.selectExpr(
        "shard", "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS shard_begin"
    )
    return (
        with_python(store).mapInArrow(documents, DOCUMENT_TOKENS)
        .join(F.broadcast(starts), "shard")
        .select("doc_id", (F.col("shard_begin") + F.col("shard_offset")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a new token store and return what reading it back gives."""
    path = new_work_dir(spark, "token-store")
    write_store(read_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), path)
    return read_store(spark, path)

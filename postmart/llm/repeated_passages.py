"""Remove passages that an earlier document already has.

A window of ``WINDOW`` consecutive words is repeated if it also starts in a document with a smaller
id.  Comparing all windows of a corpus is costly, so shorter anchors find the places first.
Anchors lie only at positions of a difference cover: for any two positions i and j there is a
shift below the period that takes both into the cover.  So two equal windows always have an
equal anchor at the same place inside them, although less than half of the positions are hashed.

Documents are dealt out into buckets, and every step works on whole buckets:

1. Each bucket's anchors go to the anchor's own partition, which reports back to the buckets
   those that other buckets have too.
2. Around reported anchors, windows are hashed in full length.  Each bucket sends the smallest
   document id per window, and learns for which windows another bucket has a smaller one.
3. With that, each bucket marks the words to remove.

Windows count as equal if two hashes of them agree, of 64 and 32 bits.  Among 10 trillion windows, not one
chance match is to be expected.

A bucket sends a window or anchor once, however many of its documents share it, so a passage in
a large part of all documents doesn't load one task with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.tables import read_documents, with_python
from postmart.llm.word_hashes import SEGMENT_BYTES, hash_windows, hash_words, mix, slices, text_bytes

WINDOW = 13
PERIOD = 7
#: Every difference modulo 7 is one between two of these.
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Stands for a missing id: after all others.
NO_ID = (1 << 63) - 1
#: Text in a bucket.  With its hashes it must fit into a Python worker.
BUCKET_BYTES = 16 << 20


def anchor_positions(bounds: np.ndarray) -> np.ndarray:
    """First words of all anchors, for documents that start at ``bounds``."""
    counts = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - place
    return np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= ANCHOR))


def _groups(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    if not len(keys):
        return
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    for low, high in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(keys[low]), slice(low, high)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition that compares each anchor or window."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


ANCHORS = pa.schema([("part", pa.int32()), ("buckets", pa.binary()), ("anchors", pa.binary())])
SHARED_ANCHORS = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary())])
#: ``windows`` and ``checks`` hold the two hashes of each window.
WINDOWS = pa.schema([
    ("part", pa.int32()), ("bucket", pa.int32()), ("windows", pa.binary()), ("checks", pa.binary()), ("docs", pa.binary()),
])
EARLIER_WINDOWS = pa.schema([("bucket", pa.int32()), ("windows", pa.binary()), ("checks", pa.binary())])
CLEANED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _bucket_anchors(parts: int):
    """Step 1, first half: each bucket's distinct anchors, by the partition that compares them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=16 * SEGMENT_BYTES):
                words, bounds = hash_words(piece.column("text"))
                at = anchor_positions(bounds)
                anchors = hash_windows(words, ANCHOR)[at]
                bucket = np.repeat(piece.column("bucket").to_numpy(), np.diff(bounds))[at].astype(np.int64)
                part = _parts_of(anchors, parts)
                order = np.lexsort((anchors, bucket, part))
                part, bucket, anchors = part[order], bucket[order], anchors[order]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (bucket[1:] != bucket[:-1])
                part, bucket, anchors = part[new], bucket[new].astype("<u4"), anchors[new].astype("<u8")
                rows = [(key, bucket[run].tobytes(), anchors[run].tobytes()) for key, run in _groups(part)]
                yield from _rows(rows, ANCHORS).to_batches()

    return send


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Step 1, second half: report to each bucket its anchors that another bucket has."""
    anchors, buckets = _joined(table["anchors"], "<u8"), _joined(table["buckets"], "<u4")
    order = np.lexsort((buckets, anchors))
    anchors, buckets = anchors[order], buckets[order]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (buckets[1:] != buckets[:-1])
    anchors, buckets = anchors[new], buckets[new]
    again = np.zeros(len(anchors), bool)
    again[1:] = anchors[1:] == anchors[:-1]
    again[:-1] |= again[1:]
    anchors, buckets = anchors[again], buckets[again]
    order = np.argsort(buckets, kind="stable")
    return _rows([(key, anchors[order][run].tobytes()) for key, run in _groups(buckets[order])], SHARED_ANCHORS)


def _hashed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Word hashes of a bucket, document bounds, document ids and texts."""
    column = table["text"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    words, bounds = hash_words(column)
    return words, bounds, table["doc_id"].to_numpy(), column


def _window_starts(bounds: np.ndarray) -> np.ndarray:
    """Whether a full window starts at each word."""
    counts = np.diff(bounds)
    return np.repeat(bounds[1:], counts) - np.arange(bounds[-1]) >= WINDOW


def _window_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the windows at ``starts``."""
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    return hash_windows(words, WINDOW)[starts], hash_windows(mix(words), WINDOW)[starts].astype(np.uint32)


def _smallest(windows: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each distinct window, its smallest document, and which distinct window each one is."""
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if np.any(same & (checks[order[1:]] != checks[order[:-1]])):
        order = np.lexsort((checks, windows))
        same = (windows[order[1:]] == windows[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    first = np.ones(len(windows), bool)
    first[1:] = ~same
    which = np.empty(len(windows), np.int64)
    which[order] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    return order[starts], np.minimum.reduceat(docs[order], starts) if len(starts) else docs, which


def _candidate_windows(parts: int):
    """Step 2, first half: full windows around shared anchors, with their smallest document."""

    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows or not shared.num_rows:
            return _rows([], WINDOWS)
        words, bounds, ids, _ = _hashed(docs)
        at = anchor_positions(bounds)
        anchors = hash_windows(words, ANCHOR)[at]
        known = np.sort(_joined(shared["anchors"], "<u8"))
        place = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
        at = at[known[place] == anchors]
        change = np.zeros(len(words) + 1, np.int32)
        np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        starts = np.flatnonzero((np.cumsum(change[:-1]) > 0) & _window_starts(bounds))
        windows, checks = _window_hashes(words, starts)
        places, smallest, _ = _smallest(windows, checks, np.repeat(ids, np.diff(bounds))[starts])
        windows, checks = windows[places], checks[places]
        part = _parts_of(windows, parts)
        order = np.argsort(part, kind="stable")
        windows, checks, smallest = windows[order].astype("<u8"), checks[order].astype("<u4"), smallest[order].astype("<i8")
        bucket = docs["bucket"][0].as_py()
        return _rows([
            (key, bucket, windows[run].tobytes(), checks[run].tobytes(), smallest[run].tobytes()) for key, run in _groups(part[order])
        ], WINDOWS)

    return send


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Step 2, second half: tell each bucket which of its windows a smaller document elsewhere has."""
    windows, checks, docs = (_joined(table[name], kind) for name, kind in [("windows", "<u8"), ("checks", "<u4"), ("docs", "<i8")])
    bucket = np.repeat(table["bucket"].to_numpy(), [len(found) // 8 for found in table["windows"].to_pylist()])
    _, smallest, which = _smallest(windows, checks, docs)
    late = np.flatnonzero(smallest[which] < docs)
    late = late[np.argsort(bucket[late], kind="stable")]
    windows, checks = windows[late], checks[late]
    return _rows([(key, windows[run].tobytes(), checks[run].tobytes()) for key, run in _groups(bucket[late])], EARLIER_WINDOWS)


def _cleaned(docs: pa.Table, earlier: pa.Table) -> pa.Table:
    """Step 3: remove repeated words from a bucket's documents."""
    if not docs.num_rows:
        return _rows([], CLEANED)
    words, bounds, ids, column = _hashed(docs)
    starts = np.flatnonzero(_window_starts(bounds))
    windows, checks = _window_hashes(words, starts)
    owner = np.repeat(ids, np.diff(bounds))[starts]
    elsewhere = _joined(earlier["windows"], "<u8")
    _, smallest, which = _smallest(
        np.concatenate([windows, elsewhere]), np.concatenate([checks, _joined(earlier["checks"], "<u4")]),
        np.concatenate([owner, np.full(len(elsewhere), np.iinfo(np.int64).min)]),
    )
    repeated = starts[smallest[which[: len(starts)]] < owner]
    change = np.zeros(len(words) + 1, np.int32)
    change[repeated] += 1
    change[repeated + WINDOW] -= 1
    keeps = np.cumsum(change[:-1]) == 0
    raw, offsets = text_bytes(column)
    kept, removed = [], []
    for at in range(len(ids)):
        found = raw[offsets[at] : offsets[at + 1]].tobytes().split()
        stays = keeps[bounds[at] : bounds[at + 1]]
        removed.append(len(found) - int(np.count_nonzero(stays)))
        kept.append(b" ".join(compress(found, stays.tolist()) if removed[-1] else found))
    return pa.table([
        pa.array([None if one == NO_ID else one for one in ids.tolist()], pa.int64()),
        pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
        pa.array(kept, pa.binary()).cast(pa.string()),
    ], schema=CLEANED)


def _ddl(schema: pa.Schema) -> str:
    names = {"int32": "int", "int64": "long"}
    return ", ".join(f"{field.name} {names.get(str(field.type), str(field.type))}" for field in schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``, joined by single spaces.
    Windows are judged on the texts as given, not on what is left of other documents.  A null text has
    no words.  Rows that share a ``doc_id`` don't affect one another.  Rows without ``doc_id`` come after
    all others: they lose what others have, and nobody loses words to them.

    The number of buckets follows from the size of all texts, so that one bucket has about ``BUCKET_BYTES``.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (2 * BUCKET_BYTES))
    dealt = with_python(docs).select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2 * parts)).cast("int").alias("bucket"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    shared = dealt.mapInArrow(_bucket_anchors(parts), _ddl(ANCHORS)).groupBy("part").applyInArrow(_shared_anchors, _ddl(SHARED_ANCHORS))
    by_bucket = dealt.groupBy("bucket")
    windows = by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(_candidate_windows(parts), _ddl(WINDOWS))
    earlier = windows.groupBy("part").applyInArrow(_earlier_windows, _ddl(EARLIER_WINDOWS))
    return by_bucket.cogroup(earlier.groupBy("bucket")).applyInArrow(_cleaned, _ddl(CLEANED))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; the kept text is returned as its sha256."""
    found = remove_repeated_passages(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

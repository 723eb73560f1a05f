"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Documents with the same set are one node.

1. Each set gets a b-bit MinHash signature: ``CHUNK`` values in each of several chunks.  Two sets
   of similarity s agree on each value with probability s.
2. The signatures meet by chunk with up to ``CHUNK_ERRORS`` differing values: every choice of the
   values that must agree is a key.  By the pigeonhole principle any two signatures that differ in
   fewer than ``chunks * (CHUNK_ERRORS + 1)`` values share a key.  The number of chunks is chosen so that
   a pair at the threshold is missed less than once in 100,000 times.
3. Sets that share a key are candidates, but no key lists its pairs.  First every set meets the smallest
   one it shares a key with, and a few others, and links are confirmed on the full sets.  That puts most
   copies of a text into one class.
4. Only where a key still holds sets of different classes, its sets form a family (connected over all such
   keys).  Each member of a family outside its largest class meets all others.  So no link is lost, and
   a family costs its size times its number of odd members, not its size squared.
5. Connected links form the classes of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.components import connected_components
from postmart.llm.tables import read_documents, stored, with_python
from postmart.llm.word_hashes import hash_windows, hash_words, mix, slices

VALUE_BITS = 16
CHUNK = 4
CHUNK_ERRORS = 1
#: Shingles of one part of a family; a task holds two parts.
PART_SHINGLES = 1_000_000
#: Sets of a group that all others of it meet first.
FIRST_SETS = 3
#: Size of the bit filter that spares texts from the shuffle: 64 bits in each of these rows at most.
FILTER_WORDS = 1 << 20

SKETCH = "doc_id long, n_shingles long, node binary, keys array<long>"


def chunks_for(percent: int, miss: float = 1e-5) -> int:
    """Chunks needed so that a pair at the threshold shares a key but for a chance of ``miss``."""
    s = percent / 100
    found = s**CHUNK + CHUNK * (1 - s) * s ** (CHUNK - 1)
    return int(np.ceil(np.log(miss) / np.log(1 - found)))


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within each, and the offsets of the texts.

    A text with fewer words than a shingle has one: all its words.  One without words has none.
    """
    words, bounds = hash_words(column, lower=True)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(column)), counts)
    windows = hash_windows(words, shingle)
    inside = row[: len(windows)] == row[shingle - 1 :] if len(windows) else np.empty(0, bool)
    hashes, rows = windows[inside], row[: len(windows)][inside]
    for at in np.flatnonzero((counts > 0) & (counts < shingle)):
        whole = hash_windows(words[bounds[at] : bounds[at + 1]], int(counts[at]))
        hashes, rows = np.append(hashes, whole), np.append(rows, at)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[first], rows[first]
    return hashes, np.searchsorted(rows, np.arange(len(column) + 1))


def set_nodes(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A 16-byte name of every set: equal sets have equal names."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(part)]) for part in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    both = np.stack([mix(total[bounds[1:]] - total[bounds[:-1]]) for total in sums], axis=1)
    return [name.tobytes() for name in both.astype(">u8")]


def signature_keys(hashes: np.ndarray, bounds: np.ndarray, chunks: int) -> np.ndarray:
    """Keys of every non-empty set, one per chunk and choice of values that must agree."""
    factors = np.random.default_rng(991).integers(1, 1 << 63, size=chunks * CHUNK, dtype=np.uint64) | np.uint64(1)
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = np.empty((len(factors), len(starts)), np.uint64)
    for at, factor in enumerate(factors):
        lowest = np.minimum.reduceat((hashes * factor) >> np.uint64(24), starts)
        values[at] = mix(lowest) & np.uint64((1 << VALUE_BITS) - 1)
    keys = []
    for chunk in range(chunks):
        for choice in combinations(range(CHUNK), CHUNK - CHUNK_ERRORS):
            key = np.full(len(starts), len(keys), np.uint64)
            for place in choice:
                key = mix(key * np.uint64(1 << VALUE_BITS) + values[chunk * CHUNK + place] + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def sketch(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document its set's size, name and keys (see ``SKETCH``)."""
    chunks = chunks_for(percent)
    # Smaller sets are only similar enough if they are equal: n of n + 1 shingles are too few.
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = shingle_sets(part.column("text"), shingle)
                sizes = np.diff(bounds)
                keys: list = [[]] * len(sizes)
                if len(hashes):
                    for at, found in zip(np.flatnonzero(sizes), signature_keys(hashes, bounds, chunks), strict=True):
                        if sizes[at] >= least:
                            keys[at] = found
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_nodes(hashes, bounds), pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "keys"],
                )

    return with_python(docs).mapInArrow(sketched, SKETCH)


def possible_matches(table: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Rows of ``table`` whose value of ``name`` may occur in ``wanted``; none that does is lost.

    The values are marked in a bit filter.  Its size is fixed, so it can be broadcast whatever
    the size of ``wanted``; with very many values it just lets more rows pass.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))

    marked = (
        wanted.select(place(F.col(name)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"))
    )
    return (
        table.withColumn("place", place(F.col(name))).withColumn("word", F.shiftright("place", 6))
        .join(F.broadcast(marked), "word")
        .filter("shiftright(bits, CAST(place & 63 AS INT)) & 1 = 1")
        .select(table.columns)
    )


def _first_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, a representative of its class, found by comparing all with the first few."""
    sizes = np.array([len(one) for one in sets])
    every = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    label = np.arange(len(sets))
    for at in range(min(FIRST_SETS, len(sets))):
        places = np.minimum(np.searchsorted(sets[at], every), sizes[at] - 1)
        common = np.add.reduceat(sets[at][places] == every, starts, dtype=np.int64)
        _merge(label, np.flatnonzero(100 * common >= percent * (sizes + sizes[at] - common)))
    return label


def _merge(label: np.ndarray, linked: np.ndarray) -> None:
    merged = np.unique(label[linked])
    if len(merged) > 1:
        label[np.isin(label, merged)] = merged[0]


def _links_within(sets: list[np.ndarray], percent: int, known: np.ndarray) -> np.ndarray:
    """For every set, a representative of its class among these sets; sets with equal ``known`` are linked.

    An inverted index counts the shingles a set has in common with all others at once.  The sets come with
    the largest known class last, so its members are never compared with each other.
    """
    count = len(sets)
    sizes = np.array([len(one) for one in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = codes.astype(np.int32)
    postings = np.repeat(np.arange(count, dtype=np.int32), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, first, group = np.unique(known, return_index=True, return_inverse=True)
    label = first[group]
    for at in range(count):
        if (label[at:] == label[at]).all():
            break
        mine = codes[bounds[at] : bounds[at + 1]]
        lengths = ends[mine] - starts[mine]
        places = np.repeat(starts[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(postings[places], minlength=count)
        _merge(label, np.flatnonzero(100 * common >= percent * (sizes + sizes[at] - common)))
    return label


def _confirmed(docs: DataFrame, placed: DataFrame, shingle: int, percent: int, first: bool) -> DataFrame:
    """Links between nodes of one task, confirmed on their full sets: ``a`` and ``b``.

    ``placed`` has ``doc_id``, ``node``, ``task`` and ``known``, the node's class so far.  With ``first``, the
    sets only meet the first few of their task.
    """
    def links(table: pa.Table) -> pa.Table:
        found: dict[bytes, tuple[int, np.ndarray]] = {}
        for batch in table.combine_chunks().to_batches():
            for part in slices(batch):
                hashes, bounds = shingle_sets(part.column("text"), shingle)
                nodes = zip(part.column("node").to_pylist(), part.column("known").to_pylist(), set_nodes(hashes, bounds), strict=True)
                for at, (node, known, name) in enumerate(nodes):
                    if node == name:  # else another text with the same doc_id
                        found[node] = known, hashes[bounds[at] : bounds[at + 1]]
        names = sorted(found)
        known = np.array([found[name][0] for name in names], np.int64)
        if names and not first:
            _, group, members = np.unique(known, return_inverse=True, return_counts=True)
            order = np.lexsort((group, members[group]))
            names, known = [names[at] for at in order], known[order]
        sets = [found[name][1] for name in names]
        found.clear()
        label = [] if not sets else _first_links(sets, percent) if first else _links_within(sets, percent, known)
        linked = [(names[one], names[at]) for at, one in enumerate(label) if one != at]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.binary()), "b": pa.array([b for _, b in linked], pa.binary())})

    # Written first, so that Spark knows its size when it joins the texts.
    placed = stored(placed.select("doc_id", "node", "task", "known"), "near-duplicate-tasks")
    likely = possible_matches(docs, placed, "doc_id")
    texts = placed.join(likely, placed["doc_id"].eqNullSafe(likely["doc_id"])).select("task", "node", "known", "text")
    return stored(texts.groupBy("task").applyInArrow(links, "a binary, b binary"), "near-duplicate-links")


def _parts(shingles: Column) -> Column:
    return F.ceil(shingles / PART_SHINGLES).cast("int")


def _first_tasks(nodes: DataFrame, near: DataFrame) -> DataFrame:
    """Each node with the smallest one it shares a key with; that one is in every part of its group."""
    centres = near.groupBy("b").agg(F.min("a").alias("group")).select(F.col("b").alias("short"), "group")
    members = centres.join(nodes, "short")
    sizes = members.groupBy("group").agg(_parts(F.sum("n_shingles")).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    own = members.join(sizes, "group").select("doc_id", "node", "short", "group", part.alias("part"))
    centre = sizes.join(nodes, sizes["group"] == nodes["short"]).select(
        "doc_id", "node", "short", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return own.unionByName(centre).select("doc_id", "node", F.xxhash64("group", "part").alias("task"), F.col("short").alias("known"))


def _family_tasks(nodes: DataFrame, keyed: DataFrame, links: DataFrame) -> DataFrame:
    """The nodes that share a key with nodes of another class, so that all pairs between classes meet."""
    found = connected_components(links).select("node", F.xxhash64("component").alias("known"))
    known = stored(nodes.join(found, "node", "left").withColumn("known", F.coalesce("known", F.xxhash64("node"))), "near-duplicate-known")
    labelled = keyed.join(known.select("short", "known"), "short")
    apart = labelled.groupBy("key").agg(F.min("short").alias("a"), F.min("known").alias("least"), F.max("known").alias("most"))
    near = keyed.join(apart.filter("least != most").select("key", "a"), "key").select("a", F.col("short").alias("b"))
    families = connected_components(near.filter("a != b")).select(F.col("node").alias("short"), F.col("component").alias("family"))
    members = stored(families.join(known, "short"), "near-duplicate-families")
    by_class = members.groupBy("family", "known").agg(F.sum("n_shingles").alias("size"))
    largest = by_class.groupBy("family").agg(F.max(F.struct("size", "known")).alias("top"), F.sum("size").alias("size"))
    cut = largest.select("family", F.col("top.known").alias("top"), _parts(F.col("top.size")).alias("inner"),
                         _parts(F.col("size") - F.col("top.size")).alias("outer"))
    name = F.xxhash64("node")
    part = F.when(F.col("known") == F.col("top"), F.pmod(name, F.col("inner"))).otherwise(F.col("inner") + F.pmod(name, F.col("outer")))
    placed = members.join(cut, "family").withColumn("part", part.cast("int"))
    # Parts of the largest class only meet those of the others.
    others = F.sequence(F.when(F.col("part") < F.col("inner"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    return (
        placed.select("doc_id", "node", "known", "family", "part", F.explode(others).alias("other")).filter("part != other")
        .withColumn("task", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")))
    )


def classes(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate class of every document.

    Documents are linked if ``100 * common >= percent * either`` for their sets of ``shingle``-word
    shingles (A-Z as a-z).  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links, itself included) and ``kept`` (whether that is the document itself).

    A document without words (or null text) has no shingles and is linked with nothing.  A row without
    ``doc_id`` takes part, but its class is named by the others; alone it has no ``component_id`` and is
    kept.  Rows that repeat a ``doc_id`` are each classified.  Only ``doc_id`` and ``text`` are read.
    """
    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    sketches = stored(sketch(narrow, shingle, percent), "near-duplicate-sketches")
    nodes = stored(
        sketches.filter("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
        ),
        "near-duplicate-nodes",
    ).withColumn("short", F.xxhash64("node"))
    # Keys are the widest shuffle, so they carry short names.  Should two nodes share one, their
    # families are merged, which only adds pairs to confirm.
    keyed = nodes.select("short", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("short").alias("a"), F.max("short").alias("last")).filter("a != last").drop("last")
    keyed = stored(keyed.join(shared, "key"), "near-duplicate-keys")
    near = keyed.select("a", F.col("short").alias("b")).filter("a != b")
    plain = nodes.drop("keys")
    first = _confirmed(narrow, _first_tasks(plain, near), shingle, percent, first=True)
    rest = _confirmed(narrow, _family_tasks(plain, keyed.drop("a"), first), shingle, percent, first=False)
    linked = connected_components(first.unionByName(rest))
    named = (
        nodes.select("node", "doc_id").join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = stored(named.join(smallest, "component").select("node", "component_id"), "near-duplicate-classes")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all documents with three-word shingles and a similarity of 85 percent or more."""
    return classes(read_documents(spark, tables_dir), shingle=3, percent=85)

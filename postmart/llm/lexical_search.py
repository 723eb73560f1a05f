"""Rank documents for query texts by the terms they share, best first and without missing any.

1. One pass over the documents counts how often each has every term of the queries.  Terms are
   compared by 64-bit hashes: with V distinct terms in all documents and Q in the queries, a chance
   match anywhere has a probability of V * Q / 2**64.
2. The counts give the statistics that weigh the terms.
3. Every task groups its documents by presence mask for each query: which of the query's terms a
   document has, one bit each.  A mask bounds the scores of its whole group.  Groups are scored by falling
   bound, until the worst of the best documents so far beats every bound that is left.
4. The best documents of all tasks are ranked together.

Queries are worked off in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmart.llm.tables import BENCHMARK, read_documents, stored, with_python
from postmart.llm.word_hashes import NOT_IN_TERMS, hash_words, slices
from postmart.tables import read_table

#: Terms that the queries of one block have together (a longer query stands alone).
BLOCK_TERMS = 100_000
#: Scores a task holds at a time, for some documents and every term of the block.
TABLE_CELLS = 6_000_000

RANKED = "item_id long, rank int, doc_id long, score long"

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
counted AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counted GROUP BY doc_id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM sizes),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counted, total GROUP BY term, docs
),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
scored AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words)))) AS BIGINT) AS score
    FROM wanted JOIN weights USING (term) JOIN counted USING (term) JOIN sizes USING (doc_id), total
    GROUP BY item_id, doc_id
),
ranked AS (
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 50
"""


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of texts (A-Z as a-z) and the offsets of the texts."""
    return hash_words(texts, lower=True, separators=NOT_IN_TERMS)


def query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids of the queries and their distinct terms, in blocks; only one block is in memory."""
    ids, terms, size = [], [], 0
    for row in queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        found = np.unique(_terms(pa.array([row[1]], pa.string()))[0])
        if ids and size + len(found) > BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row[0])
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term at all: ``doc_id``, its terms with repeats (``n``), and those of the
    vocabulary by their place there (``terms``) with how often each occurs (``counts``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = _terms(part.column("text"))
                places = np.searchsorted(vocabulary, words)
                places[places == len(vocabulary)] = 0
                known = vocabulary[places] == words if len(vocabulary) else np.zeros(len(words), bool)
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                cells, counts = np.unique(row[known] * len(vocabulary) + places[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                terms = (cells % max(len(vocabulary), 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n": np.diff(bounds),
                    "terms": pa.ListArray.from_arrays(ends, terms),
                    "counts": pa.ListArray.from_arrays(ends, counts),
                }).filter(pa.array(np.diff(bounds) > 0))

    return with_python(docs).mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<long>")


def _length_factor(n: np.ndarray, docs: int, words: int) -> np.ndarray:
    """50 + (50 * n * docs) div words, exact also where the product exceeds 64 bits."""
    wide = len(n) and int(n.max()) * 50 * docs >= 1 << 63
    exact = n.astype(object) if wide else n
    return 50 + (50 * exact * docs // words).astype(np.int64)


def _best_by_mask(parts: np.ndarray, doc_ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Update a query's best documents: scores and ids, highest score and then lowest id first.

    ``parts`` holds what each of the query's terms (rows) adds to each document's score (columns).
    """
    packed = np.packbits(parts > 0, axis=0, bitorder="little")
    words = np.zeros((-(-len(packed) // 8) * 8, parts.shape[1]), np.uint8)
    words[: len(packed)] = packed
    masks = np.ascontiguousarray(words.T).view("<u8")
    _, first, group = np.unique(masks[:, 0], return_index=True, return_inverse=True)
    for column in masks.T[1:]:
        _, code = np.unique(column, return_inverse=True)
        _, first, group = np.unique(group * len(group) + code, return_index=True, return_inverse=True)
    # A group can't score more than the highest part of every term in its mask.
    bound = parts.max(axis=1) @ (parts[:, first] > 0)
    order = np.argsort(-bound[group], kind="stable")
    limits = bound[group][order]
    at, step = 0, 4 * k
    while at < len(order) and limits[at] > 0 and (len(best[0]) < k or limits[at] >= best[0][-1]):
        chosen = order[at : at + step]
        scores = np.concatenate([best[0], parts[:, chosen].sum(axis=0)])
        ids = np.concatenate([best[1], doc_ids[chosen]])
        ranked = np.lexsort((ids, -scores))[:k]
        ranked = ranked[scores[ranked] > 0]
        best = scores[ranked], ids[ranked]
        at, step = at + step, 2 * step
    return best


def rank_block(docs: DataFrame, ids: list, queries: list[np.ndarray], k: int) -> DataFrame:
    """The ``k`` best documents for each query of a block."""
    vocabulary = np.unique(np.concatenate(queries))
    counted = stored(count_terms(docs, vocabulary), "search-terms")
    total = counted.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, found in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = found
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * holding + 1))).astype(np.int64)
    places = [np.searchsorted(vocabulary, terms) for terms in queries]
    n_docs, n_words = total["docs"], total["words"]
    rows_at_once = max(TABLE_CELLS // max(len(vocabulary), 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(places)
        for batch in batches:
            for low in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(low, rows_at_once)
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                length = _length_factor(part.column("n").to_numpy(), n_docs, n_words)[row]
                term = terms.flatten().to_numpy()
                parts = np.zeros((len(vocabulary), part.num_rows), np.int64)
                parts[term, row] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
                doc_ids = part.column("doc_id").to_numpy()
                for at, mine in enumerate(places):
                    if len(mine):
                        best[at] = _best_by_mask(parts[mine], doc_ids, best[at], k)
        query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        yield pa.record_batch({
            "query": query,
            "item_id": pa.array(ids, pa.int64()).take(pa.array(query)),
            "doc_id": np.concatenate([found for _, found in best]),
            "score": np.concatenate([scores for scores, _ in best]),
        })

    found = counted.filter("doc_id IS NOT NULL").mapInArrow(search, "query long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query (see ``RANKED``), fewer if fewer score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  A query's score
    sums its distinct terms: rare terms weigh more, repeats count ever less, and long documents
    need more of them.  Equal scores rank by ``doc_id``.

    Every row of ``queries`` is a query of its own, also if its ``item_id`` is null or repeated.  Null texts
    and texts without terms find nothing and aren't found.  Repeated documents each take a rank.
    Documents without ``doc_id`` count in the statistics but can't be named.  Empty tables give no rows.
    Only ``doc_id``, ``item_id`` and the texts are read.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranked = [rank_block(narrow, ids, terms, k) for ids, terms in query_blocks(queries)]
    return reduce(DataFrame.unionByName, ranked) if ranked else docs.sparkSession.createDataFrame([], RANKED)


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, BENCHMARK))

"""Ranked search against SQL over all pairs, and odd texts."""

import os

import numpy as np
import pytest

from postmart.llm import lexical_search
from postmart.llm.lexical_search import RANKED_DOCUMENTS_SQL, run_lexical_search, search
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_equal_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(run_lexical_search(spark, tables), duck(tables), RANKED_DOCUMENTS_SQL)


def test_blocks_and_long_queries_rank_alike(spark, odd, monkeypatch, tmp_path):
    """More than 64 terms need several words of mask; small blocks take several passes."""
    long = " ".join(f"t{n}" for n in range(150))
    rows = [(n, " ".join(f"t{k}" for k in range(0, 150, n)), "x") for n in range(1, 120)]
    docs = odd.unionByName(spark.createDataFrame(rows, odd.schema))
    queries = spark.createDataFrame([(1, long), (2, "word one Two"), (3, None), (4, "?!"), (None, "été"), (2, "LONG tail")], "item_id long, text string")
    docs = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs.write.parquet(f"{tmp_path}/documents.parquet/all")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet/all")
    whole = sorted(map(tuple, search(docs, queries, 50).collect()), key=str)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", 300)
    assert sorted(map(tuple, search(docs, queries, 50).collect()), key=str) == whole
    assert {row[0] for row in whole} == {1, 2, None}
    assert [row[1] for row in sorted(r for r in whole if r[0] == 1)] == list(range(1, 51))


def test_repeated_rows_missing_ids_and_empty_tables(spark, odd, empty):
    queries = spark.createDataFrame([(1, "word"), (1, "word")], "item_id long, text string")
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in search(odd, queries).collect()) == [
        (1, rank, doc_id) for rank, doc_id in ((1, 6), (2, 7), (3, 7)) for _ in range(2)
    ]
    assert search(empty, queries).collect() == []
    assert search(odd, queries.limit(0)).collect() == []


def test_length_factor_of_very_large_collections_is_exact():
    n = np.array([1, 10**9], np.int64)
    assert lexical_search._length_factor(n, 10**12, 3 * 10**14).tolist() == [50, 50 + 50 * 10**21 // (3 * 10**14)]

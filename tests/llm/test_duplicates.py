"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from postmart.llm.components import connected_components
from postmart.llm.decontamination import find_contamination
from postmart.llm.near_duplicates import classes, possible_matches
from postmart.llm.repeated_passages import _smallest, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["odd", "sf0.001"])
def docs(request, spark, odd, data_root):
    return odd if request.param == "odd" else spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def _classes(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[at : at + size]) for at in range(max(len(words) - size + 1, min(len(words), 1)))})
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if one == old else one for one in label]
    members = defaultdict(list)
    for at, one in enumerate(label):
        members[one].append(rows[at][0])
    name = {one: min((i for i in ids if i is not None), default=None) for one, ids in members.items()}
    return Counter((rows[at][0], len(sets[at]), name[label[at]]) for at in range(len(rows)))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_classes_equal_brute_force(docs, size, percent):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = Counter(tuple(r)[:3] for r in classes(docs, size, percent).collect())
    assert got == _classes(rows, size, percent)


def test_near_copies_of_one_text_form_one_class(spark):
    base = [f"w{n}" for n in range(300)]
    rows = [(n, " ".join(base[:n] + ["changed"] + base[n + 1 :])) for n in range(250)]
    got = classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_near_duplicate_stage_with_repeated_and_missing_ids(spark):
    text, other = (" ".join(f"{word}{n}" for n in range(40)) for word in "ab")
    rows = [(1, text, "x"), (1, text, "x"), (None, text + " end", "x"), (1, other, "x"), (2, other, "x"), (None, "alone", "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:5] for r in kept.collect()) == ["", "a0 a1", "alone", "b0 b1"]


def test_bit_filter_keeps_every_match_and_drops_most_others(spark):
    ids = spark.range(20_000).selectExpr("IF(id = 0, NULL, id) AS doc_id", "'t' AS text")
    wanted = ids.filter("doc_id IS NULL OR doc_id % 10 = 3")
    got = [r.doc_id for r in possible_matches(ids, wanted, "doc_id").collect()]
    assert len(got) == len(set(got)) < 2_100
    assert {None, *range(3, 20_000, 10)} <= set(got)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)} | {n: 200 for n in (200, 201, 202)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_equal_brute_force(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    last = 1 << 63
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (doc_id, _), found in zip(rows, words, strict=True):
        for at in range(len(found) - 12):
            key = tuple(found[at : at + 13])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    want = Counter()
    for (doc_id, _), found in zip(rows, words, strict=True):
        keep = [True] * len(found)
        for at in range(len(found) - 12):
            if first[tuple(found[at : at + 13])] < (last if doc_id is None else doc_id):
                keep[at : at + 13] = [False] * 13
        want[doc_id, len(found), len(found) - sum(keep), " ".join(w for w, k in zip(found, keep, strict=True) if k)] += 1
    assert Counter(tuple(r) for r in remove_repeated_passages(docs).collect()) == want


def test_windows_that_share_one_of_two_hashes_stay_apart():
    windows, checks = np.array([5, 5, 3, 5, 5], np.uint64), np.array([1, 2, 1, 1, 2], np.uint64)
    places, smallest, which = _smallest(windows, checks, np.array([9, 4, 7, 8, 6]))
    assert sorted(zip(windows[places].tolist(), checks[places].tolist(), smallest.tolist(), strict=True)) == [(3, 1, 7), (5, 1, 8), (5, 2, 4)]
    assert smallest[which].tolist() == [8, 4, 7, 8, 4]


def test_benchmark_items_are_found_even_if_edited(spark, odd, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions under a pale winter moon near town"
    edited = item.replace("quietly", "loudly").replace("town", "Towns")
    half = " ".join(item.split()[:9])
    benchmark = spark.createDataFrame([(5, item), (4, item), (6, "too short"), (7, None)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Before it. {item.upper()}! After it."), (2, f"x {item} y {item}"), (3, f"{half} and something else entirely, as it happens"),
         (4, item + " " + edited), (5, None), (None, item), (6, "too short")],
        "doc_id long, text string",
    )
    got = {r.doc_id: (r.item_id, r.start_word, r.similarity) for r in find_contamination(docs, benchmark).collect()}
    assert got == {1: (4, 2, 1.0), 2: (4, 1, 1.0), 4: (4, 0, 1.0)}
    assert find_contamination(odd, benchmark).count() == 0
    assert find_contamination(empty, benchmark).count() == 0
    unnamed = spark.createDataFrame([(None, item), (None, " ".join(f"other{n}" for n in range(9)))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_contamination(docs, unnamed).collect()) == [(1, None), (2, None), (4, None)]
    long = " ".join(f"term{n}" for n in range(60))
    near = long.replace("term30 ", "")
    found = find_contamination(spark.createDataFrame([(1, f"a b {near} c d")], "doc_id long, text string"), spark.createDataFrame([(1, long)], "item_id long, text string"))
    assert 0.8 <= found.first().similarity < 1


def _shingles(words):
    return {tuple(words[at : at + 5]): sum(map(len, words[at : at + 5])) for at in range(len(words) - 4)}


def test_recall_of_edited_items_against_all_windows(spark, data_root):
    """Copies with up to four words in a hundred changed, against every window of every document."""
    dice = random.Random(11)
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "benchmark.parquet")).collect()
    items = {r.item_id: words for r in rows if len(words := re.findall(r"[^\W_]+", r.text.lower())) >= 5}
    docs = {}
    for doc_id in range(600):
        copy = list(dice.choice(list(items.values())))
        for _ in range(dice.randrange(len(copy) // 25 + 2)):
            copy[dice.randrange(len(copy))] = f"new{dice.randrange(99)}"
        docs[doc_id] = [f"w{dice.randrange(500)}" for _ in range(dice.randrange(20))] + copy + ["end"] * dice.randrange(9)
    want = set()
    for doc_id, words in docs.items():
        for item_id, item in items.items():
            weights = _shingles(item)
            for at in range(max(len(words) - len(item), 0) + 1):
                window = _shingles(words[at : at + len(item)])
                common = sum(weights[one] for one in window.keys() & weights.keys())
                if common and common >= 0.8 * (sum(window.values()) + sum(weights.values()) - common):
                    want.add((doc_id, item_id))
    found = find_contamination(
        spark.createDataFrame([(n, " ".join(words)) for n, words in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string"),
    )
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= want and len(want) > 200
    assert len(got) >= 0.95 * len(want)

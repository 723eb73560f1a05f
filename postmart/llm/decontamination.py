"""Find benchmark items in documents, even slightly edited ones.

The comparison is between windows of a document as long as an item and the items themselves:

1. Windows are laid where a document shares a five-word shingle with an item, aligned on that
   shingle.  Texts without a common shingle have similarity 0, so nothing is lost.
2. Windows and items get a SimHash fingerprint, cut into blocks.  Two fingerprints within the radius agree
   on some block but for a few bits, so items are entered under all block values that differ so little,
   and a window finds them under its own.  Whichever items a window meets there are its candidates.
3. Candidates within the radius are confirmed by their exact weighted similarity: the weight of
   the shingles in both over the weight of those in either.  A shingle weighs its letters.

Everything is computed by Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.line_cleaning import let
from postmart.llm.near_duplicates import possible_matches
from postmart.llm.tables import BENCHMARK, read_documents, stored
from postmart.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Blocks of a 64-bit fingerprint, and bits in which an item's and a window's block may differ.
BLOCKS = 4
BLOCK_ERRORS = 3
#: Fingerprint distance within which all pairs meet.  At the least similarity the distance is 10 on
#: average, and beyond this about once in 30 times; closer copies lie far within.
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1

#: Enough for the letters of any text.
_WEIGHT_BITS = 31


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _starts(tokens: Column) -> Column:
    """First word of every shingle; none if there are too few words."""
    last = F.size(tokens) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _anchor(tokens: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(tokens, at + shift) for shift in range(SHINGLE_WORDS)))


def weighted_shingles(tokens: Column) -> Column:
    """Distinct shingles as hashes whose lowest bits hold the weight."""
    top = -(1 << _WEIGHT_BITS)

    def shingle(at: Column) -> Column:
        letters = sum((F.length(F.get(tokens, at + shift)) for shift in range(SHINGLE_WORDS)), F.lit(0))
        return _anchor(tokens, at).bitwiseAND(F.lit(top)).bitwiseOR(letters.cast("long"))

    return F.array_distinct(F.transform(_starts(tokens), shingle))


def _weight(shingle: Column) -> Column:
    return shingle.bitwiseAND(F.lit((1 << _WEIGHT_BITS) - 1))


def total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, one: total + _weight(one))


def fingerprint(shingles: Column) -> Column:
    """SimHash: bit k is set if the shingles whose hash has bit k weigh more than the others."""
    marks = F.transform(shingles, lambda one: F.struct(F.xxhash64(one).alias("hash"), _weight(one).alias("weight")))

    def bits(marked: Column) -> Column:
        def vote(bit: Column) -> Column:
            return F.aggregate(marked, F.lit(0).cast("long"), lambda total, one: total + F.when(
                F.getbit(one["hash"], bit) == 1, one["weight"]).otherwise(-one["weight"]))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
            lambda found, bit: found.bitwiseOR(F.when(vote(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))),
        )

    return let(marks, bits)


def blocks(print_: Column) -> Column:
    """The fingerprint's blocks, each with its number in the bits above."""
    size = 64 // BLOCKS
    return F.array(*(
        F.shiftrightunsigned(print_, size * number).bitwiseAND(F.lit((1 << size) - 1)).bitwiseOR(F.lit(number << size))
        for number in range(BLOCKS)
    ))


def near_blocks(print_: Column) -> Column:
    """All blocks that differ from the fingerprint's in ``BLOCK_ERRORS`` bits at most."""
    changes = [sum(1 << bit for bit in bits) for count in range(BLOCK_ERRORS + 1) for bits in combinations(range(64 // BLOCKS), count)]
    return F.flatten(F.transform(blocks(print_), lambda block: F.transform(F.lit(changes), lambda change: block.bitwiseXOR(change.cast("long")))))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item, with similarity 0.8 or more.

    One row per document and distinct item text: ``doc_id``, ``item_id`` (the smallest id with
    that text, null if it has none), ``start_word`` (where the best window begins) and ``similarity``.  Items with fewer
    than five words are too short to recognise and are left out, as are null texts.  Rows
    without ``doc_id`` can't be named and are left out.  Rows that share a ``doc_id`` count as
    one document.  Only the ids and texts are read.
    """
    items = (
        benchmark.select("item_id", words(F.col("text")).alias("item_words"))
        .filter(F.size("item_words") >= SHINGLE_WORDS)
        .groupBy("item_words").agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("item_words"))  # ids may be missing or shared
    )
    anchors = items.select("item", F.size("item_words").alias("size"), F.posexplode(
        F.transform(_starts(F.col("item_words")), lambda at: _anchor(F.col("item_words"), at))
    ).alias("offset", "anchor"))
    named = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    shared = stored(
        named.select("doc_id", F.posexplode(
            let(words(F.col("text")), lambda found: F.transform(_starts(found), lambda at: _anchor(found, at)))
        ).alias("at", "anchor"))
        .join(anchors, "anchor")
        .select("doc_id", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("size", "start")).alias("places")),
        "benchmark-windows",
    )
    # Few documents share a shingle with an item, so few texts need to travel.
    texts = possible_matches(named.select("doc_id", "text"), shared, "doc_id")
    windows = (
        shared.join(texts, "doc_id")
        .select("doc_id", let(words(F.col("text")), lambda found: F.transform("places", lambda place: F.struct(
            place["start"].alias("start"),
            weighted_shingles(F.slice(found, place["start"] + 1, place["size"])).alias("shingles"),
        ))).alias("places"))
        .select("doc_id", F.explode("places").alias("place"))
        .select("doc_id", "place.start", "place.shingles", fingerprint(F.col("place.shingles")).alias("print"))
        .select("*", F.explode(blocks(F.col("print"))).alias("block"))
    )
    known = (
        items.select("item", "item_id", weighted_shingles(F.col("item_words")).alias("item_shingles"))
        .select("*", fingerprint(F.col("item_shingles")).alias("item_print"))
    )
    entered = known.select("item", "item_print", F.explode(near_blocks(F.col("item_print"))).alias("block"))
    near = (
        windows.join(entered, "block")
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "start", "shingles", "item").join(known, "item")
    )
    common = total_weight(F.array_intersect("shingles", "item_shingles"))
    either = total_weight(F.col("shingles")) + total_weight(F.col("item_shingles")) - common
    return (
        near.select("doc_id", "item", "item_id", F.col("start").alias("start_word"), (common / either).alias("similarity"))
        .filter(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("doc_id", "item", "item_id")
        .agg(F.max_by("start_word", F.struct("similarity", -F.col("start_word"))).alias("start_word"), F.max("similarity").alias("similarity"))
        .drop("item")
    )


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all benchmark items in all documents."""
    return find_contamination(read_documents(spark, tables_dir), read_table(spark, tables_dir, BENCHMARK))

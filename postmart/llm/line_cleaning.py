"""Line-first cleaning: judge lines, drop the bad ones, then judge what is left.

A line is dropped if it is navigation, boilerplate, shouting, symbol noise, or a short
fragment without closing punctuation.  A document is rejected if it fails the basic counts
(too short, or mostly repeated) or loses too much of its text with the dropped lines.

Everything is computed inside each row by Spark's own functions, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.tables import SPACE, read_documents

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
FEWEST_WORDS = 50
#: Percent of words in repeated three-word windows above which a document fails.
MOST_REPEATED = 50
#: Share of a document's word characters that dropped lines may take.
MOST_LOST = 0.5

#: Phrases of page furniture and legal boilerplate, matched in lower case.
BOILERPLATE = (
    r"\b(?:cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|sign (?:up|in) (?:now|here|to)|"
    r"subscribe to our|enable javascript|skip to (?:main )?content|lorem ipsum|click here|licensed under the)"
)
#: Characters that end a sentence, and those that may follow them.
SENTENCE_ENDS = ".!?…。！？:;"
CLOSERS = WHITE + "\"'”’»)]"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: runs without whitespace.  Null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def _visible_length(text: Column) -> Column:
    return F.length(F.translate(text, WHITE, ""))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(tokens: Column) -> Column:
    """Words covered by three-word windows that occur twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda at: F.struct(F.xxhash64(F.get(tokens, at), F.get(tokens, at + 1), F.get(tokens, at + 2)).alias("hash"), at.alias("at")),
    )

    def repeated(ordered: Column) -> Column:
        # Beyond the ends there is no neighbour: the comparison is null, which counts as false.
        again = F.filter(ordered, lambda one, at: (
            (one["hash"] == F.get(ordered, at + 1)["hash"]) | (one["hash"] == F.get(ordered, at - 1)["hash"])
        ))
        return F.sort_array(F.transform(again, lambda one: one["at"]))

    covered = let(
        let(F.sort_array(windows), repeated),
        lambda places: F.aggregate(
            F.transform(places, lambda place, at: F.least(F.lit(3), F.coalesce(F.get(places, at + 1) - place, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, part: total + part,
        ),
    )
    return F.when(F.size(tokens) >= 3, covered).otherwise(F.lit(0).cast("long"))


def bad_line(line: Column) -> Column:
    """Whether a line with at least one word fails a rule."""
    lower = F.lower(line)
    last = F.substring(F.rtrim(line, F.lit(CLOSERS)), -1, 1)
    return let(_visible_length(line), lambda size: (
        (_count_of(line, SYMBOLS) * 5 > size)
        | (_count_of(line, "|") * 20 > size)
        | ((size < 25) & ((last == "") | (F.instr(F.lit(SENTENCE_ENDS), last) == 0)))
        | ((size >= 10) & (F.upper(line) == line) & (lower != line))
        | lower.rlike(BOILERPLATE)
    ))


def measure(text: Column) -> Column:
    """All counts of a text as one struct, plus ``lines`` (with a word) and ``good_lines``."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: _visible_length(line) > 0)
    return F.struct(
        let(words(text), lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"), _repeated_words(found).alias("n_repeat_words")
        )).alias("tokens"),
        _visible_length(full).cast("long").alias("word_chars"),
        _count_of(full, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.filter(found, lambda line: ~bad_line(line)).alias("good"),
        )).alias("lines"),
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge every document and clean its lines.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and ``cleaned`` (the text of the
    lines that passed).  A null text counts as empty, and an empty text fails.  Repeated rows
    are each judged; columns other than ``doc_id`` and ``text`` are not read.
    """
    found = docs.select("doc_id", let(measure(F.col("text").cast("string")), lambda m: m).alias("m"))
    counted = found.select(
        "doc_id", F.col("m.tokens.n_words"), F.col("m.word_chars"), F.col("m.n_symbols"),
        F.col("m.lines.n_dup_lines"), F.col("m.tokens.n_repeat_words"),
        F.array_join("m.lines.good", "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = _visible_length(F.col("cleaned")) >= (1 - MOST_LOST) * F.col("word_chars")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "cleaned",
    )


def run_line_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents; the cleaned texts are left out of the result."""
    return clean_lines(read_documents(spark, tables_dir)).drop("cleaned")

"""Language identification with word-first backoff.

The model holds, per language, the log frequency of known words and of character n-grams.
A known word scores by its word frequencies.  An unseen word falls back to its character
n-grams, longest first: the first length with a known n-gram decides.  A text's language is
the one with the highest sum over its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.tables import id_remainder, read_documents, with_python
from postmart.llm.word_hashes import slices

#: The model is fitted on at most this many labelled texts per language.
TEXTS_PER_LANGUAGE = 2000
LONGEST_GRAM = 5
UNDETERMINED = "und"
CACHED_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")
PREDICTIONS = "lang_pred string, score double"


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts[lang].update(_WORD.findall(text.lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        if rows:
            langs, words, numbers = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(numbers, pa.int64())],
                names=["lang", "word", "n"],
            )


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each key in each language."""
    totals = sum(counts.values(), np.zeros(languages)) + 0.1 * len(counts) + 1
    return {key: np.log((n + 0.1) / totals) for key, n in counts.items()}


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Uses a stable sample of ``texts_per_language`` texts of each language, so the word
    counts that reach the driver are bounded whatever the size of the table.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], {}, {})
    share = F.create_map(*(F.lit(x) for row in sizes for x in (row["lang"], min(1.0, texts_per_language / row["count"]))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    counts = (
        with_python(known.filter(place < share[F.col("lang")]))
        .mapInArrow(_word_counts, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    languages = sorted(row["lang"] for row in sizes)
    words: dict[str, np.ndarray] = {}
    grams: dict[str, np.ndarray] = {}
    for lang, word, n in counts.select("lang", "word", "n").toPandas().itertuples(index=False):
        place = languages.index(lang)
        words.setdefault(word, np.zeros(len(languages)))[place] = n
        for gram in _grams(word, range(1, LONGEST_GRAM + 1)):
            grams.setdefault(gram, np.zeros(len(languages)))[place] += n
    return LanguageModel(languages, _log_frequencies(words, len(languages)), _log_frequencies(grams, len(languages)))


def _grams(word: str, sizes: range) -> Iterator[str]:
    framed = f"^{word}$"
    for size in sizes:
        for at in range(len(framed) - size + 1):
            yield framed[at : at + size]


class Scorer:
    """Scores words with a model, remembering the unseen words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._unseen: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        """Per language, the log score of one word."""
        known = self.model.words.get(word)
        if known is not None:
            return known
        score = self._unseen.get(word)
        if score is None:
            if len(self._unseen) > CACHED_WORDS:
                self._unseen.clear()
            score = self._unseen[word] = self._backoff(word)
        return score

    def _backoff(self, word: str) -> np.ndarray:
        grams = self.model.grams
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [score for gram in _grams(word, range(size, size + 1)) if (score := grams.get(gram)) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.model.languages))

    def text(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a text, and its probability among the languages."""
        if not text or not self.model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        for word, n in Counter(_WORD.findall(text.lower())).items():
            total += n * self.word(word)
        best = int(total.argmax())
        return self.model.languages[best], 1 / math.fsum(np.exp(total - total[best]).tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Ties go to the first
    language by name.  Repeated rows are each predicted; nothing but ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: dict[int, Scorer] = {}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorers.setdefault(0, Scorer(shared.value))
        for batch in batches:
            for part in slices(batch):
                found = [scorer.text(text) for text in part.column("text").to_pylist()]
                langs, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return with_python(narrow).mapInArrow(predict, f"doc_id long, {PREDICTIONS}")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from three quarters of the documents and predict all of them.

    ``held_out`` marks the quarter (by id) that the model has not seen.  A document
    without an id is neither held out nor learned from.
    """
    docs = read_documents(spark, tables_dir)
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit(docs.filter(~held_out))
    return identify(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )

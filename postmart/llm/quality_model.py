"""Document quality learned from pairwise preferences (Bradley-Terry).

A document's raw score is a weighted sum of text features.  The weights maximise the
likelihood that, of a good and a bad document, the good one scores higher: the logistic loss on
the difference of their features.  The threshold is a quantile of the raw scores of the
training documents, placed where the share of bad ones says it should be.  Reported scores are
scaled so that the threshold is always ``THRESHOLD``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.tables import LABELS, id_remainder, read_documents, stored, with_python
from postmart.llm.word_hashes import hash_windows, hash_words, slices, text_bytes
from postmart.tables import read_table

#: While fitting, pairs are weighed by scores in steps of this width.
STEP = 0.1
#: The threshold is looked for between scores in steps of this width.
FINE_STEP = 0.01
#: Steps on each side of zero at most.
OUTERMOST = 2000
#: Documents that score below this are predicted to be bad.
THRESHOLD = 0.3

_KINDS = np.zeros((5, 256), np.float32)
_KINDS[0, list(b"#*$%&<>|{}[]\\^~=+_@/")] = 1
_KINDS[1, 65:91] = 1
_KINDS[2, 48:58] = 1
_KINDS[3, list(b"!?")] = 1
_KINDS[4, 10] = 1
FEATURES = (
    "symbols", "capitals", "digits", "exclamations", "line_breaks",
    "repeated_word", "repeated_window", "distinct_words", "word_length", "words", "few_words",
)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text; an empty or null text has all zeros but the last."""
    raw, offsets = text_bytes(column)
    rows = len(column)
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    out = np.zeros((rows, len(FEATURES)))
    words, bounds = hash_words(column, lower=True)
    counts = np.diff(bounds)
    per_word = np.maximum(counts, 1)
    if len(filled):
        for kind, table in enumerate(_KINDS):
            out[filled, kind] = np.add.reduceat(table[raw], offsets[filled], dtype=np.float64)
    out[:, [0, 3]] /= per_word[:, None]
    out[:, [1, 2, 4]] /= np.maximum(sizes, 1)[:, None]
    row = np.repeat(np.arange(rows), counts)
    out[:, 5] = _per_row(row[1:], (words[1:] == words[:-1]) & (row[1:] == row[:-1]), rows) / per_word
    windows = hash_windows(words, 3)
    inside = row[: len(windows)] == row[2:]
    out[:, 6] = _repeats(windows[inside], row[: len(windows)][inside], rows) / per_word
    out[:, 7] = 1 - _repeats(words, row, rows) / per_word
    out[:, 8] = np.minimum(sizes / per_word, 20) / 10
    out[:, 9] = np.log1p(counts) / 10
    out[:, 10] = counts < 3
    return np.minimum(out, 3)


def _per_row(row: np.ndarray, flags: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row[flags], minlength=rows)


def _repeats(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Per row, how many of its hashes it holds already."""
    keyed = hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keyed, kind="stable")
    ordered = keyed[order]
    return _per_row(row[order][1:], ordered[1:] == ordered[:-1], rows)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; at the cut the score is ``THRESHOLD``."""
        raw = ((features - self.centre) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + math.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _steps(rows: DataFrame, model: QualityModel, products: bool) -> pd.DataFrame:
    """Documents summed by their label and their raw score in steps; a bounded number of rows, whatever the input.

    With ``products`` the steps are ``STEP`` wide and have the sums of the scaled features and of their products.
    Otherwise they are ``FINE_STEP`` wide, over both labels, and have the lowest and highest score.
    """
    width = len(FEATURES)
    pairs = np.triu_indices(width)
    names = [f"s{at}" for at in range(width + len(pairs[0]))] if products else ["low", "high"]
    step = STEP if products else FINE_STEP

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            features = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            scaled = (features - model.centre) / model.scale
            score = scaled @ model.weights
            quality = batch.column("quality").to_numpy(zero_copy_only=False).astype(np.int64) if products else np.zeros(len(score), np.int64)
            # Scores beyond the outermost steps are summed there.
            place = np.clip(np.floor(score / step), -OUTERMOST, OUTERMOST).astype(np.int64) * 2 + quality
            order = np.argsort(place, kind="stable")
            found, first, count = np.unique(place[order], return_index=True, return_counts=True)
            if products:
                values = np.hstack([scaled, scaled[:, pairs[0]] * scaled[:, pairs[1]]])[order]
                sums = list(np.add.reduceat(values, first).T)
            else:
                sums = [np.minimum.reduceat(score[order], first), np.maximum.reduceat(score[order], first)]
            columns = [found % 2, found // 2, count.astype(np.int64), *sums]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["quality", "step", "n", *names])

    schema = ", ".join(["quality long", "step long", "n long", *(f"{name} double" for name in names)])
    merged = [F.sum(name).alias(name) for name in names] if products else [F.min("low").alias("low"), F.max("high").alias("high")]
    parts = with_python(rows).mapInArrow(summed, schema)
    return parts.groupBy("quality", "step").agg(F.sum("n").alias("n"), *merged).toPandas().sort_values(["step", "quality"])


def _square(sums: np.ndarray) -> np.ndarray:
    """The symmetric matrix whose upper half is given."""
    out = np.zeros((len(FEATURES), len(FEATURES)))
    out[np.triu_indices(len(FEATURES))] = sums
    return out + np.triu(out, 1).T


def _newton_step(steps: pd.DataFrame, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The change of the weights that all pairs of a good and a bad document ask for.

    Documents of one step share its mean score when pairs are weighed, so every pair counts without being listed.
    """
    width = len(FEATURES)
    good, bad = (steps[steps["quality"] == q].drop(columns=["quality", "step"]).to_numpy(float) for q in (1, 0))
    (n, x, xx), (m, y, yy) = ((part[:, 0], part[:, 1 : width + 1], part[:, width + 1 :]) for part in (good, bad))
    doubt = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - (y @ weights / m), -30, 30)))
    total = n.sum() * m.sum()
    gradient = ((doubt @ m) @ x - (n @ doubt) @ y) / total - penalty * weights
    slope = doubt * (1 - doubt)
    crossed = x.T @ slope @ y
    curvature = (_square((slope @ m) @ xx + (n @ slope) @ yy) - crossed - crossed.T) / total
    return np.linalg.solve(curvature + penalty * np.eye(width), gradient)


def _cut(steps: pd.DataFrame, bad: int) -> float:
    """The middle of the widest gap near the quantile that leaves ``bad`` documents below, so that ties don't matter."""
    low, high, through = steps["low"].to_numpy(), steps["high"].to_numpy(), steps["n"].cumsum().to_numpy()
    if len(steps) == 1:
        return float(low[0] + high[0]) / 2
    away = np.abs(through[:-1] - bad)
    near = np.flatnonzero(away <= max(through[-1] // 50, away.min()))
    best = near[(low[1:] - high[:-1])[near].argmax()]
    return float(high[best] + low[best + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Learn from all texts of ``docs`` that have a ``quality`` in ``labels`` (1 good, 0 bad), by Newton's method.

    Both are matched by ``doc_id``; other labels are left out.  Each text is reduced to one short row of
    features first, so texts are not shuffled.  All pairs of a good and a bad document count, and the
    threshold is placed among the scores of all of them.  The driver gets sums by steps of the score only.
    """
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    described = with_python(docs).select("doc_id", _features(F.col("text")).alias("features"))
    rows = stored(described.join(known, "doc_id").select("quality", "features"), "quality-features")
    width = len(FEATURES)
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    whole = _steps(rows, model, products=True).groupby("quality").sum()
    counts = whole["n"].to_dict() if len(whole) else {}
    if len(counts) < 2:
        model.cut = 10.0 if 0 in counts else -10.0
        return model
    sums = whole.drop(columns="step").sum().to_numpy(float) / sum(counts.values())
    model.centre = sums[1 : width + 1]
    spread = np.diag(_square(sums[width + 1 :])) - model.centre**2
    model.scale = np.sqrt(np.maximum(spread, 0)) + 1e-3
    for _ in range(25):
        change = _newton_step(_steps(rows, model, products=True), model.weights, penalty)
        model.weights = model.weights + change
        if np.abs(change).max() < 1e-3 * max(1.0, np.abs(model.weights).max()):
            break
    model.cut = _cut(_steps(rows, model, products=False), counts[0])
    return model


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        found = [row for part in slices(batch) for row in text_features(part.column("text"))]
        return pd.Series(found, dtype=object)

    return describe(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column, 0 to 1.  Null and empty texts get the score of an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        found = [model.score(text_features(part.column("text"))) for part in slices(batch)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score(text)


def fit_from_tables(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fit on the labelled documents, leaving out one fifth of the ids for evaluation."""
    labels = read_table(spark, tables_dir, LABELS).select("doc_id", "quality")
    learned = labels.filter(id_remainder(F.col("doc_id"), 5) != 0)
    return fit(read_documents(spark, tables_dir), learned)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document ``doc_id``, ``score`` and ``predicted`` (1 if the score reaches the threshold).

    Only the text is looked at.  Repeated rows each get their score, an empty table gives none.
    """
    scored = with_python(docs).select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_quality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents.  ``held_out`` marks the fifth (by id) that is never learned from."""
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_documents(read_documents(spark, tables_dir), fit_from_tables(spark, tables_dir))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

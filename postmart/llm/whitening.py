"""Whiten embeddings: turn them onto uncorrelated axes of variance one.

1. Entries become integers on a fixed grid, so their sums are exact in any order of rows.
2. Every task centres its vectors by the exact mean and adds up their products; the sums give the
   covariance.  Only this table, as wide and high as a vector is long, reaches the driver.
3. The covariance is factored into a triangular matrix and its transpose, taking the largest
   remaining variance first (pivoted Cholesky).
4. Pairs of the factor's columns are rotated until all are at right angles (one-sided Jacobi).  Then
   their squared lengths are the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.tables import with_python
from postmart.tables import read_table

EMBEDDINGS = "embeddings"

#: An entry c becomes floor(GRID * c) + SHIFT.
GRID = 1024
SHIFT = 100_000
#: Entries beyond this count as not finite, so that sums of integers can't overflow.
LARGEST_ENTRY = 1e6
#: Vectors multiplied at a time, which bounds a task's memory.
BLOCK_ROWS = 4096

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """A fitted transformation; eigenvalues fall, and only those above zero are kept."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # one column each
    total_variance: float
    identity_error: float


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can take part.

    Left out are null and empty vectors, those with an entry that is null or not finite, and those
    that aren't as long as most others (the longer length, if two are as frequent).
    """
    clean = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).filter(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) <= LARGEST_ENTRY)) & (F.size("embedding") > 0))
    lengths = clean.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return clean.filter(F.size("embedding") == (usual["length"] if usual else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid values of usable vectors, a bounded number at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield part.column("vec_id"), np.floor(GRID * entries).astype(np.int64).reshape(part.num_rows, -1) + SHIFT


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F of a covariance with F F' = matrix, with a column for each independent direction."""
    rest, columns = matrix.copy(), []
    smallest = len(matrix) * np.finfo(float).eps * max(np.diag(matrix).max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), -1)


def _rounds(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of columns, in rounds in which every column occurs once at most."""
    circle = np.arange(count + count % 2)
    for _ in range(len(circle) - 1):
        left, right = circle[: len(circle) // 2], circle[::-1][: len(circle) // 2]
        real = (left < count) & (right < count)
        yield left[real], right[real]
        circle = np.concatenate([circle[:1], circle[-1:], circle[1:-1]])


def rotate_apart(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles; F F' stays the same."""
    rows = factor.T.copy()
    for _ in range(sweeps):
        worst = 0.0
        for left, right in _rounds(len(rows)):
            a, b = rows[left], rows[right]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max(initial=0))
            slope = (bb - aa) / (2 * np.where(ab == 0, 1, ab))
            tangent = np.where(ab == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))[:, None]
            c = 1 / np.hypot(1, tangent)
            rows[left], rows[right] = c * (a - tangent * b), c * (tangent * a + b)
        if worst <= len(rows) * np.finfo(float).eps:
            break
    return rows.T


def fit(vectors: DataFrame) -> Whitening | None:
    """Fit on all usable vectors (see :func:`usable`); None if there are none."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, np.int64)
        for _, values in _blocks(batches):
            count, sums = count + len(values), (sums if count else 0) + values.sum(0)
        yield pa.record_batch({"place": np.arange(len(sums), dtype=np.int32), "total": sums, "n": np.full(len(sums), count)})

    added = with_python(vectors).mapInArrow(totals, "place int, total long, n long")
    found = added.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas().sort_values("place")
    if not len(found):
        return None
    count, sums = int(found["n"].iloc[0]), found["total"].to_numpy(np.int64)
    width = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for _, values in _blocks(batches):
            centred = (count * values - sums) / count
            scatter += centred.T @ centred
        upper = np.triu_indices(width)
        yield pa.record_batch({"place": (upper[0] * width + upper[1]).astype(np.int64), "total": scatter[upper]})

    cells = vectors.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    covariance = np.zeros((width, width))
    covariance.flat[cells["place"].to_numpy()] = cells["total"].to_numpy() / count
    covariance = np.triu(covariance) + np.triu(covariance, 1).T

    rotated = rotate_apart(pivoted_cholesky(covariance))
    eigenvalues = (rotated**2).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")
    eigenvalues, components = eigenvalues[order], rotated[:, order] / np.sqrt(eigenvalues[order])
    scaled = components / np.sqrt(eigenvalues)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(eigenvalues))).max(initial=0)
    return Whitening(count, sums, eigenvalues, components, float(np.trace(covariance)), float(error))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened values of every usable vector, a row for each of the first components (see ``WHITENED``).

    ``deviation`` is the exact squared distance from the mean on the grid, times the squared number of
    vectors; it is null where it exceeds a long.  ``explained`` is the component's share of the variance,
    ``identity_error`` how far the whitened covariance of all components is from the identity at most.

    Vectors that :func:`usable` leaves out give no rows.  Directions without variance have no component, so
    equal vectors alone, and an empty table, give no rows.  Repeated rows count as often as they
    occur, and a null ``vec_id`` stays null.  Other columns aren't read.
    """
    vectors = usable(embeddings)
    model = fit(vectors)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    kept = min(components, len(model.eigenvalues))
    scaled = model.components[:, :kept] / np.sqrt(model.eigenvalues[:kept])
    explained = model.eigenvalues[:kept] / model.total_variance

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _blocks(batches):
            apart = model.count * values - model.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            rows = np.repeat(np.arange(len(values)), kept)
            yield pa.record_batch({
                "vec_id": ids.take(pa.array(rows)),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(values)),
                "n": np.full(len(rows), model.count),
                "deviation": deviation.take(pa.array(rows)),
                "whitened": ((apart / model.count) @ scaled).ravel(),
                "explained": np.tile(explained, len(values)),
                "identity_error": np.full(len(rows), model.identity_error),
            })

    return vectors.mapInArrow(transform, WHITENED)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings onto their first eight components."""
    return whiten(read_table(spark, tables_dir, EMBEDDINGS))

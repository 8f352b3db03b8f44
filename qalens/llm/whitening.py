"""Whitening embeddings: uncorrelated components that vary by one.

Vectors are first put on an integer grid, so that counts, sums and distances
are exact. Every partition adds up its share of the centred scatter. The
scatter's pivoted Cholesky factor is rotated by one-sided Jacobi steps until
its columns stand at right angles: their squared lengths are then the
variances, their directions the components. Working on the factor instead of
the scatter itself keeps small variances accurate.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.vectors import WORD, is_sound, on_grid, peak
from qalens.session import work_dir

INDEPENDENT = 1e-12  # of its own variance must be left of a dimension that others don't explain
SWEEPS = 60
EXACT = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """What whitens a vector: the distinct vectors' number and exact sums, directions, variances and their total."""

    scale: int
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return [float(v) / self.total for v in self.variances]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Exactly ``n`` times how far each component lies from its mean."""
        if self.n * peak(vectors) + peak(self.sums) < WORD:
            return vectors.astype(np.int64) * self.n - self.sums.astype(np.int64)
        return vectors.astype(object) * self.n - self.sums

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.distances(vectors) / self.n).astype(np.float64)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of the squared distances; none where 64 bits don't hold it."""
        far = self.distances(vectors)
        if far.shape[1] * peak(far) ** 2 < WORD:
            return (far * far).sum(axis=1).tolist()
        exact = (far.astype(object) ** 2).sum(axis=1)
        return [int(v) if v < WORD else None for v in exact]


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``; the dimension with most variance left comes next, dependent ones add no column."""
    left, own = scatter.diagonal().copy(), scatter.diagonal()
    factor = np.zeros((len(scatter), 0))
    done = np.zeros(len(scatter), dtype=bool)
    while (free := ~done & (left > INDEPENDENT * own)).any():
        pivot = int(np.where(free, left, -1.0).argmax())
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[done] = 0.0
        column[pivot] = np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left = left - column**2
        done[pivot] = True
    return factor


def rotated(factor: np.ndarray) -> np.ndarray:
    """Turn pairs of columns until all stand at right angles; the product with the transpose stays the same.

    A round turns disjoint pairs at once; the rounds of a sweep bring every column together with every other one.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    size = columns.shape[1]
    seats = np.arange(size)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(size - 1):
            left, right = seats[: size // 2], seats[size // 2 :][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            lengths = np.sqrt(aa) * np.sqrt(bb)
            skewed = np.abs(ab) > 1e-16 * lengths
            worst = max(worst, float(np.max(np.abs(ab[skewed]) / lengths[skewed], initial=0.0)))
            slope = (bb - aa) / (2 * np.where(skewed, ab, 1.0))
            tangent = np.where(skewed, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < np.finfo(float).eps * len(factor):
            break
    return columns


def components_of(scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest variances of a covariance, falling, and their directions as columns; none that is zero."""
    columns = rotated(cholesky_factor(scatter))
    variances = (columns**2).sum(axis=0)
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > 0][:most]
    return variances[order], columns[:, order] / np.sqrt(variances[order])


def _whole(number: Column) -> Column:
    """A double rounded down; from 2^53 on all are whole."""
    return F.when(F.abs(number) < 2.0**53, F.floor(number).cast("double")).otherwise(number)


def fit(vectors: DataFrame, *, components: int = 4, scale: int = 256, vector_col: str = "embedding") -> tuple[Whitening | None, float]:
    """Learn the whitening from each distinct vector once, and measure it there.

    Components are rounded down to ``1 / scale``. Vectors that are null or
    hold a null, NaN or infinite component are left out; shorter ones are
    filled with zeros. Also returned is how far the covariance of the whitened
    vectors is from the identity at most. Without any variance there is
    nothing to whiten: no model, and no error. The driver holds one matrix of
    the vectors' width, no rows.
    """
    spark = vectors.sparkSession
    path = f"{work_dir(spark)}/distinct-vectors-{uuid.uuid4().hex}.parquet"
    vectors.where(is_sound(F.col(vector_col))).select(
        F.transform(vector_col, lambda v: _whole(v.cast("double") * scale)).alias("vector")).distinct().write.parquet(path)
    distinct = spark.read.schema("vector array<double>").parquet(path)
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return None, 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width, dtype=object)
        for batch in batches:
            grid = on_grid(batch.column(0), 1, width)
            exact = grid if len(grid) * peak(grid) < WORD else grid.astype(object)
            sums = sums + exact.sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), pa.array([Decimal(int(s)) for s in sums], EXACT)], ["place", "total"])

    totals = distinct.mapInArrow(add_up, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect()
    sums = np.array([int(t) for _, t in sorted(totals)], dtype=object)
    model = Whitening(1, n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    upper = np.triu_indices(width)

    def scatter_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = np.zeros((width, width))
        for batch in batches:
            centred = model.centred(on_grid(batch.column(0), 1, width))
            square += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(square[upper])], ["place", "value"])

    table = (distinct.mapInArrow(scatter_of, "place long, value double").groupBy("place")
             .agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    scatter = np.zeros((width, width))
    scatter[upper] = table["value"].to_numpy() / n
    scatter += np.triu(scatter, 1).T
    variances, directions = components_of(scatter, components)
    if not len(variances):
        return None, 0.0
    model = model._replace(directions=directions, variances=variances, total=float(np.trace(scatter)))
    white = distinct.select(whitened(F.col("vector"), model, spark).alias("w"))
    pairs = [(i, j) for i in range(len(variances)) for j in range(i + 1)]
    covariances = white.agg(*[F.covar_pop(F.col("w.values")[i], F.col("w.values")[j]) for i, j in pairs]).first()
    return model._replace(scale=scale), max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))


def whitened(vector: Column, model: Whitening, spark: SparkSession) -> Column:
    """A struct of the whitened ``values`` and the exact ``deviation``: ``n`` squared times the squared distance from the mean.

    Only for sound vectors. A deviation that 64 bits don't hold is null.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<values:array<double>,deviation:long>")
    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        used = shared.value
        for batch in batches:
            grid = on_grid(batch, used.scale, len(used.sums))
            values = pa.FixedSizeListArray.from_arrays(pa.array(used.whiten(grid).ravel()), len(used.variances))
            yield pa.StructArray.from_arrays(
                [values.cast(pa.list_(pa.float64())), pa.array(used.deviations(grid), pa.int64())], ["values", "deviation"])

    return whiten(vector)

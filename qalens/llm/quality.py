"""Scoring the quality of documents with a kernel model over their statistics.

A document is described by a few numbers. Random Fourier features turn them
into a space where a linear model acts like one with a Gaussian kernel. Its
normal equations are sums over documents, so every partition adds up its own
share. An isotonic curve then turns the model's output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.words import texts_of

FEATURES = 192  # random features
WIDTH = 2.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3  # per document
STEPS = 2000  # of the model's output, for calibration
_UPPER = re.compile(rb"[A-Z]")
_SMALL = bytes(range(97, 123))
_CAPITAL = bytes(range(65, 91))
_DIGIT = b"0123456789"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?!")
_ENDS = b".?!"


def statistics(text: bytes | None) -> list[float]:
    """What describes a text: length, letter case, symbols, digits, sentences, repeated words and lines."""
    text = text or b""
    size, words = max(1, len(text)), text.split()
    n = max(1, len(words))
    lines = [line for line in text.split(b"\n") if line]

    def share(letters: bytes) -> float:
        return (len(text) - len(text.translate(None, letters))) / size

    repeated = sum(map(bytes.__eq__, words[1:], words))
    return [
        np.log1p(len(words)), size / n / 10, share(_CAPITAL), share(_DIGIT), np.sqrt(share(_MARKS)), share(b"|"),
        share(b"!"), share(_ENDS), len(set(words)) / n, repeated / n, len(set(lines)) / max(1, len(lines)),
        np.log1p(size / max(1, len(lines))),
    ]


class Model(NamedTuple):
    """Centre and spread of the statistics, random waves, weights, and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(rows)), np.cos(scaled @ self.waves + self.phases)])

    def outputs_of(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.outputs_of(rows), self.outputs, self.chances)


def statistics_of(text: Column) -> Column:
    """The statistics of a text as an array; a null text counts as an empty one."""

    @F.arrow_udf("array<double>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([statistics(text) for text in texts_of(batch)], pa.list_(pa.float64()))

    return describe(text)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(examples: DataFrame, *, seed: int = 7) -> Model:
    """Learn from ``statistics`` and ``label`` (0 or 1); rows without a label are left out.

    Without any example every text scores 0.5.
    """
    examples = examples.where("label is not null and statistics is not null").select("statistics", F.col("label").cast("double"))
    size = len(statistics(b""))
    each = [F.col("statistics")[i] for i in range(size)]
    summary = examples.agg(F.count("*"), *[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    random = np.random.default_rng(seed)
    centre = np.array([v or 0.0 for v in summary[1 : size + 1]])
    spread = np.array([v or 1.0 for v in summary[size + 1 :]])
    model = Model(centre, spread, random.normal(size=(size, FEATURES)) / WIDTH,
                  random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not summary[0]:
        return model

    upper = np.triu_indices(FEATURES + 1)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if batch.num_rows:
                features = model.features(_rows(batch.column(0)))
                square += features.T @ features
                right += features.T @ batch.column(1).to_numpy()
        sums = np.concatenate([square[upper], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    table = examples.mapInArrow(equations, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(len(upper[0]) + FEATURES + 1)
    sums[table["place"].to_numpy()] = table["value"].to_numpy()
    square = np.zeros((FEATURES + 1, FEATURES + 1))
    square[upper] = sums[: len(upper[0])]
    square += np.triu(square, 1).T
    model = model._replace(weights=np.linalg.solve(
        square + RIDGE * summary[0] * np.eye(FEATURES + 1), sums[len(upper[0]) :]))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = np.round(np.clip(model.outputs_of(_rows(batch.column(0))), -1, 2) * STEPS / 3).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], ["step", "label"])

    curve = (examples.mapInArrow(outputs, "step long, label double").groupBy("step")
             .agg(F.count("*").alias("n"), F.avg("label").alias("share")).orderBy("step").collect())
    steps, chances = _isotonic([(r["step"], r["n"], r["share"]) for r in curve])
    return model._replace(outputs=steps * 3 / STEPS, chances=chances)


def _isotonic(points: list[tuple[int, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to ``(place, weight, value)``: neighbours that fall are averaged."""
    pools: list[list[float]] = []  # first place, last place, weight, mean
    for place, weight, value in points:
        pools.append([place, place, weight, value])
        while len(pools) > 1 and pools[-2][3] >= pools[-1][3]:
            _, last, w, v = pools.pop()
            pool = pools[-1]
            pool[1], pool[2], pool[3] = last, pool[2] + w, (pool[2] * pool[3] + w * v) / (pool[2] + w)
    return (np.array([p for pool in pools for p in pool[:2]], dtype=float),
            np.array([pool[3] for pool in pools for _ in range(2)]))


def score_of(described: Column, model: Model, spark) -> Column:
    """The chance, 0 to 1, that a text with these statistics has label 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.score(_rows(batch)) if len(batch) else [], pa.float64())

    return score(described)

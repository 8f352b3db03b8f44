"""Exact top-k inner products for a stated set of query vectors.

Every vector is scored against every query. Histograms of the scores, summed
over all partitions, are refined until the k-th highest score of each query
is located; then only scores from there on are kept and ties are broken by id.
Queries are taken in blocks, so that neither the driver nor a task ever
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.vectors import WORD, is_sound, on_grid, peak
from qalens.operators.store import materialize

BLOCK = 4096  # queries scored at a time
CHUNK = 512  # vectors scored at a time within a task
BINS = 4096
NONE = np.iinfo(np.int64).min


def _product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit numbers, by the fastest arithmetic that holds them."""
    largest = peak(queries) * peak(vectors) * queries.shape[1]
    if largest < 2**53:  # floating point is exact here
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    if largest < WORD:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    scores = queries.astype(object) @ vectors.astype(object).T
    if peak(scores) >= WORD:
        raise OverflowError("an inner product needs more than 64 bits; use a smaller scale")
    return scores.astype(np.int64)


def _scores(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray) -> np.ndarray:
    """Exact inner products; a query's own row gets none."""
    root = isqrt(WORD // max(1, queries.shape[1]))  # two shorter vectors' product always fits
    long, far = ((abs(rows).max(axis=1, initial=0) >= root) for rows in (queries, vectors))
    scores = np.empty((len(queries), len(vectors)), dtype=np.int64)
    for some, others in ((~long, ~far), (~long, far), (long, ~far), (long, far)):  # long ones are few, and may need Python integers
        if some.any() and others.any():
            scores[np.ix_(some, others)] = _product(queries[some], vectors[others])
    for j in np.flatnonzero(np.isin(vector_ids, ids)):
        scores[ids == vector_ids[j], j] = NONE
    return scores


def _chunks(batches: Iterator[pa.RecordBatch], model) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, queries, scale = model
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            part = batch.slice(start, CHUNK)
            vector_ids = part.column(0).to_numpy(zero_copy_only=False)
            yield _scores(queries, ids, on_grid(part.column(1), scale, queries.shape[1]), vector_ids), vector_ids


def _places(scores: np.ndarray) -> np.ndarray:
    """Scores as unsigned numbers in the same order, so that distances between any two of them fit."""
    return scores.view(np.uint64) ^ np.uint64(WORD)


def _leaders(scores: np.ndarray, k: int) -> np.ndarray:
    """Which scores are among each row's k highest, ties included."""
    if scores.shape[1] <= k:
        return scores != NONE
    kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    return (scores >= kth[:, None]) & (scores != NONE)


def top_matches(vectors: DataFrame, is_query: Column, *, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of every query row: query_id, rank (from 1), vec_id, score.

    A score is the inner product of ``floor(scale * x)`` over both vectors;
    ties go to the smaller id, and a query never finds its own id. Vectors
    that are null or hold a null, NaN or infinite component take no part,
    nor do rows without an id. Missing components of shorter vectors count
    as 0. Rows that share an id are all candidates; of queries that share one,
    any single vector is taken. A score that needs more than 64 bits is an error.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    sound = vectors.where(F.col(id_col).isNotNull() & is_sound(x))
    usable = sound.select(F.col(id_col).cast("long").alias("vec_id"), x.cast("array<double>").alias("vector"))
    queries = materialize(sound.where(is_query).select(
        F.col(id_col).cast("long").alias("vec_id"), x.cast("array<double>").alias("vector")).dropDuplicates(["vec_id"]))
    count, width, longest = queries.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not count:
        return spark.createDataFrame([], schema)
    width = max(1, width)
    furthest = usable.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0.0
    bound = min(WORD - 1, width * (int((longest or 0.0) * scale) + 1) * (int(furthest * scale) + 1))
    blocks = -(-count // BLOCK)
    found = []
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if block.num_rows:
            ids = block["vec_id"].to_numpy()
            matrix = on_grid(pa.concat_arrays(block["vector"].chunks), scale, width)
            found.append(_block_matches(usable, (ids, matrix, scale), bound, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _block_matches(vectors: DataFrame, model: tuple, bound: int, k: int) -> DataFrame:
    """Candidates of one block of queries: all scores from the located k-th value on, at most ``k`` a chunk."""
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(model)
    n = len(model[0])
    low = np.full(n, WORD - bound, dtype=np.uint64)  # the k-th value's place lies in low <= place < low + span
    span = np.full(n, 2 * bound + 1, dtype=np.uint64)
    above = np.zeros(n, dtype=np.int64)
    open_ = np.ones(n, dtype=bool)
    while open_.any():
        step = (span - np.uint64(1)) // np.uint64(BINS) + np.uint64(1)
        state = spark.sparkContext.broadcast((low.copy(), span.copy(), step, open_.copy()))

        def histogram(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            low, span, step, refine = state.value
            for scores, _ in _chunks(batches, shared.value):
                beyond = _places(scores) - low[:, None]  # wraps to a large number below ``low``
                query, column = np.nonzero(_leaders(scores, k) & refine[:, None] & (beyond < span[:, None]))
                bins = (beyond[query, column] // step[query]).astype(np.int64)
                keys, counts = np.unique(query * BINS + bins, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys // BINS), pa.array(keys % BINS), pa.array(counts)], ["query", "bin", "n"])

        start = F.broadcast(spark.createDataFrame(
            [(int(i), int(above[i])) for i in np.flatnonzero(open_)], "query long, above long"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        located = (vectors.mapInArrow(histogram, "query long, bin long, n long")
                   .groupBy("query", "bin").agg(F.sum("n").alias("n"))
                   .withColumn("upto", F.sum("n").over(down))
                   .join(start, "query")
                   .where(F.col("above") + F.col("upto") >= k)
                   .groupBy("query").agg(F.max(F.struct("bin", F.col("above") + F.col("upto") - F.col("n"))).alias("b"))
                   .select("query", "b.*").collect())
        seen = np.zeros(n, dtype=bool)
        for query, held, before in located:
            seen[query] = True
            passed = np.uint64(held) * step[query]
            low[query] += passed
            span[query] = min(step[query], span[query] - passed)
            above[query] = before
            open_[query] = span[query] > 1
        open_ &= seen  # a query with fewer than k candidates keeps them all
    cut = spark.sparkContext.broadcast(low)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value[0]
        for scores, vector_ids in _chunks(batches, shared.value):
            query, column = np.nonzero((_places(scores) >= cut.value[:, None]) & (scores != NONE))
            score, vec_id = scores[query, column], vector_ids[column]
            order = np.lexsort((vec_id, -score, query))
            query, score, vec_id = query[order], score[order], vec_id[order]
            first = np.searchsorted(query, query)  # where each query's candidates begin
            kept = np.arange(len(query)) - first < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query[kept]]), pa.array(vec_id[kept]), pa.array(score[kept])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(select, "query_id long, vec_id long, score long")

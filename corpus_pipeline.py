"""A training corpus from raw documents: filter, remove near copies, decontaminate, mix and shard.

``run(spark, tables_dir)`` applies the stages in turn. Each one works on all
that the one before it kept, and its result is written before the next reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm import contamination, mixing, near_copies, quality, shards
from qalens.llm.frames import packed, shared_if_few, small_batches
from qalens.operators.store import materialize
from qalens.session import work_dir

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; it learns from all labels."""
    small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    described = materialize(docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")))
    model = quality.fit(described.join(labels, "doc_id"))
    score = quality.score_of(quality.statistics_of(F.col("text")), model, spark)
    return docs.withColumn("quality_score", score).where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, number)``: every document as one column, written with a number of its own that follows the ids; missing ids come last."""
    path = f"{work_dir(spark)}/numbered-{uuid.uuid4().hex}.parquet"
    # The place as second key spreads an id with very many rows.
    placed = docs.select(packed(docs), F.monotonically_increasing_id().alias("place"))
    placed.orderBy(F.asc_nulls_last("row.doc_id"), "place").select(
        "row", F.monotonically_increasing_id().alias("number")).write.parquet(path)
    return spark.read.parquet(path)


def _first_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The document with the smallest key of every group of near copies."""
    groups = near_copies.group_near_copies(docs, id_col=key, text_col=text)
    copies = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias(key)))
    return docs.join(shared_if_few(copies), key, "left_anti")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near copies, also where ids repeat or are missing."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return _first_copies(docs, "doc_id", "text").select(*docs.columns)
    return _first_copies(_numbered(spark, docs), "number", "row.text").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat test items."""
    small_batches(spark)
    return contamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(docs)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return shards.shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished corpus: documents with ``size``, ``shard`` and ``slot``."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

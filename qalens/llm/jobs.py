"""The operators applied to a folder of tables, each with its production settings.

Every job takes ``(spark, tables_dir)`` and works on whole tables. Where an
operator returns texts or spans, the job reduces them to numbers and digests
that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm import (
    contamination, divergence, language, licences, main_text, mixing, near_copies, quality, shards, tokens, topk, whitening,
)
from qalens.llm.frames import small_batches
from qalens.llm.vectors import is_sound
from qalens.operators.store import materialize


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold for each document; documents without an id get none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.group_near_copies(_read(spark, tables_dir, "documents"), width=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(True))
    profiles = language.learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), profiles, spark).alias("l"))
            .select("doc_id", "held_out", F.col("l.language").alias("lang_pred"), "l.score"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces in every document; ``vocabulary`` is a sentencepiece model, by default one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = tokens.PieceCounter(*tokens.read_pieces(path))
    return _read(spark, tables_dir, "documents").select(
        "doc_id", tokens.token_count(F.col("text"), counter, spark).alias("n_tokens"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a test item, and which items those are."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_overlaps(docs, _read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), "overlap.contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out from learning."""
    docs = materialize(_read(spark, tables_dir, "documents").select(
        "doc_id", quality.statistics_of(F.col("text")).alias("statistics")))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(True))
    labels = _read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.where(~held_out).join(labels, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.score_of(F.col("statistics"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_matches(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    starts = F.transform("licence.phrases", lambda p: p["start"])
    base = F.transform("licence.phrases", lambda p: p["label"])
    notices = F.transform("licence.notices", lambda n: n["label"])

    def told(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.array_max(F.transform("licence.notices", lambda n: F.least(n["share"], F.lit(1.0))))
    return licences.find_licences(docs).select(
        "doc_id", "licence.n_words", F.size("licence.phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        told(base).alias("base_labels"), told(F.concat(base, notices)).alias("labels"),
        F.when(F.size("licence.phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shards.shard_documents(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix of sources by weight, half as large again as the corpus."""
    mixed = mixing.mix_sources(_read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's four strongest whitened components, with how much they explain and how white the result is."""
    vectors = _read(spark, tables_dir, "embeddings")
    model, error = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    white = vectors.where(is_sound(F.col("embedding"))).select("vec_id", whitening.whitened(F.col("embedding"), model, spark).alias("w"))
    return white.select("vec_id", "w.deviation", F.posexplode("w.values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their terms, and which terms set each of them apart."""
    return divergence.audit_sources(_read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_read(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

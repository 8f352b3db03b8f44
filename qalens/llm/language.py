"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's
own list is compared with each profile: every n-gram adds the distance
between its two places, or the largest distance where a profile lacks it. The
nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.words import blocks_of

PLACES = 400  # n-grams in a profile
FLUSH = 2_000_000  # n-grams that a task counts before it passes them on
SPACE = 32


class Profiles(NamedTuple):
    """Languages, the sorted n-grams of all profiles, and each n-gram's place per language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.fromiter((i if chr(i).isalpha() else SPACE for i in range(0x110000)), dtype=np.int64, count=0x110000)


def grams_of(text: str) -> np.ndarray:
    """Codes of all 1- to 3-grams of the letters of ``text`` in lower case; a space marks where words begin and end."""
    code = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    letter = code != SPACE
    kept = letter.copy()  # of other characters in a row, only the first
    kept[0] = True
    kept[1:] |= letter[:-1]
    code = code[kept]
    pair = (code[:-1] << 21) | code[1:]
    triple = (pair[:-1] << 21) | code[2:]
    return np.concatenate([code[code != SPACE], pair, triple[code[1:-1] != SPACE]])


def _ranked(text: str) -> np.ndarray:
    """A text's distinct n-grams, the most frequent first; equally frequent ones by code."""
    distinct, counts = np.zeros(0, dtype=np.int64), np.zeros(0)
    for block in blocks_of(text):
        grams, n = np.unique(grams_of(block), return_counts=True)
        if len(distinct):
            grams, at = np.unique(np.concatenate([distinct, grams]), return_inverse=True)
            n = np.bincount(at, weights=np.concatenate([counts, n]))
        distinct, counts = grams, n
    return distinct[np.argsort(-counts, kind="stable")][:PLACES]


def learn_profiles(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang") -> Profiles:
    """Count the n-grams of all ``docs`` with a text and a language, and keep each language's most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            waiting = 0
            for text, language in zip(batch.column(0), batch.column(1), strict=True):
                for block in blocks_of(text.as_py()):
                    grams = grams_of(block)
                    texts.setdefault(language.as_py(), []).append(grams)
                    waiting += len(grams)
                    if waiting > FLUSH:
                        yield from counted(texts)
                        texts, waiting = {}, 0
            yield from counted(texts)

    def counted(texts: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for language, grams in texts.items():
            distinct, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(distinct), pa.string()), pa.array(distinct), pa.array(counts)],
                ["language", "gram", "n"])

    place = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    rows = (docs.select(text_col, F.col(language_col).cast("string")).dropna()
            .mapInArrow(count, "language string, gram long, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= PLACES)
            .select("language", "gram", F.col("rank") - 1).collect())
    languages = sorted({r[0] for r in rows})
    grams = np.unique(np.array([r[1] for r in rows], dtype=np.int64))
    places = np.full((len(grams), len(languages)), PLACES, dtype=np.int64)
    for language, gram, at in rows:
        places[np.searchsorted(grams, gram), languages.index(language)] = at
    return Profiles(languages, grams, places)


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language of a text and how near its profile is: 1 for the same order, 0 for nothing in common."""
    own = _ranked(text or "")
    if not len(own) or not profiles.languages:
        return "und", 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    places = profiles.places[at[known]]
    distance = np.where(places == PLACES, PLACES, np.abs(places - np.flatnonzero(known)[:, None]))
    total = distance.sum(axis=0) + PLACES * (len(own) - len(places))
    best = int(total.argmin())
    return profiles.languages[best], 1 - float(total[best]) / (PLACES * len(own))


def language_of(text: Column, profiles: Profiles, spark) -> Column:
    """A struct of ``language`` and ``score`` for a text; ``und`` and 0 where it is null or has no letter."""
    shared = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<language:string,score:double>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [nearest(text.as_py(), shared.value) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["language", "score"])

    return identify(text)

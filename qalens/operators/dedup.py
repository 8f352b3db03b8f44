"""Pick one row per key.

These use ``row_number() ... = 1``; Spark turns that into a partial
group limit before the shuffle, so each map task forwards at most one row
per key and a hot key costs no more than a cold one after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def first_by(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys, seq: str = "seq") -> DataFrame:
    """The last-arrived row per key (highest ``seq``)."""
    return first_by(df, keys, [F.col(seq).desc()])


def keep_first(df: DataFrame, keys, seq: str = "seq") -> DataFrame:
    """The first-arrived row per key (lowest ``seq``)."""
    return first_by(df, keys, [F.col(seq).asc()])


def top_n(df: DataFrame, keys, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per key, numbered from 1 in ``order``.

    The limit is applied on the map side first, so a group never sends more
    than ``n`` rows per map task through the shuffle.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def newest_cursor(df: DataFrame, keys, cursor: str, seq: str = "seq") -> DataFrame:
    """The row a sequential newer-cursor upsert would leave per key.

    Applying rows in ``seq`` order, a row replaces the stored one only when
    its cursor is non-null and the stored cursor is NULL or strictly older.
    The survivor is the first-arrived row holding the greatest non-null
    cursor, or the first-arrived row when every cursor is NULL.
    """
    return first_by(
        df, keys, [F.col(cursor).isNull().asc(), F.col(cursor).desc(), F.col(seq).asc()]
    )

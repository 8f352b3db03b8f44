"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def packed(docs: DataFrame, *added: str) -> Column:
    """All columns but those about to be ``added``, as one struct ``row``; names inside cannot clash with work columns."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    return F.struct(*kept).alias("row")


def digits(hashed: Column) -> Column:
    """A 64-bit number as 16 hexadecimal digits."""
    return F.lpad(F.hex(hashed), 16, "0")


FEW = 1_000_000  # rows of ids and short values that may be sent to every task


def shared_if_few(rows: DataFrame) -> DataFrame:
    """Have a short table sent to every task instead of moving what it is joined with; a long one stays as it is."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in batches of two megabytes, however long single texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")

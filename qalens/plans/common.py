"""Shared plumbing for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.session import prepare
from qalens.sources.tables import read_table

DEFAULT_AS_OF = "2026-01-01"


class Tables:
    """Lazy typed access to the landed export tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def seq_cut(df: DataFrame, seq: str = "seq"):
    """floor((min seq + max seq) / 2) as a scalar column, splitting arrivals in two halves."""
    return df.select(F.floor((F.min(seq) + F.max(seq)) / 2).cast("long").alias("cut")).scalar()


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to a DDL column list, in that order."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

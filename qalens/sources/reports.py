"""Reading stored report tables and exported report CSVs back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from qalens.operators.store import VersionedTable


def scan_report_table(spark: SparkSession, path: str, where: Column | str | None = None) -> DataFrame:
    """Read the current version of a stored report table, with an optional filter pushed to the scan."""
    df = VersionedTable(spark, path).read()
    if df is None:
        raise FileNotFoundError(f"no stored version under {path}")
    return df.filter(where) if where is not None else df


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported report CSV (header row, quoted multi-line fields, doubled quotes) with typed columns."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )

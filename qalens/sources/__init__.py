"""Readers for landed exports: typed tables, raw response pages and report CSVs."""

from qalens.sources.tables import DDL, read_table, schema_of

__all__ = ["DDL", "read_table", "schema_of"]

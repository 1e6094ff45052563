"""Readers for the measurement tables."""

from rollwatch.sources.tables import Tables, load_tables, read_results, read_table

__all__ = ["Tables", "load_tables", "read_results", "read_table"]

"""Declared schemas and readers for the landed tables and message streams."""

from shockwatch.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]

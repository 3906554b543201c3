"""Declared schemas and readers for the raw exports and landed API extracts."""

from tidemark.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]

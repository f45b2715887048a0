"""Readers with explicit schemas and writers for the job outputs."""

from orderlens.sources.tables import RAW_SCHEMAS, read_table, table_path

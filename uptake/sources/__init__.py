"""Readers and writers: raw extracts in, stored tables and report files out."""

from uptake.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, read_raw, table_path

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw", "table_path"]

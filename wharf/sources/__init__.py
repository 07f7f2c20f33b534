"""Readers. Everything a job reads comes through here, so schemas are declared once."""

from wharf.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]

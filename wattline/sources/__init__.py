"""Readers: landed tables, landed files, JSON-lines series feeds and sheet cells."""

from wattline.sources.tables import read_table

__all__ = ["read_table"]

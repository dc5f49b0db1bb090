"""Readers: stored tables, JSON lines, delimited text lines and message streams."""

from tessera.sources.delimited import parse_delimited
from tessera.sources.json_lines import parse_json_lines
from tessera.sources.tables import read_table, register_stored_table

__all__ = ["parse_delimited", "parse_json_lines", "read_table", "register_stored_table"]

"""Readers and writers: Parquet tables, JSON documents and text lines."""

from nestkit.sources.tables import read_table, write_table
from nestkit.sources.json_io import (
    scan_json_inferred,
    scan_json_typed,
    scan_json_nested,
    write_json,
)
from nestkit.sources.text_io import scan_text_lines, document_lines

__all__ = [
    "read_table",
    "write_table",
    "scan_json_inferred",
    "scan_json_typed",
    "scan_json_nested",
    "write_json",
    "scan_text_lines",
    "document_lines",
]

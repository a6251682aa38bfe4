"""Readers for the inputs and writers for the results."""

from trendlens.sources.tables import read_table, table_path
from trendlens.sources.behavior_csv import (
    classify_csv_lines,
    load_csv_lines,
    quarantine_csv_lines,
    read_csv_files_as_lines,
)
from trendlens.sources.sinks import materialize, write_results, write_text_blocks

__all__ = [
    "classify_csv_lines",
    "load_csv_lines",
    "materialize",
    "quarantine_csv_lines",
    "read_csv_files_as_lines",
    "read_table",
    "table_path",
    "write_results",
    "write_text_blocks",
]

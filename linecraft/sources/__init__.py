"""Sources and sinks: line tables, text folders, document tables, kv text."""

from linecraft.sources.catalog import current_files, live_files, visible_versions
from linecraft.sources.documents import split_lines
from linecraft.sources.line_tables import (line_counts, read_documents, read_line_bag,
                                           read_line_table)
from linecraft.sources.tables import load, load_lines

__all__ = [
    "current_files", "line_counts", "live_files", "load", "load_lines",
    "read_documents", "read_line_bag", "read_line_table",
    "split_lines", "visible_versions",
]

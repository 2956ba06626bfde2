"""Sources: project tables with fixed schemas, text files, literal lines, ranges."""

from textkv.sources.tables import SCHEMAS, read_table, table_path
from textkv.sources.text import int_range, literal_lines, read_text

__all__ = ["SCHEMAS", "read_table", "table_path", "int_range", "literal_lines", "read_text"]

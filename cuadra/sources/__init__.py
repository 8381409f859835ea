"""Table sources: the raw extracts and the shared code lists."""

from cuadra.sources.tables import codes, read_table, table_path

__all__ = ["codes", "read_table", "table_path"]

"""Reading and writing the hotel tables."""

from staylake.sources.tables import Tables, job, read_table, table_path

__all__ = ["Tables", "job", "read_table", "table_path"]

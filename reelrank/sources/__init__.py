"""Table reads with declared schemas, export conversion and snapshot writes."""

from reelrank.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "table_path"]

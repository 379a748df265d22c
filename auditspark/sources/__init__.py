"""Table readers, declared schemas and catalog-derived inventories."""

from auditspark.sources.tables import (
    CONTROL_ACTIONS,
    DATA_SET_TABLES,
    TABLE_SCHEMAS,
    Tables,
    read_table,
    scan_table,
    table_path,
)

__all__ = [
    "CONTROL_ACTIONS",
    "DATA_SET_TABLES",
    "TABLE_SCHEMAS",
    "Tables",
    "read_table",
    "scan_table",
    "table_path",
]

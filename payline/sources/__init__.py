"""Sources and sinks: raw Parquet extracts, semicolon CSV and spreadsheet workbooks."""

from payline.sources.tables import (
    RAW_TABLES,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    missing_columns,
    read_table,
    require_columns,
    schema_violations,
    table_path,
)

__all__ = [
    "RAW_TABLES",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "missing_columns",
    "read_table",
    "require_columns",
    "schema_violations",
    "table_path",
]

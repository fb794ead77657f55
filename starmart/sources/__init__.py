"""Sources and sinks: CSV files and folders, object stores, catalog tables."""

from starmart.sources.csv import (
    MISSING_TOKENS,
    read_csv,
    read_directory,
    read_objects,
    read_tables,
)

__all__ = [
    "MISSING_TOKENS",
    "read_csv",
    "read_directory",
    "read_objects",
    "read_tables",
]

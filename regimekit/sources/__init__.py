"""Readers of the raw inputs and the landed provider feed."""

from regimekit.sources.raw import (
    SchemaMismatch,
    check_stored_schema,
    read_config,
    scan_path,
    scan_raw,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "check_stored_schema",
    "read_config",
    "scan_path",
    "scan_raw",
    "table_path",
]

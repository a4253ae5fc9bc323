"""Reading and writing named tables, and extracting typed rows from landed HTML pages."""

from balancete.sources.tables import (
    append_table,
    materialize,
    mirror_table,
    read_table,
    retire_snapshots,
    scan_table,
    scan_with_fallback,
    shared_dir,
    table_path,
    work_dir,
    write_table,
)

__all__ = [
    "append_table", "materialize", "read_table", "retire_snapshots", "scan_table", "shared_dir",
    "table_path", "work_dir",
]

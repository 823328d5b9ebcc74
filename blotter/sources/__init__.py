"""Reading tables and writing datasets, reports, snapshots and audit rows."""

from blotter.sources.csv_exports import land_csv_exports, read_csv_exports
from blotter.sources.files import conform, normalize_columns, read_first_available, require_columns
from blotter.sources.sinks import (
    append_audit_rows,
    clear_partitions,
    read_stored_incidents,
    write_partitioned,
    write_report_csv,
    write_full_snapshot_csv,
    write_snapshot_csv,
)
from blotter.sources.tables import read_table, table_path

__all__ = [
    "append_audit_rows",
    "conform",
    "clear_partitions",
    "land_csv_exports",
    "normalize_columns",
    "read_csv_exports",
    "read_first_available",
    "read_stored_incidents",
    "read_table",
    "require_columns",
    "table_path",
    "write_partitioned",
    "write_report_csv",
    "write_full_snapshot_csv",
    "write_snapshot_csv",
]

"""Sources and sinks: the CDC logs and the partitioned snapshot history."""

from lakegmv.sources.cdc import Logs, conform_source, read_cdc_events, read_cdc_log, table_path
from lakegmv.sources.history import (
    append_snapshot,
    append_snapshot_once,
    create_snapshot_table,
    insert_snapshot_rows,
    read_snapshots,
    recover_partitions,
)

__all__ = [
    "Logs", "append_snapshot", "append_snapshot_once", "conform_source", "create_snapshot_table",
    "insert_snapshot_rows", "read_cdc_events", "read_cdc_log", "read_snapshots", "recover_partitions",
    "table_path",
]

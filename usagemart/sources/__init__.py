"""Sources and sinks: declared schemas, landings, snapshots and the table store."""

from usagemart.sources.schemas import SCHEMAS, EXTRACT_TABLES, STAGED_QUERY_COLUMNS
from usagemart.sources.tables import (
    Sources, read_source, snapshot, extract_at, extract_dates, current_log,
    latest_versions, table_path,
)
from usagemart.sources.store import TableStore, work_dir, fresh_dir, run_label

__all__ = [
    "SCHEMAS", "EXTRACT_TABLES", "STAGED_QUERY_COLUMNS", "Sources", "read_source", "snapshot",
    "extract_at", "extract_dates", "current_log", "latest_versions", "table_path",
    "TableStore", "work_dir", "fresh_dir", "run_label",
]

"""Reading the store's tables and publishing repaired snapshots."""

from keymend.sources.extract import extract_store, jdbc_database
from keymend.sources.snapshot import (
    latest_snapshot,
    materialize,
    publish_snapshot,
    read_snapshot,
    stopped_attempts,
)
from keymend.sources.store import (
    REQUIRED_COLUMNS,
    STORE_TABLES,
    check_store,
    load_report,
    read_store,
)

__all__ = [
    "extract_store",
    "jdbc_database",
    "REQUIRED_COLUMNS",
    "STORE_TABLES",
    "check_store",
    "latest_snapshot",
    "load_report",
    "materialize",
    "publish_snapshot",
    "read_snapshot",
    "read_store",
    "stopped_attempts",
]

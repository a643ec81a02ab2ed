"""Spark jobs for order, stock and product analytics at a cross-border online seller."""

from quayside.folders import scratch_scope
from quayside.periods import DateWindow
from quayside.session import build_session
from quayside.sinks.partitioned import DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import SourceTables

__all__ = [
    "DateWindow",
    "DayTable",
    "SourceTables",
    "Store",
    "build_session",
    "scratch_scope",
]

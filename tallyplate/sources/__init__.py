"""Table I/O: declared schemas, CSV exports, scratch storage and keyed tables."""

from tallyplate.sources.batch_log import BatchLog, ConcurrentWriteError
from tallyplate.sources.key_ranges import within_ranges_of
from tallyplate.sources.keyed_table import KeyedTable
from tallyplate.sources.running_totals import RunningTotals
from tallyplate.sources.schemas import SCHEMAS
from tallyplate.sources.scratch import cached, materialize, scratch_folder, staged
from tallyplate.sources.tables import SourceError, Tables, read_table
from tallyplate.sources.versions import (
    VersionedFolder,
    current_version,
    replacing,
    store,
)

__all__ = [
    "SCHEMAS",
    "BatchLog",
    "ConcurrentWriteError",
    "KeyedTable",
    "RunningTotals",
    "SourceError",
    "Tables",
    "VersionedFolder",
    "cached",
    "current_version",
    "materialize",
    "read_table",
    "replacing",
    "scratch_folder",
    "staged",
    "store",
    "within_ranges_of",
]

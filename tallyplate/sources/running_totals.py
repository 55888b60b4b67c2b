"""Incremental sums, minima and maxima per key, updated without reading the stored totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyplate.sources.batch_log import BatchLog, is_snapshot, versions_since_snapshot
from tallyplate.sources.tables import SourceError

# Committed with every batch to distinguish this log from a `KeyedTable`, whose rows replace each
# other and must not be summed.
_INCREMENTS_METADATA_KEY = "increments"


class RunningTotals:
    """A merge-on-read table of running aggregates, with one row per key.

    Each batch appends only its increments to a `BatchLog`, and readers aggregate them. Periodically
    a batch writes an aggregated snapshot instead, which bounds the number of folders to merge. The
    `aggregations` must be associative and commutative, like `sum`, `min` and `max`. All other
    columns form the grouping key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        aggregations: Mapping[str, Callable[[str], Column]],
    ):
        self._log = BatchLog(spark, path, schema)
        self._path = path
        self._folds = aggregations
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._keys = [column for column in self._columns if column not in aggregations]

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch. Filters on the key are pushed down."""
        active_versions = self._live_versions(self._log.next_version())
        df = self._log.read(active_versions).select(*self._columns)
        return df if len(active_versions) <= 1 else self._folded(df)

    def add(self, increments: DataFrame, batch_id: int) -> bool:
        """Add increments, one row per key. Returns False without writing for a replayed batch."""
        version = self._log.next_version()
        active_versions = self._live_versions(version)
        df = increments.select(*self._columns)
        if active_versions and is_snapshot(version):
            existing_df = self._log.read(active_versions).select(*self._columns)
            df = self._folded(existing_df.union(df).repartitionByRange(*self._keys))
        return self._log.append(
            df.sortWithinPartitions(*self._keys),
            batch_id,
            version,
            _INCREMENTS_METADATA_KEY,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, which new readers no longer open."""
        snapshot_version = self._live_versions(self._log.next_version()).start
        return list(map(self._log.folder, range(snapshot_version)))

    def _live_versions(self, next_version: int) -> range:
        if (
            next_version
            and self._log.note(next_version - 1) != _INCREMENTS_METADATA_KEY
        ):
            raise SourceError(
                f"{self._path} holds whole rows, not increments; use a new folder"
            )
        return versions_since_snapshot(next_version)

    def _folded(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in self._folds.items()
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs).select(*self._columns)

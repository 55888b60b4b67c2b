"""Exactly-once upserts into plain Parquet folders, for incrementally updated tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, when
from pyspark.sql.types import StructType

from tallyplate.operators.planning import is_auto_broadcastable
from tallyplate.sources.batch_log import BatchLog, is_snapshot, versions_since_snapshot

TOMBSTONE_COLUMN = "removed"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated in batches.

    Each batch appends only its changed rows to a `BatchLog`, and readers take the latest row per
    key. Periodically a batch writes a full snapshot instead, which bounds the number of folders to
    merge. Files are sorted by key and never deleted; `superseded_folders` lists cleanup candidates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._log = BatchLog(spark, path, f"{schema}, {TOMBSTONE_COLUMN} boolean")
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).fieldNames()

    def read(self, among: Column | None = None, one_scan: bool = False) -> DataFrame:
        """Read the table as of the last committed batch.

        `among` is a predicate pushed down before versions are merged, so most files are skipped.
        If it matches a row, it must match all later versions of that row, as any key predicate does.

        With `one_scan`, changes that are too large to broadcast are scanned and shuffled once
        instead of twice. In that case only `among` is pushed down to the files.
        """
        active_versions = versions_since_snapshot(self.next_version())
        predicate = lit(True) if among is None else among
        snapshot = (
            self._log.read(active_versions[:1]).where(predicate).select(*self._columns)
        )
        if len(active_versions) <= 1:
            return snapshot
        changes = self._log.read(active_versions[1:]).where(predicate)
        latest_changes = self._newest(changes) if len(active_versions) > 2 else changes
        if one_scan and not is_auto_broadcastable(changes.select(*self._keys)):
            return self._unremoved(self._overlaid(snapshot, latest_changes))
        # The snapshot is most of the table, and is not shuffled if few keys have changed since.
        return self._unremoved(latest_changes).unionByName(
            snapshot.join(changes, self._keys, "left_anti")
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._log.has_batch(batch_id)

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed batches."""
        return self._log.next_version()

    def last_note(self) -> Any:
        """Return the metadata committed with the last batch, if any."""
        num_commits = self.next_version()
        return self._log.note(num_commits - 1) if num_commits else None

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        version: int | None = None,
        metadata: Any = None,
    ) -> bool:
        """Upsert at most one row per key; a row with `TOMBSTONE_COLUMN` set to true deletes its key.

        Returns False without writing if the batch was already committed. When the changes are
        derived from the table itself, pass the `next_version` captured before reading it.
        """
        version = self.next_version() if version is None else version
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in changes.columns else lit(False)
        )
        df = changes.select(*self._columns, is_deleted.alias(TOMBSTONE_COLUMN))
        if version == 0:
            df = df.where(~col(TOMBSTONE_COLUMN))
        elif is_snapshot(version):
            existing_df = self._log.read(versions_since_snapshot(version))
            df = self._newest(
                existing_df.unionByName(df.withColumn("version", lit(version)))
            )
            df = self._unremoved(df).withColumn(TOMBSTONE_COLUMN, lit(False))
            df = df.repartitionByRange(*self._keys)
        return self._log.append(
            df.sortWithinPartitions(*self._keys), batch_id, version, metadata
        )

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, which new readers no longer open."""
        return list(
            map(
                self._log.folder,
                range(versions_since_snapshot(self.next_version()).start),
            )
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("version"))
        )
        return df.withColumn("age", row_number).where(col("age") == 1)

    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge `changes` into the snapshot by key; changed rows and tombstones take precedence."""
        is_changed = isnotnull("new.version")
        merged_columns = [
            when(is_changed, col(f"new.`{name}`"))
            .otherwise(col(f"old.`{name}`"))
            .alias(name)
            for name in self._columns
        ]
        join_condition = [
            col(f"old.`{key}`") == col(f"new.`{key}`") for key in self._keys
        ]
        joined_df = snapshot.alias("old").join(
            changes.alias("new"), join_condition, "full"
        )
        return joined_df.select(
            *merged_columns,
            (is_changed & col(TOMBSTONE_COLUMN)).alias(TOMBSTONE_COLUMN),
        )

    def _unremoved(self, df: DataFrame) -> DataFrame:
        return df.where(~col(TOMBSTONE_COLUMN)).select(*self._columns)

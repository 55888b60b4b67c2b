"""Exactly-once appends to plain Parquet directories, for jobs that receive input in batches."""

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyplate.sources import files

# Number of versions between full snapshots, for jobs that keep their state in a log.
SNAPSHOT_EVERY = 32


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a different batch at this version. The batch can be retried."""


class _Commit(NamedTuple):
    """Commit marker contents. `finished` holds all committed batch ids as inclusive ranges."""

    batch_id: int
    attempt: str
    finished: list[list[int]]
    note: Any


class BatchLog:
    """An append-only table in which each batch is committed atomically and at most once.

    Each attempt writes a new directory, then publishes a commit marker that points to it. Readers
    open only committed directories, so an interrupted write leaves existing rows readable. Markers
    are named by version alone, so when two writers race for a version only one succeeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._rows = files.child(path, "rows")
        self._markers = files.child(path, "commits")
        self._schema = schema
        self._partition_by = list(partition_by)
        self._known_versions = 0
        self._commit = lru_cache(2 * SNAPSHOT_EVERY)(self._read_marker)

    def next_version(self) -> int:
        """Return the number of committed batches, probing markers to avoid a directory listing."""
        count, step = self._known_versions, 1
        while step:
            found = files.exists(self._spark, self._marker(count + step - 1))
            count, step = (count + step, step * 2) if found else (count, step // 2)
        self._known_versions = count
        return count

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            low <= batch_id <= high for low, high in self._finished(self.next_version())
        )

    def append(
        self, rows: DataFrame, batch_id: int, version: int, note: Any = None
    ) -> bool:
        """Commit a batch. Return False, leaving the table unchanged, if it is already committed.

        `version` must come from a `next_version` call made before reading any stored rows to
        compute the batch.
        """
        if self.has_batch(batch_id):
            return False
        committed_ranges = _add_id_to_ranges(self._finished(version), batch_id)
        commit = _Commit(batch_id, uuid.uuid4().hex, committed_ranges, note)
        rows.write.partitionBy(self._partition_by).parquet(
            self._folder(version, commit)
        )
        if files.publish(
            self._spark, self._marker(version), json.dumps(commit._asdict())
        ):
            return True
        if self.has_batch(batch_id):
            return False
        raise ConcurrentWriteError(
            f"version {version} of {self._rows} went to another batch"
        )

    def note(self, version: int) -> Any:
        """Return the metadata that the writer committed with a version."""
        return self._commit(version).note

    def folder(self, version: int) -> str:
        """Return the data directory of a version."""
        return self._folder(version, self._commit(version))

    def read(self, versions: range | None = None) -> DataFrame:
        """Read the given versions, or all committed ones, including a `version` column."""
        versions = range(self.next_version()) if versions is None else versions
        return self.read_folders(map(self.folder, versions))

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Like `read`, but for the given version or partition directories."""
        paths = list(paths)
        reader = self._spark.read.schema(
            f"{self._schema}, version bigint, attempt string"
        )
        if paths:
            reader = reader.option("basePath", self._rows)
        return reader.parquet(*paths).drop("attempt")

    def _finished(self, num_versions: int) -> list[list[int]]:
        return self._commit(num_versions - 1).finished if num_versions else []

    def _read_marker(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(files.read_text(self._spark, self._marker(version)))
        )

    def _marker(self, version: int) -> str:
        return files.child(self._markers, f"{version:012d}")

    def _folder(self, version: int, commit: _Commit) -> str:
        return files.child(
            self._rows, f"version={version}", f"attempt={commit.attempt}"
        )


def is_snapshot(version: int) -> bool:
    """Return whether a version is a full snapshot of a job's state."""
    return version % SNAPSHOT_EVERY == 0


def versions_since_snapshot(next_version: int) -> range:
    """Return the versions needed to restore a job's state: the latest snapshot and any after it."""
    return range(
        max(next_version - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, next_version
    )


def _add_id_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in sorted([*ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 >= low:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged

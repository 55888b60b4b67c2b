"""Atomic replacement of stored results, without deleting data written by other runs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyplate.sources import files
from tallyplate.sources.batch_log import ConcurrentWriteError
from tallyplate.sources.tables import SourceError

_MARKERS, _LABEL = "commits", "version"

_made_in_this_run: dict[str, files.TemporaryFolder] = {}


class VersionedFolder:
    """A folder with one subfolder per version; the latest commit marker points to the current one.

    Readers see the previous version until the next is committed, so an interrupted write never
    loses or duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str, label: str = _LABEL):
        self._spark = spark
        self._path = path
        self._label = label

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield an empty folder and commit it as the current version if the block succeeds."""
        marker = files.child(self._path, _MARKERS, f"{len(self._markers()):012d}")
        folder = files.TemporaryFolder(self._spark, self._path, self._label)
        try:
            yield folder.path
            folder.keep()
            if not files.publish(self._spark, marker, folder.name):
                folder.discard()
                raise ConcurrentWriteError(f"another job replaced {self._path} first")
        finally:
            _made_in_this_run[folder.name] = folder

    def has_version(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._markers())

    def finished(self) -> list[str]:
        """List the folders of all committed versions, including any that have been deleted."""
        return list(map(self._folder_of, self._markers()))

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        markers = self._markers()
        if not markers:
            raise SourceError(f"nothing has been stored in {self._path}")
        return self._folder_of(markers[-1])

    def outdated(self) -> list[str]:
        """List the folders of all versions except the current one, whether committed or not."""
        names = files.list_names(self._spark, self._path)
        current = self.current()
        versions = (name for name in names if name.startswith(f"{self._label}-"))
        return sorted({files.child(self._path, name) for name in versions} - {current})

    def discard_own_outdated(self) -> None:
        """Delete outdated versions written by this process, skipping writes still in progress."""
        names_by_path = {
            folder.path: name for name, folder in _made_in_this_run.copy().items()
        }
        for path in names_by_path.keys() & self.outdated():
            if folder := _made_in_this_run.pop(names_by_path[path], None):
                folder.discard()

    def _folder_of(self, marker: str) -> str:
        name = files.read_text(self._spark, files.child(self._path, _MARKERS, marker))
        return files.child(self._path, name)

    def _markers(self) -> list[str]:
        names = files.list_names(self._spark, files.child(self._path, _MARKERS))
        return list(filter(str.isdigit, names))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty folder that replaces the result at `path` if the block succeeds."""
    for name in files.list_names(spark, path):
        if name != _MARKERS and not name.startswith(f"{_LABEL}-"):
            raise FileExistsError(f"{path} is not a stored result: it holds {name}")
    versions = VersionedFolder(spark, path)
    with versions.new_version() as folder:
        yield folder
    versions.discard_own_outdated()


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to `path`, atomically replacing any previous result, and read them back."""
    with replacing(rows.sparkSession, path) as folder:
        rows.write.partitionBy(list(partition_by)).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def current_version(spark: SparkSession, path: str) -> str:
    """Return the plain Parquet folder of the latest result committed at `path`."""
    return VersionedFolder(spark, path).current()


def list_stored_results(spark: SparkSession, folder: str) -> list[VersionedFolder]:
    """List the committed results in `folder` and its immediate subfolders."""
    paths = [
        folder,
        *(files.child(folder, name) for name in files.list_names(spark, folder)),
    ]
    candidates = (
        (VersionedFolder(spark, path), files.list_names(spark, path)) for path in paths
    )
    return [
        result
        for result, names in candidates
        if any(name.startswith(f"{_LABEL}-") for name in names) and result.has_version()
    ]

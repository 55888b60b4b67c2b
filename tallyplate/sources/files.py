"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import json
import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_FOOTER_READER_CLASS = "org.apache.parquet.hadoop.ParquetFileReader"
_SCHEMA_CONVERTER_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


def child(folder: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_path_signature(spark: SparkSession, path: str) -> str:
    """Return a signature for a file or directory that changes when files are added or replaced."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    stats = summary.getFileCount(), summary.getLength(), status.getModificationTime()
    return " ".join([qualify_path(spark, path), *map(str, stats)])


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema Spark infers. For a single file, read the footer to avoid a Spark job."""
    if is_folder(spark, path):
        return spark.read.parquet(path).schema
    fs, hadoop_path = _get_fs_and_path(spark, path)
    footer = getattr(spark._jvm, _FOOTER_READER_CLASS).readFooter(
        fs.getConf(), hadoop_path
    )
    converter = getattr(spark._jvm, _SCHEMA_CONVERTER_CLASS)(spark._jconf)
    schema = converter.convert(footer.getFileMetaData().getSchema())
    return StructType.fromJson(json.loads(schema.json()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically create a small file. Return False if it already exists.

    Only one concurrent caller succeeds, provided that renames are atomic, as they are on HDFS.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_new_file(spark, temp_path, text.encode())
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and fs.rename(source, target)
        # A local rename would overwrite an existing target, whereas a hard link fails.
        os.link(*(fs.makeQualified(p).toUri().getPath() for p in (source, target)))
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(source, False)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename_all(spark: SparkSession, pattern: str, old: str, new: str) -> None:
    """Replace `old` with `new` in the name of every file that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    path_class = getattr(spark._jvm, _HADOOP_PATH_CLASS)
    for entry in fs.globStatus(hadoop_path):
        source = entry.getPath()
        target = path_class(source.getParent(), source.getName().replace(old, new))
        if not fs.rename(source, target):
            raise OSError(f"{source} could not be renamed to {target}")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = child(parent, self.name)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel deletion on exit. The directory can still be deleted with `discard`."""
        self._file_system.cancelDeleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

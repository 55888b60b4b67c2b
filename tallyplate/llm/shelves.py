"""Partitioned scratch tables that tasks read directly, avoiding a shuffle.

This is useful when many tasks need the same rows. The shared directory must be accessible to
PyArrow from the executors, for example on a mounted file system, HDFS, S3, GCS or Azure storage.
"""

from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyplate.sources import files, scratch_folder

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3"}


class PartitionedTable(NamedTuple):
    """A Parquet table's URI and the name of its integer partition column."""

    uri: str
    key: str

    def read(self, partition: int, columns: list[str]) -> pa.Table:
        """Read the given columns from one partition. Row order is not guaranteed."""
        partition_uri = files.child(self.uri, f"{self.key}={partition}")
        return pq.read_table(
            partition_uri, columns=columns, partitioning=None, use_threads=False
        )


def write_partitioned_table(
    df: DataFrame, partition_key: str
) -> tuple[DataFrame, PartitionedTable]:
    """Write `df` as partitioned Parquet and return a DataFrame and a task-side reader for it."""
    spark = df.sparkSession
    path = files.qualify_path(
        spark, files.child(scratch_folder(spark, "shelf"), "rows")
    )
    df.write.partitionBy(partition_key).parquet(path)
    scheme, location = path.split(":", 1)
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    return spark.read.schema(df.schema).parquet(path), PartitionedTable(
        uri, partition_key
    )

"""Scratch storage under `spark.checkpoint.dir` that survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyplate.session import configured, is_local
from tallyplate.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, small shuffle partitions are not coalesced in a cached DataFrame or its writes.
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until this Spark application exits."""
    return files.TemporaryFolder(spark, _get_checkpoint_dir(spark), label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to temporary Parquet files.

    Downstream steps can prune columns, and Spark plans their joins using the actual data size.
    """
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up after the `with` block so streams do not leak files."""
    folder = files.TemporaryFolder(
        rows.sparkSession, _get_checkpoint_dir(rows.sparkSession), label
    )
    try:
        yield _materialize_to_parquet(rows, folder.path)
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame, without repartitioning, for the duration of a `with` block.

    The data stays on the executors and keeps its lineage, so lost blocks are recomputed.
    """
    with configured(rows.sparkSession, {_COALESCE_CACHED_SETTING: "true"}):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = files.child(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyplate-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()

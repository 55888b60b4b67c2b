"""Query plan helpers. These use JVM internals because PySpark has no public API for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

_LOG2_RUN_LENGTH = 6
_ORDER_PRESERVING_NODES = ("Project", "Filter", "Generate")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose a join strategy."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's source tables, excluding those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return rows.sparkSession._jconf.numShufflePartitions()


def pin_partitioning(rows: DataFrame) -> DataFrame:
    """Execute the plan's shuffles eagerly and reuse the resulting partitions in later actions.

    Otherwise every action resamples range bounds and coalesces small partitions again. Unlike a
    checkpoint, this writes nothing and preserves lineage, so lost output can be recomputed.
    """
    spark = rows.sparkSession
    rdd = rows._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, rows._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def deterministic_row_salt(rows: DataFrame) -> Column:
    """Return a salt based on read position, for distributing identical rows across partitions.

    Unlike a random salt, it is stable across task retries, so rows are never duplicated or lost.
    File scans have a deterministic row order, which allows one salt per short run of rows. For
    other sources, only the partition ID is deterministic.
    """
    if not _is_direct_file_scan(rows):
        return spark_partition_id()
    return shiftright(monotonically_increasing_id(), _LOG2_RUN_LENGTH)


def _is_direct_file_scan(rows: DataFrame) -> bool:
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _ORDER_PRESERVING_NODES:
        node = node.child()
    is_relation = node.nodeName() == "LogicalRelation"
    return (
        is_relation and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )

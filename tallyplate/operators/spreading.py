"""Repartitioning that scales the partition count with input size to bound per-task memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyplate.operators import planning

# Roughly 700,000 order lines or delivery reports in Parquet.
_SOURCE_BYTES_PER_TASK = 8 << 20


def spread_alike(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """Co-partition large tables by `keys` so that joins and aggregations run in small tasks.

    Spark sizes tasks by compressed input, where a narrow row takes a few bytes, compared with about
    50 in each hash table or sort. Tables too small to fill one task per core are left unchanged.
    All rows for a key go to one task, so pre-aggregate if keys may be skewed.
    """
    num_partitions = spread_tasks(*tables)
    return [
        df.repartition(num_partitions, *keys) if num_partitions else df for df in tables
    ]


def spread_tasks(*tables: DataFrame) -> int | None:
    """Return the partition count for `spread_alike`, or None if no repartitioning is needed."""
    num_partitions = math.ceil(
        sum(map(planning.source_bytes, tables)) / _SOURCE_BYTES_PER_TASK
    )
    if num_partitions <= tables[0].sparkSession.sparkContext.defaultParallelism:
        return None
    # Spark would eliminate a shuffle identical to the previous one, then coalesce the partitions.
    if num_partitions == planning.get_shuffle_partitions(tables[0]):
        num_partitions += 1
    return num_partitions

"""Ranking and numbering rows without sending a large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tallyplate.operators import planning

# `monotonically_increasing_id` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Column, k: int = 1
) -> DataFrame:
    """Return the top `k` rows per group, including ties, with their rank as `place`.

    Tied rows are processed by a single task, so aggregate the input first.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    top_k = df.withColumn("place", rank).where(col("place") <= k)
    return top_k.withColumn("place", col("place").cast("bigint"))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = 10_000, deal_out: Column | bool = True
) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based `copy` index.

    This reverses a group-by count of identical rows. Counts are split into chunks to bound array
    sizes. Chunks of rows matching `deal_out` are repartitioned first, so no single task emits a
    huge group. All other rows are expanded without a shuffle.
    """
    count, shuffle = col(count_col), lit(deal_out)
    chunk_starts = explode(sequence(lit(0), count - 1, lit(chunk)))
    chunks = df.where(count > 0).withColumn("first_copy", chunk_starts)
    shuffled = chunks.where(shuffle).repartition(
        planning.get_shuffle_partitions(df), *chunks.columns
    )
    copy_indices = sequence("first_copy", least(col("first_copy") + chunk, count) - 1)
    all_chunks = chunks.where(shuffle.isNull() | ~shuffle).union(shuffled)
    return all_chunks.withColumn("copy", explode(copy_indices)).drop("first_copy")


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort globally and prepend a one-based row number, without a single-partition window.

    Rows are range partitioned, and each partition is offset by the row count of those before it.
    The same shuffle is reused for counting and sorting, so nothing is persisted. Rows that tie on
    `order_by` should be identical. Ties are broken by read position, which distributes a large
    group of duplicates across several partitions.
    """
    salted = df.withColumn("origin", planning.deterministic_row_salt(df))
    pinned = planning.pin_partitioning(
        salted.repartitionByRange(*order_by, "origin").drop("origin")
    )
    sizes = dict(pinned.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[spark_partition_id()]
    row_number = offset + monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return pinned.sortWithinPartitions(*order_by).select(
        row_number.alias(output_col), *df.columns
    )

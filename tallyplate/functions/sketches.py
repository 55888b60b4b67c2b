"""Helpers for merging sketches across a large number of partitions."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, spark_partition_id

SKETCHES_PER_MERGE = 256


def merge_group() -> Column:
    """Return an extra grouping key for a partial merge, so no single task receives every sketch."""
    return floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")

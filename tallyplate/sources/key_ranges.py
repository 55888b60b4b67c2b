"""Key range filters for skipping stored data that a batch cannot match."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, width_bucket
from pyspark.sql.types import NumericType

_NUM_BUCKETS = 64


def within_ranges_of(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate covering the batch's keys, for Parquet file and page skipping.

    The key must be numeric or temporal. Its range is split into equal-width buckets, and each
    non-empty bucket contributes one min/max range. A small batch, or a recent one with a few late
    records, can then skip most of a table that is sorted by the key.
    """
    key_type = batch_df.schema[key].dataType
    numeric_key = (
        col(key) if isinstance(key_type, NumericType) else col(key).cast("timestamp")
    )
    numeric_key = numeric_key.cast("double")
    min_key, max_key = batch_df.agg(F.min(numeric_key), F.max(numeric_key)).first()
    if min_key is None:
        return lit(False)
    ranges = (
        batch_df.groupBy(
            width_bucket(numeric_key, lit(min_key), lit(max_key), _NUM_BUCKETS)
        )
        .agg(F.min(key).cast("string"), F.max(key).cast("string"))
        .collect()
    )
    sql_type = key_type.simpleString()
    predicates = (
        expr(
            f"`{key}` BETWEEN CAST('{low}' AS {sql_type}) AND CAST('{high}' AS {sql_type})"
        )
        for _, low, high in ranges
        if low is not None
    )
    return reduce(or_, predicates)

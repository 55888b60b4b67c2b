"""Exact quantiles of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    lit,
    log1p,
    signum,
    when,
)

_BUCKETS_PER_LOG_UNIT = 256


def cut_points(df: DataFrame, key: str, value_col: str, parts: int) -> DataFrame:
    """Return the quantiles, `cuts`, that split each non-null key's rows into equal `parts`.

    For n non-null values, cut i is the ceil(i * n / parts)-th smallest, so `parts=2` gives the
    lower median. A histogram of narrow buckets first locates the bucket containing each quantile,
    so only the distinct values in that bucket need sorting.
    """
    counts = (
        df.select(key, col(value_col).alias("value"))
        .where(col(key).isNotNull() & col("value").isNotNull())
        .groupBy(key, "value")
        .count()
        .withColumn("band", _log_bucket(col("value")))
    )
    quantile_buckets = _find_quantile_buckets(counts, key, parts)
    running_count = F.sum("count").over(
        Window.partitionBy(key, "band", "cut").orderBy("value")
    )
    candidates = (
        counts.join(quantile_buckets, [key, "band"])
        .withColumn("so_far", running_count)
        .where(col("so_far") >= col("rank_in_band"))
    )
    cuts = [F.min(when(col("cut") == cut, col("value"))) for cut in range(1, parts)]
    return candidates.groupBy(key).agg(array(*cuts).alias("cuts"))


def _find_quantile_buckets(counts: DataFrame, key: str, parts: int) -> DataFrame:
    key_window = Window.partitionBy(key)
    buckets = counts.groupBy(key, "band").agg(F.sum("count").alias("size"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("size").over(key_window.orderBy("band")) - col("size"),
            "overall": F.sum("size").over(key_window),
        }
    )
    rank = call_function("div", col("cut") * col("overall") + (parts - 1), lit(parts))
    return (
        buckets.withColumn("cut", explode(lit(list(range(1, parts)))))
        .withColumn("rank_in_band", rank - col("below"))
        .where(col("rank_in_band").between(1, col("size")))
        .select(key, "band", "cut", "rank_in_band")
    )


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in `value`."""
    return floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )

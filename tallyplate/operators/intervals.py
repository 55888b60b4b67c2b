"""Time interval operators: peak concurrency and interval merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tallyplate.functions import add_seconds


def daily_peaks(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the start count and peak concurrency for each `day` on which an interval starts.

    Intervals are half-open, [start, end), and a null end means the interval never closes. The
    result has `starts`, `peak` and `peak_at`, the earliest start time that reaches the peak. Start
    and end events are netted per timestamp and processed by a sweep line partitioned by day.
    Intervals still open from earlier days are then added by a running sum over one row per day.
    """
    events = array(
        struct(col(start_col).alias("moment"), lit(1).alias("step")),
        struct(col(end_col).alias("moment"), lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(inline(events))
        .where(col("moment").isNotNull())
        .groupBy("moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("starts"))
        .withColumn("day", to_date("moment"))
        .withColumn(
            "gain", F.sum("step").over(Window.partitionBy("day").orderBy("moment"))
        )
    )
    peak_sort_key = struct((-col("gain")).alias("loss"), "moment")
    daily_stats = deltas.groupBy("day").agg(
        F.sum("starts").alias("starts"),
        F.sum("step").alias("net"),
        F.min(when(col("starts") > 0, peak_sort_key)).alias("best"),
    )
    open_at_day_start = F.sum("net").over(Window.orderBy("day")) - col("net")
    return daily_stats.select(
        "day",
        "starts",
        (open_at_day_start - col("best.loss")).alias("peak"),
        col("best.moment").alias("peak_at"),
    ).where(col("starts") > 0)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *sum_cols: str,
    gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that are less than `gap_seconds` apart, summing `sum_cols`.

    All intervals for a key are processed in one task, so pre-aggregate raw events to a few
    intervals per day first.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_group = coalesce(
        col(start_col) >= add_seconds(prev_max_end, gap_seconds), lit(True)
    )
    sums = [F.sum(col_name).alias(col_name) for col_name in sum_cols]
    return (
        intervals.withColumn("opens", is_new_group)
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy(*keys, "stretch")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *sums)
        .drop("stretch")
    )

"""Wait time metrics, measured from order placement to pickup.

`lines` holds delivered order lines with their wait times, from `reports.join_lines_with_reports`.
`line_counts` holds the same data from `reports.count_reported_lines`, with `wait_seconds` added
and each row representing `items` lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tallyplate.functions import (
    hour_of_day,
    merge_group,
    rounded_ratio,
    seconds_between,
)

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def pickup_minutes_by_courier(
    line_counts: DataFrame, per_order: bool = False
) -> DataFrame:
    """Compute each courier's mean wait in minutes, weighted by pizza count.

    With `per_order`, pizzas with the same order and wait time count once.
    """
    if per_order:
        order_waits = line_counts.select(
            "order_id", "runner_id", "wait_seconds"
        ).distinct()
        line_counts = order_waits.withColumn("items", lit(1))
    return line_counts.groupBy("runner_id").agg(
        _weighted_mean_minutes("wait_seconds", col("items"))
    )


def prep_time_by_order(line_counts: DataFrame) -> DataFrame:
    """Count pizzas per order and wait time. Lines added to an order later get a separate row."""
    grouped = line_counts.groupBy("order_id", col("wait_seconds").alias("prep_seconds"))
    return grouped.agg(F.sum("items").alias("items"))


def prep_time_by_order_size(line_counts: DataFrame) -> DataFrame:
    """Compute the mean wait in minutes by the number of pizzas prepared together."""
    return (
        prep_time_by_order(line_counts)
        .groupBy("items")
        .agg(_weighted_mean_minutes("prep_seconds", lit(1)))
    )


def prep_time_relationship(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wait minutes on order size and compute their correlation.

    `orders` is the output of `orders.lines.summarize_orders`. Statistics that are undefined because
    order size or wait time is constant are null.
    """
    wait_minutes = seconds_between(col("ordered_at"), col("pickup_at")) / 60
    observations = (
        orders.join(deliveries, "order_id")
        .select("items", wait_minutes.alias("minutes"))
        .dropna()
    )
    denominator = sqrt(regr_sxx("minutes", "items") * regr_syy("minutes", "items"))
    correlation = try_divide(regr_sxy("minutes", "items"), denominator)
    # Compare min and max, since merging partial variances of a constant can give just above 0.
    sizes_vary, waits_vary = (
        F.min(column) < F.max(column) for column in ("items", "minutes")
    )
    return observations.agg(
        count("*").alias("orders"),
        when(sizes_vary, regr_slope("minutes", "items")).alias("minutes_per_pizza"),
        when(sizes_vary, regr_intercept("minutes", "items")).alias("base_minutes"),
        when(sizes_vary & waits_vary, correlation).alias("correlation"),
    )


def approx_pickup_quantiles(lines: DataFrame, sketch_size: int = 4000) -> DataFrame:
    """Estimate the p50, p90 and p99 wait times per order hour.

    Uses KLL sketches, which have a rank error of about 0.1% at the default size. Each quantile is
    an observed value, with no interpolation.
    """
    order_hour = hour_of_day(col("order_time")).alias("order_hour")
    sketch = kll_sketch_agg_bigint("wait_seconds", sketch_size)
    merged_sketch = kll_merge_agg_bigint("sketch", sketch_size)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(_QUANTILES.values()))
    )
    hourly_quantiles = (
        lines.where(col("wait_seconds").isNotNull())
        .select(order_hour, merge_group(), "wait_seconds")
        .groupBy("order_hour", "merge_group")
        .agg(count("*").alias("items"), sketch.alias("sketch"))
        .groupBy("order_hour")
        .agg(F.sum("items").alias("items"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return hourly_quantiles.select("order_hour", "items", *quantile_cols)


def _weighted_mean_minutes(seconds_col: str, weight: Column) -> Column:
    total_weight = F.sum(when(isnotnull(seconds_col), weight))
    mean = rounded_ratio(
        F.sum(col(seconds_col) * weight), total_weight * 60, decimals=1
    )
    return mean.alias("avg_minutes")

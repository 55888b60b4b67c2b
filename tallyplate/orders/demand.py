"""Order volume and active customer counts over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    dayname,
    explode,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    sequence,
    sort_array,
    to_date,
    transform,
    when,
)

from tallyplate.functions import hour_of_day, total
from tallyplate.orders.lines import filter_with_order_time

_GROUPING_LEVELS = ["weekday_hour", "weekday", "hour", "total"]
_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Cube cells are encoded as integers with decimal digits LWHH: grouping level, weekday and hour.
_LEVEL, _WEEKDAY = 1000, 100
_NO_WEEKDAY, _NO_HOUR = 9 * _WEEKDAY, 99


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Count pizzas by hour of day. Lines without an order time are grouped under null."""
    hour = hour_of_day(col("order_time")).alias("order_hour")
    return lines.groupBy(hour).agg(F.count("*").alias("items"))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Count pizzas by weekday (`Mon`-`Sun`). Lines without an order time are grouped under null."""
    weekday = dayname("order_time").alias("weekday")
    return lines.groupBy(weekday).agg(F.count("*").alias("items"))


def demand_subtotals(lines: DataFrame) -> DataFrame:
    """Return exact pizza, order and customer counts by weekday and hour, by each, and overall.

    A cube with two distinct counts would expand every line twelve times before the shuffle.
    Instead, each order and customer is aggregated to its set of hour-of-week slots (at most 168),
    and only the distinct sets are exploded into cube cells. Pizzas are counted per slot in the
    same pass.
    """
    slot = F.weekday("order_time") * _WEEKDAY + F.hour("order_time")
    slot = coalesce(slot, lit(_NO_WEEKDAY + _NO_HOUR))
    metric_keys = {"items": "slot", "orders": "order_id", "customers": "customer_id"}
    metric_key = posexplode(array(*metric_keys.values())).alias("figure", "subject")
    slots = sort_array(collect_set("slot")).alias("slots")
    weight = when(col("figure") == 0, F.count("*")).otherwise(1).alias("weight")
    cell = explode(array_distinct(flatten(transform("slots", _cube_cells)))).alias(
        "cell"
    )
    counts = (
        lines.withColumn("slot", slot)
        .select("slot", metric_key)
        .dropna()
        .groupBy("figure", "subject")
        .agg(slots, weight)
        .groupBy("figure", "slots")
        .agg(F.sum("weight").alias("weight"))
        .select(cell, "figure", "weight")
    )
    # Add a placeholder so the grand total row exists even for empty input.
    grand_total = _cube_cells(lit(0))[_GROUPING_LEVELS.index("total")]
    total_row = lines.sparkSession.range(1, numPartitions=1).select(
        grand_total.alias("cell")
    )
    metrics = [
        total(when(col("figure") == index, col("weight"))).alias(name)
        for index, name in enumerate(metric_keys)
    ]
    cells = (
        counts.unionByName(total_row, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*metrics)
    )
    return cells.select(*_cell_labels(col("cell")), *metric_keys)


def unusual_days(
    orders: DataFrame, weeks: int = 5, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Count `orders` per date, filling gaps with zero, and label anomalies in `verdict`.

    The input comes from `summarize_orders`. The baseline, `usual`, is the median for the same
    weekday over an odd number of preceding `weeks`, so it is robust to a single outlier. `high` and
    `low` are thresholds as multiples of the baseline. `verdict` is null without enough history.
    """
    if weeks % 2 != 1:
        raise ValueError("the median is a whole number only for an odd number of weeks")
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    date_window = Window.orderBy("order_date")
    order_date = col("order_date")
    gap_end = coalesce(date_sub(lead(order_date).over(date_window), 1), order_date)
    daily_counts = (
        orders.where(col("ordered_at").isNotNull())
        .groupBy(to_date("ordered_at").alias("order_date"))
        .count()
        .withColumn("dates", sequence(order_date, gap_end))
        .select("count", posexplode("dates").alias("days_later", "order_date"))
        .select(
            order_date,
            when(col("days_later") == 0, col("count")).otherwise(0).alias("orders"),
        )
    )
    lags = [lag("orders", 7 * week).over(date_window) for week in range(1, weeks + 1)]
    median = when(lags[-1].isNotNull(), sort_array(array(*lags))[weeks // 2])
    count, baseline = col("orders"), col("usual")
    label = when(count > high * baseline, "high").when(count < low * baseline, "low")
    with_baseline = daily_counts.withColumn("usual", median)
    return with_baseline.withColumn(
        "verdict", label.when(baseline.isNotNull(), "normal")
    )


def daily_customer_sketches(lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return daily `items` and a HyperLogLog `sketch` of customers, excluding null customer IDs.

    At the default size a sketch takes about 8 KB and has a standard error below 1%.
    """
    valid_lines = filter_with_order_time(lines).where(col("customer_id").isNotNull())
    return valid_lines.groupBy(to_date("order_time").alias("order_date")).agg(
        F.count("*").alias("items"),
        hll_sketch_agg("customer_id", log2_buckets).alias("sketch"),
    )


def active_customers(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers from sketches, per day and over a trailing window of `days`."""
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(date_add("order_date", "age").alias("order_date"))
        .agg(
            F.max(when(is_same_day, col("items"))).alias("items"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("customers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{days}d"),
        )
        .where(col("items").isNotNull())
    )


def _cube_cells(slot: Column) -> Column:
    """Return the encoded cube cell for an hour-of-week slot at each of the `_GROUPING_LEVELS`."""
    hour = slot % _WEEKDAY
    cells = [
        slot,
        slot - hour + _NO_HOUR,
        hour + _NO_WEEKDAY,
        lit(_NO_WEEKDAY + _NO_HOUR),
    ]
    return array(*[cell + level * _LEVEL for level, cell in enumerate(cells)])


def _cell_labels(cell: Column) -> list[Column]:
    return [
        get(lit(_GROUPING_LEVELS), (cell / _LEVEL).cast("int")).alias("level"),
        get(lit(_WEEKDAYS), (cell % _LEVEL / _WEEKDAY).cast("int")).alias("weekday"),
        nullif(cell % _WEEKDAY, lit(_NO_HOUR)).cast("bigint").alias("order_hour"),
    ]

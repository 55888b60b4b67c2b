"""Pizza and order count metrics. Pass either all order lines or only delivered ones, as needed.

`item_counts` inputs come from `with_item_counts`, or from `aggregate_item_counts` grouped by the
columns that the metric needs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    to_date,
)

from tallyplate.operators import join_catalogue
from tallyplate.orders.lines import PICKUP_DEADLINE


def items_ordered(lines: DataFrame) -> DataFrame:
    """Return the total pizza count as a single row."""
    return lines.agg(count("*").alias("items"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    """Return the exact distinct order count as a single row."""
    return lines.agg(count_distinct("order_id").alias("orders"))


def items_by_product(
    item_counts: DataFrame, pizza_names: DataFrame, *group_cols: str
) -> DataFrame:
    """Count pizzas by name and `group_cols`, dropping unknown IDs and merging same-name IDs."""
    enriched = join_catalogue(item_counts, pizza_names, "pizza_id")
    return enriched.groupBy(*group_cols, "pizza_name").agg(
        F.sum("items").alias("items")
    )


def largest_orders(item_counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` orders by pizza count, breaking ties by lowest order ID."""
    order_sizes = item_counts.groupBy("order_id").agg(F.sum("items").alias("items"))
    return order_sizes.orderBy(desc("items"), "order_id").limit(k)


def changed_vs_unchanged(item_counts: DataFrame) -> DataFrame:
    """Count each customer's pizzas with and without any exclusions or extras."""
    return _count_changed_and_unchanged(item_counts, col("changed"))


def changed_vs_unchanged_as_written(item_counts: DataFrame) -> DataFrame:
    """Return the legacy changed/unchanged counts, which treat null exclusions as a change."""
    return _count_changed_and_unchanged(item_counts, col("changed_as_written"))


def items_with_both_changes(item_counts: DataFrame) -> DataFrame:
    """Count pizzas with both exclusions and extras. The count is null for empty input."""
    return item_counts.agg(F.sum("with_both_changes").alias("items"))


def order_funnel(
    orders: DataFrame, dispatches: DataFrame, deadline: timedelta = PICKUP_DEADLINE
) -> DataFrame:
    """Count daily `summarize_orders` rows placed, dispatched, delivered and picked up on time."""
    is_on_time = col("pickup_at") <= col("ordered_at") + lit(deadline)
    return (
        orders.join(dispatches, "order_id", "left")
        .groupBy(to_date("ordered_at").alias("order_date"))
        .agg(
            count("*").alias("placed"),
            count("delivered").alias("dispatched"),
            count_if("delivered").alias("delivered"),
            count_if(is_on_time).alias("picked_up_in_time"),
        )
    )


def _count_changed_and_unchanged(item_counts: DataFrame, changed: Column) -> DataFrame:
    return item_counts.groupBy("customer_id").agg(
        F.sum(changed).alias("changed"),
        F.sum(col("items") - changed).alias("unchanged"),
    )

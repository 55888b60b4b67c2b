"""Helpers for `customer_orders` lines. Each row is one pizza; identical rows count separately."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyplate.functions import is_blank

PICKUP_DEADLINE = timedelta(minutes=45)


def is_changed() -> Column:
    """Return whether a line has any exclusions or extras, including unparseable ones."""
    return ~(is_blank(col("exclusions")) & is_blank(col("extras")))


def filter_with_order_time(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null order time."""
    return lines.where(col("order_time").isNotNull())


def with_item_counts(lines: DataFrame) -> DataFrame:
    """Add the item count columns to each line as 0/1 indicators, without aggregating."""
    return lines.withColumns(_item_count_columns())


def aggregate_item_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count total `items` and items of each customisation type, by order and `group_cols`.

    Even a large catering order reduces to a few rows, so the result can be joined without salting.
    """
    sums = [F.sum(count).alias(name) for name, count in _item_count_columns().items()]
    return lines.groupBy("order_id", *group_cols).agg(*sums)


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its customer, earliest time (`ordered_at`) and `items` count.

    If an order's lines have conflicting values, the minimum non-null value is used.
    """
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("ordered_at"),
        F.count("*").alias("items"),
    )


def _item_count_columns() -> dict[str, Column]:
    conditions = {
        "items": lit(True),
        "changed": is_changed(),
        "changed_as_written": is_changed() | col("exclusions").isNull(),
        "with_both_changes": ~is_blank(col("exclusions")) & ~is_blank(col("extras")),
    }
    return {name: condition.cast("bigint") for name, condition in conditions.items()}

"""Food recall lists, written as a single version so that they stay consistent."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyplate.recipes import tracing
from tallyplate.sources import Tables, current_version, replacing, scratch_folder
from tallyplate.sources.files import child


class RecallLists(NamedTuple):
    """Potentially affected orders, customers to notify, and orders with no known customer."""

    affected_orders: DataFrame
    customers_to_notify: DataFrame
    anonymous_orders: DataFrame


def trace_ingredient_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingredient: str = "Capers",
    first_day: date = date(2021, 3, 1),
    last_day: date = date(2021, 3, 31),
) -> DataFrame:
    """Write the orders that may have contained a recalled ingredient, and the customers to notify.

    Lines with no timestamp are included because they may fall within the date range. Return the
    stored orders. The three lists atomically replace those of the previous run.
    """
    if first_day > last_day:
        raise ValueError(f"the recall ends on {last_day}, before it starts")
    raw = Tables(spark, data_dir)
    path = output_dir or scratch_folder(spark, "recall")
    candidates = tracing.filter_possibly_in_date_range(
        raw.customer_orders, first_day, last_day
    )
    affected = tracing.filter_lines_with_ingredient(
        candidates, raw.pizza_recipes, raw.pizza_toppings, ingredient
    )
    orders = tracing.find_affected_orders(
        affected, raw.customer_orders, raw.runner_orders
    )
    with replacing(spark, path) as folder:
        orders.write.parquet(child(folder, "affected_orders"))
        stored = spark.read.schema(orders.schema).parquet(
            child(folder, "affected_orders")
        )
        tracing.customers_to_notify(stored).write.parquet(
            child(folder, "customers_to_notify")
        )
        tracing.anonymous_orders(stored).write.parquet(
            child(folder, "anonymous_orders")
        )
    return stored


def read_recall(spark: SparkSession, output_dir: str) -> RecallLists:
    """Read the current version of the recall lists."""
    folder = current_version(spark, output_dir)
    return RecallLists(
        *(spark.read.parquet(child(folder, name)) for name in RecallLists._fields)
    )

"""Trace an ingredient through recipes, exclusions and extras to affected orders and customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from tallyplate.delivery.reports import is_delivered
from tallyplate.functions import digit_pieces
from tallyplate.operators import join_catalogue, look_up_each, sift
from tallyplate.recipes.catalogue import parse_recipes
from tallyplate.sources import materialize

PLACED = "placed"
FAILED = "failed"
DELIVERED = "delivered"


def filter_possibly_in_date_range(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep lines whose `order_time` is null or within the inclusive date range."""
    order_time = col("order_time")
    bounds = start_date, end_date + timedelta(days=1)
    start, end = (lit(day.isoformat()).cast("timestamp_ntz") for day in bounds)
    return lines.where(
        order_time.isNull() | ((order_time >= start) & (order_time < end))
    )


def filter_lines_with_ingredient(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    ingredient: str,
) -> DataFrame:
    """Keep lines with a recipe topping or extra whose name exactly matches `ingredient`.

    An exclusion removes only that specific topping id, and only from the recipe.
    """
    ids = pizza_toppings.where(col("topping_name") == ingredient)
    ids = ids.select("topping_id", col("topping_id").alias("traced"))
    recipes = look_up_each(parse_recipes(pizza_recipes), ids, "recipe")
    parsed = look_up_each(
        lines.withColumn("added", digit_pieces(col("extras"))), ids, "added"
    )
    joined = join_catalogue(
        parsed, recipes.where(size("recipe") > 0), "pizza_id", "left"
    )
    remaining_ids = array_except("recipe", digit_pieces(col("exclusions")))
    return joined.where((size("added") > 0) | (size(remaining_ids) > 0)).select(
        lines.columns
    )


def find_affected_orders(
    affected_lines: DataFrame, lines: DataFrame, runner_orders: DataFrame
) -> DataFrame:
    """Return each affected order with all its `customer_ids`, affected `pizzas` and `status`.

    `certain` is true if any affected line has an order time. Typically few orders are affected,
    so most unrelated lines and runner reports are filtered out before the shuffle.
    """
    aggs = count("*").alias("pizzas"), bool_or(isnotnull("order_time")).alias("certain")
    orders = materialize(affected_lines.groupBy("order_id").agg(*aggs), "affected")
    status = when(is_delivered(), DELIVERED).otherwise(FAILED).alias("status")
    order_records = lines.select("order_id", "customer_id").unionByName(
        runner_orders.select("order_id", status), allowMissingColumns=True
    )
    candidates, _ = sift(order_records, orders, "order_id")
    order_details = candidates.groupBy("order_id").agg(
        sort_array(collect_set("customer_id")).alias("customer_ids"),
        coalesce(F.max("status"), lit(PLACED)).alias("status"),
    )
    columns = ["order_id", "customer_ids", "pizzas", "certain", "status"]
    return orders.join(order_details, "order_id").select(columns)


def customers_to_notify(orders: DataFrame) -> DataFrame:
    """Count non-failed orders per customer in the output of `find_affected_orders`."""
    customers = orders.where(_is_possibly_delivered()).select(
        explode("customer_ids").alias("customer_id")
    )
    return customers.groupBy("customer_id").agg(count("*").alias("orders"))


def anonymous_orders(orders: DataFrame) -> DataFrame:
    """Return non-failed orders from `find_affected_orders` that have no customer to notify."""
    return orders.where(_is_possibly_delivered() & (size("customer_ids") == 0))


def _is_possibly_delivered() -> Column:
    return col("status") != FAILED

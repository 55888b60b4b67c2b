"""Entry points that run the kitchen analyses on a directory of raw tables with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.delivery.reports import (
    get_delivered_lines,
    get_dispatches,
    join_lines_with_reports,
)
from tallyplate.recipes import catalogue, changes, tickets, usage
from tallyplate.sources import Tables


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standard ingredients of each pizza."""
    raw = Tables(spark, data_dir)
    return catalogue.recipe_ingredients(
        raw.pizza_recipes, raw.pizza_names, raw.pizza_toppings
    )


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently added topping."""
    raw = Tables(spark, data_dir)
    return changes.most_requested(raw.customer_orders, raw.pizza_toppings, "extras")


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently excluded topping."""
    raw = Tables(spark, data_dir)
    return changes.most_requested(raw.customer_orders, raw.pizza_toppings, "exclusions")


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested exclusion or extra."""
    raw = Tables(spark, data_dir)
    return changes.order_line_changes(raw.customer_orders, raw.pizza_toppings)


def recipe_exclusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exclusion rate of each pizza's standard toppings, to inform recipe changes."""
    raw = Tables(spark, data_dir)
    return changes.recipe_exclusion_rates(
        raw.customer_orders, raw.pizza_recipes, raw.pizza_toppings
    )


def topping_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extras that customers substitute for each excluded topping."""
    raw = Tables(spark, data_dir)
    return changes.topping_swaps(raw.customer_orders, raw.pizza_toppings)


def frequent_extra_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extras that are frequently ordered together, as candidates for bundles."""
    raw = Tables(spark, data_dir)
    return changes.frequent_extra_sets(raw.customer_orders, raw.pizza_toppings)


def approx_frequent_customizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent pizza customisations, as candidates for the menu."""
    return changes.approx_frequent_customizations(
        Tables(spark, data_dir).customer_orders
    )


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ordered pizza with its exclusions and extras."""
    raw = Tables(spark, data_dir)
    return tickets.order_labels(
        raw.customer_orders, raw.pizza_names, raw.pizza_toppings
    )


def order_labels_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy labels, which merge pizzas of the same type within an order."""
    raw = Tables(spark, data_dir)
    return tickets.order_labels_as_written(
        raw.customer_orders, raw.pizza_names, raw.pizza_toppings
    )


def ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each ordered pizza and list its ingredients after exclusions and extras."""
    raw = Tables(spark, data_dir)
    return tickets.ingredient_lists(
        raw.customer_orders, raw.pizza_recipes, raw.pizza_names, raw.pizza_toppings
    )


def ingredient_lists_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy ingredient lists, which ignore extras that are not in the recipe."""
    raw = Tables(spark, data_dir)
    return tickets.ingredient_lists_as_written(
        raw.customer_orders, raw.pizza_recipes, raw.pizza_names, raw.pizza_toppings
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portions of each ingredient used in delivered pizzas."""
    raw = Tables(spark, data_dir)
    delivered = get_delivered_lines(raw.customer_orders, raw.runner_orders)
    return usage.ingredient_usage(delivered, raw.pizza_recipes, raw.pizza_toppings)


def daily_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered portions per day with a rolling 7-day total, for stock planning."""
    raw = Tables(spark, data_dir)
    delivered = get_delivered_lines(raw.customer_orders, raw.runner_orders)
    return usage.daily_ingredient_usage(
        delivered, raw.pizza_recipes, raw.pizza_toppings
    )


def wasted_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portions of each ingredient in orders that were dispatched but never delivered."""
    raw = Tables(spark, data_dir)
    lines = join_lines_with_reports(
        raw.customer_orders, get_dispatches(raw.runner_orders)
    )
    return usage.wasted_ingredients(lines, raw.pizza_recipes, raw.pizza_toppings)

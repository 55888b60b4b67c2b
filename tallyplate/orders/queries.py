"""Entry points that run the order queries on a directory of raw tables with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.delivery.reports import count_delivered_lines, get_dispatches
from tallyplate.orders import demand, metrics
from tallyplate.orders.lines import with_item_counts, summarize_orders
from tallyplate.sources import Tables, scratch_folder, store
from tallyplate.sources.files import child


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered."""
    return metrics.items_ordered(Tables(spark, data_dir).customer_orders)


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders placed."""
    return metrics.distinct_orders(Tables(spark, data_dir).customer_orders)


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas by product."""
    raw = Tables(spark, data_dir)
    return metrics.items_by_product(
        _delivered_item_counts(raw, "pizza_id"), raw.pizza_names
    )


def ordered_by_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by customer and product."""
    raw = Tables(spark, data_dir)
    return metrics.items_by_product(
        with_item_counts(raw.customer_orders), raw.pizza_names, "customer_id"
    )


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order with the most pizzas."""
    return metrics.largest_orders(_delivered_item_counts(Tables(spark, data_dir)))


def changed_vs_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without customisations."""
    return metrics.changed_vs_unchanged(
        _delivered_item_counts(Tables(spark, data_dir), "customer_id")
    )


def changed_vs_unchanged_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy changed/unchanged counts, which treat null exclusions as a change."""
    raw = Tables(spark, data_dir)
    return metrics.changed_vs_unchanged_as_written(
        _delivered_item_counts(raw, "customer_id")
    )


def delivered_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas with both exclusions and extras."""
    return metrics.items_with_both_changes(
        _delivered_item_counts(Tables(spark, data_dir))
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order funnel from placement to on-time pickup."""
    raw = Tables(spark, data_dir)
    return metrics.order_funnel(
        summarize_orders(raw.customer_orders), get_dispatches(raw.runner_orders)
    )


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by hour of day."""
    return demand.volume_by_hour(Tables(spark, data_dir).customer_orders)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by weekday."""
    return demand.volume_by_weekday(Tables(spark, data_dir).customer_orders)


def demand_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by weekday and hour, with subtotals and a grand total, for staff planning."""
    return demand.demand_subtotals(Tables(spark, data_dir).customer_orders)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate daily and 28-day active customers."""
    sketches = demand.daily_customer_sketches(Tables(spark, data_dir).customer_orders)
    output_dir = output_dir or scratch_folder(spark, "active-customers")
    return demand.active_customers(
        store(sketches, child(output_dir, "daily_customer_sketches"))
    )


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous order volume, which may indicate peaks, closures or missing data."""
    return demand.unusual_days(
        summarize_orders(Tables(spark, data_dir).customer_orders)
    )


def _delivered_item_counts(raw: Tables, *group_cols: str) -> DataFrame:
    return count_delivered_lines(raw.customer_orders, raw.runner_orders, *group_cols)

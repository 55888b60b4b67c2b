"""Parse and deduplicate `runner_orders` for the delivery analyses.

Courier reports contain free text and are sometimes sent more than once. Resent reports are exact
duplicates, so it is safe to keep any one row per order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from tallyplate.functions import (
    NULL_TEXT,
    first_number,
    parse_timestamp,
    seconds_between,
)
from tallyplate.operators import having_key_in, join_many_to_one, spread_alike
from tallyplate.operators.planning import is_auto_broadcastable
from tallyplate.orders.lines import with_item_counts, aggregate_item_counts


def is_delivered() -> Column:
    """Return a predicate for raw reports that have a pickup time, even an unparseable one.

    The source data has no other indicator of delivery status.
    """
    return col("pickup_time").isNotNull() & (col("pickup_time") != NULL_TEXT)


def parse_report_columns() -> list[Column]:
    """Return expressions that parse a report into `delivered`, `pickup_at`, `km` and `minutes`."""
    return [
        is_delivered().alias("delivered"),
        parse_timestamp(col("pickup_time")).alias("pickup_at"),
        first_number(col("distance")).alias("km"),
        first_number(col("duration")).alias("minutes"),
    ]


def deduplicate_by_order(runner_orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `order_id`, `runner_id` and the given columns, keeping one row per order.

    Text is parsed before deduplication to reduce the amount of data shuffled.
    """
    return runner_orders.select("order_id", "runner_id", *columns).dropDuplicates(
        ["order_id"]
    )


def get_dispatches(runner_orders: DataFrame) -> DataFrame:
    """Return one parsed row per dispatched order, delivered or not."""
    return deduplicate_by_order(runner_orders, *parse_report_columns())


def get_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Return one parsed row per delivered order."""
    return get_dispatches(runner_orders.where(is_delivered()))


def get_trips(runner_orders: DataFrame) -> DataFrame:
    """Return valid deliveries with their speed in `km_per_minute`.

    A valid delivery has a parseable pickup time and a positive distance and duration.
    """
    is_valid = col("pickup_at").isNotNull() & (col("km") > 0) & (col("minutes") > 0)
    valid_deliveries = get_deliveries(runner_orders).where(is_valid).drop("delivered")
    return valid_deliveries.withColumn("km_per_minute", try_divide("km", "minutes"))


def get_courier_trips(runner_orders: DataFrame) -> DataFrame:
    """Return trips with a non-null `runner_id`."""
    return get_trips(runner_orders.where(col("runner_id").isNotNull()))


def get_delivered_lines(
    customer_orders: DataFrame, runner_orders: DataFrame, flag: str | None = None
) -> DataFrame:
    """Return the order lines of delivered orders.

    If `flag` is set, return all lines with a column of that name marking the delivered ones.
    """
    return having_key_in(
        customer_orders, runner_orders.where(is_delivered()), "order_id", flag
    )


def join_lines_with_reports(
    customer_orders: DataFrame, parsed_reports: DataFrame
) -> DataFrame:
    """Join order lines to the given dispatches or deliveries and add `wait_seconds`."""
    return with_wait_seconds(
        join_many_to_one(customer_orders, parsed_reports, "order_id")
    )


def join_line_counts(line_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the output of `aggregate_item_counts` to a DataFrame with one row per order.

    Both sides are co-partitioned so that tasks stay small as the tables grow. A semi join would not
    work here, because Spark pushes it below the repartition that controls task size.
    """
    line_counts, orders = spread_alike(["order_id"], line_counts, orders)
    return line_counts.join(orders, "order_id")


def count_delivered_lines(
    customer_orders: DataFrame, runner_orders: DataFrame, *group_cols: str
) -> DataFrame:
    """Return delivered line counts, where each row covers lines sharing an order and `group_cols`.

    Lines are pre-aggregated only if the join requires a shuffle.
    """
    delivered_ids = runner_orders.where(is_delivered()).select("order_id")
    if is_auto_broadcastable(delivered_ids):
        return with_item_counts(customer_orders).join(
            delivered_ids, "order_id", "left_semi"
        )
    return join_line_counts(
        aggregate_item_counts(customer_orders, *group_cols), delivered_ids.distinct()
    )


def count_reported_lines(
    customer_orders: DataFrame, parsed_reports: DataFrame, *group_cols: str
) -> DataFrame:
    """Return line counts like `count_delivered_lines`, joined to dispatches or deliveries.

    Lines are pre-aggregated if the join requires a shuffle, and left as is for a broadcast join.
    """
    if is_auto_broadcastable(parsed_reports):
        return with_item_counts(customer_orders).join(parsed_reports, "order_id")
    return join_line_counts(
        aggregate_item_counts(customer_orders, *group_cols), parsed_reports
    )


def with_wait_seconds(reported_lines: DataFrame) -> DataFrame:
    """Add `wait_seconds` from order to pickup. It can be negative, or null if either time is."""
    wait_seconds = seconds_between(col("order_time"), col("pickup_at"))
    return reported_lines.withColumn("wait_seconds", wait_seconds)

"""The four recurring reports. Each writes a set of results and returns their control totals.

A report computes expensive shared intermediates only once. Each result is published as the current
version of its own folder, so an interruption or rerun never leaves a partial or duplicated result.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from tallyplate.delivery import couriers, speed, waits
from tallyplate.delivery.reports import (
    get_delivered_lines,
    get_deliveries,
    get_dispatches,
    join_line_counts,
    with_wait_seconds,
)
from tallyplate.loyalty import customers, items, membership, points, products
from tallyplate.orders import demand, metrics
from tallyplate.orders.lines import with_item_counts, aggregate_item_counts
from tallyplate.plans.concurrency import run_concurrently
from tallyplate.recipes import catalogue, changes, tickets, usage
from tallyplate.sources import Tables, cached, scratch_folder, staged, store
from tallyplate.sources.files import child


class ReportResult(NamedTuple):
    """A result's rows and an optional column to sum as a control total for reconciliation."""

    rows: DataFrame
    control: Column | str | None = None


def loyalty_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eleven customer and loyalty results, aggregating by customer and day only once."""
    raw = Tables(spark, data_dir)
    sales_tables = (raw.purchases, raw.menu)
    members = raw.members
    with (
        cached(
            items.aggregate_customer_days(*sales_tables).repartition("customer_id")
        ) as customer_days,
        cached(items.join_members(customer_days, members)) as member_days,
        cached(
            items.tallies(*sales_tables).repartition("customer_id")
        ) as purchase_counts,
    ):
        results = {
            "membership_timeline": ReportResult(
                membership.membership_timeline(purchase_counts, raw.menu, members),
                "ranking",
            ),
            "customer_spend": ReportResult(
                customers.customer_spend(customer_days), "total_spent"
            ),
            "customer_visit_days": ReportResult(
                customers.customer_visit_days(raw.purchases), "visit_days"
            ),
            "first_purchases": ReportResult(
                customers.first_purchases(purchase_counts, raw.menu)
            ),
            "best_seller_by_customer": ReportResult(
                products.best_seller_by_customer(*sales_tables), "purchases"
            ),
            "customer_favorites": ReportResult(
                customers.customer_favorites(*sales_tables)
            ),
            "first_purchases_as_member": ReportResult(
                membership.first_purchases_as_member(purchase_counts, raw.menu, members)
            ),
            "last_purchases_before_joining": ReportResult(
                membership.last_purchases_before_joining(
                    purchase_counts, raw.menu, members
                )
            ),
            "spend_before_joining": ReportResult(
                membership.spend_before_joining(member_days), "total_spent"
            ),
            "loyalty_points": ReportResult(
                points.loyalty_points(customer_days), "points"
            ),
            "promotion_points": ReportResult(
                points.promotion_points(member_days), "points"
            ),
        }
        return publish(spark, results, output_dir)


def order_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten order results, filtering and aggregating delivered orders only once."""
    raw = Tables(spark, data_dir)
    lines = raw.customer_orders
    pizza_names = raw.pizza_names
    with (
        cached(
            get_deliveries(raw.runner_orders).select("order_id", "runner_id")
        ) as deliveries,
        cached(
            join_line_counts(
                aggregate_item_counts(lines, "customer_id"),
                deliveries.select("order_id"),
            )
        ) as delivered,
    ):
        pizza_counts = join_line_counts(
            aggregate_item_counts(lines, "pizza_id"), deliveries.select("order_id")
        )
        results = {
            "items_ordered": ReportResult(metrics.items_ordered(lines), "items"),
            "distinct_orders": ReportResult(metrics.distinct_orders(lines), "orders"),
            "deliveries_by_courier": ReportResult(
                couriers.deliveries_by_courier(deliveries), "delivered"
            ),
            "delivered_by_product": ReportResult(
                metrics.items_by_product(pizza_counts, pizza_names), "items"
            ),
            "ordered_by_customer_product": ReportResult(
                metrics.items_by_product(
                    with_item_counts(lines), pizza_names, "customer_id"
                ),
                "items",
            ),
            "largest_delivered_order": ReportResult(
                metrics.largest_orders(delivered), "items"
            ),
            "changed_vs_unchanged": ReportResult(
                metrics.changed_vs_unchanged(delivered), "changed"
            ),
            "delivered_with_both_changes": ReportResult(
                metrics.items_with_both_changes(delivered), "items"
            ),
            "volume_by_hour": ReportResult(demand.volume_by_hour(lines), "items"),
            "volume_by_weekday": ReportResult(demand.volume_by_weekday(lines), "items"),
        }
        return publish(spark, results, output_dir)


def delivery_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight delivery results, parsing reports and joining order lines only once."""
    raw = Tables(spark, data_dir)
    runners = raw.runners
    columns = [
        "order_id",
        "customer_id",
        "items",
        "runner_id",
        "delivered",
        "km",
        "wait_seconds",
    ]
    item_counts = aggregate_item_counts(
        raw.customer_orders, "customer_id", "order_time"
    )
    with (
        cached(get_dispatches(raw.runner_orders)) as dispatches,
        cached(
            with_wait_seconds(join_line_counts(item_counts, dispatches)).select(
                *columns
            )
        ) as enriched,
    ):
        deliveries = dispatches.where("delivered")
        wait_times = enriched.where("delivered")
        results = {
            "weekly_signups": ReportResult(couriers.weekly_signups(runners), "signups"),
            "pickup_minutes_by_courier": ReportResult(
                waits.pickup_minutes_by_courier(wait_times), "avg_minutes"
            ),
            "prep_time_by_order": ReportResult(
                waits.prep_time_by_order(wait_times), "prep_seconds"
            ),
            "prep_time_by_order_size": ReportResult(
                waits.prep_time_by_order_size(wait_times), "avg_minutes"
            ),
            "distance_by_customer": ReportResult(
                speed.distance_by_customer(enriched), "avg_km"
            ),
            "duration_range": ReportResult(
                speed.duration_range(dispatches), "range_minutes"
            ),
            "delivery_speed": ReportResult(
                speed.delivery_speed(deliveries), "km_per_minute"
            ),
            "courier_success_rate": ReportResult(
                couriers.courier_success_rate(dispatches), "delivered"
            ),
        }
        return publish(spark, results, output_dir)


def ingredient_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six recipe and ingredient results, counting requested toppings only once.

    Text results use the sum of their string lengths as the control total.
    """
    raw = Tables(spark, data_dir)
    lines = raw.customer_orders
    recipes = raw.pizza_recipes
    pizza_names = raw.pizza_names
    toppings = raw.pizza_toppings
    flagged_lines = get_delivered_lines(lines, raw.runner_orders, flag="delivered")
    with staged(
        usage.Requests.of(flagged_lines, "delivered").counts, "requests"
    ) as counts:
        requests = usage.Requests(counts)
        results = {
            "ingredient_lists": ReportResult(
                tickets.ingredient_lists(lines, recipes, pizza_names, toppings),
                length("ingredient_list"),
            ),
            "order_labels": ReportResult(
                tickets.order_labels(lines, pizza_names, toppings), length("label")
            ),
            "ingredient_usage": ReportResult(
                usage.ingredient_usage(requests.where("delivered"), recipes, toppings),
                "portions",
            ),
            "top_extra": ReportResult(
                changes.most_requested(requests, toppings, "extras"), "times"
            ),
            "top_exclusion": ReportResult(
                changes.most_requested(requests, toppings, "exclusions"), "times"
            ),
            "recipe_ingredients": ReportResult(
                catalogue.recipe_ingredients(recipes, pizza_names, toppings),
                length("topping_name"),
            ),
        }
        return publish(spark, results, output_dir)


def publish(
    spark: SparkSession, results: Mapping[str, ReportResult], output_dir: str | None
) -> DataFrame:
    """Write each result and return its `row_count` and `control_total`, read back from storage.

    The totals are integers unless one of the report's control columns has a fractional type.
    """
    folder = output_dir or scratch_folder(spark, "report")

    def write_and_summarize(name: str) -> DataFrame:
        df, control = results[name]
        control_total = lit(None).cast("bigint") if control is None else F.sum(control)
        return store(df, child(folder, name)).agg(
            lit(name).alias("result"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, results, write_and_summarize).values(),
    )

"""Per-customer spend, visit and product preference metrics.

`sales` is the output of `items.price_items` or the pre-aggregated `items.aggregate_customer_days`.
`item_counts` comes from `items.tallies`; `first_purchases` also accepts
`items.partial_item_counts`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    posexplode,
    sort_array,
    unix_date,
    when,
)

from tallyplate.loyalty import items
from tallyplate.loyalty.rules import STANDARD_RULE, PointsRule
from tallyplate.operators import cut_points, top_per_group
from tallyplate.sources import materialize


def customer_spend(sales: DataFrame) -> DataFrame:
    """Return `total_spent` per customer at menu prices; null if none of their items has a price."""
    return sales.groupBy("customer_id").agg(F.sum("spent").alias("total_spent"))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Count the distinct days on which each customer made a purchase."""
    return purchases.groupBy("customer_id").agg(
        count_distinct("order_date").alias("visit_days")
    )


def first_purchases(item_counts: DataFrame, menu: DataFrame) -> DataFrame:
    """Return every menu item from each customer's first purchase date. Null dates sort last."""
    first_day_counts = top_per_group(
        item_counts, items.CUSTOMER_KEYS, asc_nulls_last("order_date")
    )
    return items.explode_item_counts(first_day_counts.drop("place"), menu).select(
        "customer_id", "product_name"
    )


def customer_favorites(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most frequently purchased product names, including ties.

    A null product name is returned only if the customer bought no named products.
    """
    by_name = items.join_menu(purchases, menu).groupBy("customer_id", "product_name")
    counts = by_name.agg(count("product_name").alias("times"))
    favorites = top_per_group(counts, ["customer_id"], desc("times"))
    return favorites.select("customer_id", "product_name")


def purchase_ranks(item_counts: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank each customer's purchased menu items by date in three ways.

    `date_rank` is a rank with gaps, `day_number` is a dense rank, and `position` is a row number
    with ties broken by product. All three are derived from running sums of the aggregated
    quantities, which avoids a window over individual items.
    """
    customer_window = Window.partitionBy(*items.CUSTOMER_KEYS).orderBy(
        asc_nulls_last("order_date"), "product_id"
    )
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier_items = F.sum("quantity").over(running_window) - col("quantity")
    is_new_day = ~lag("order_date").over(customer_window).eqNullSafe(col("order_date"))
    day_offset = when(
        col("is_new_day") | (col("earlier_items") == 0), col("earlier_items")
    )
    with_offsets = item_counts.withColumns(
        {"earlier_items": earlier_items, "is_new_day": is_new_day}
    )
    date_rank = F.max(day_offset).over(running_window) + 1
    day_number = count(day_offset).over(running_window)
    ranked = with_offsets.withColumns(
        {"date_rank": date_rank, "day_number": day_number}
    )
    return items.explode_item_counts(ranked.drop("is_new_day"), menu).select(
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "date_rank",
        "day_number",
        (col("earlier_items") + col("copy") + 1).alias("position"),
    )


def customer_profile(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rule: PointsRule = STANDARD_RULE,
) -> DataFrame:
    """Build one row per known buyer or member: membership, visits, spend, points and favourites."""
    purchases = purchases.where(col("customer_id").isNotNull())
    visits = purchases.select("customer_id", "order_date").distinct()
    visit_stats = visits.groupBy("customer_id").agg(
        count("order_date").alias("visit_days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    profiles = (
        visit_stats.join(
            _aggregate_menu_totals(purchases, menu, rule), "customer_id", "left"
        )
        .join(members.withColumn("is_member", lit(True)), "customer_id", "full")
        .fillna(
            {
                "is_member": False,
                "visit_days": 0,
                "items": 0,
                "total_spent": 0,
                "points": 0,
            }
        )
    )
    return profiles.select(
        "customer_id",
        "is_member",
        "join_date",
        "visit_days",
        "first_date",
        "last_date",
        "items",
        "total_spent",
        "points",
        coalesce("favorites", array()).alias("favorites"),
    )


def customer_value_scores(
    purchases: DataFrame, menu: DataFrame, num_buckets: int = 5
) -> DataFrame:
    """Compute recency, frequency and spend (RFM) quantile scores per customer, starting at 1.

    A score is 1 + floor(num_buckets * L / N), where L of the N customers have a lower value. That
    equals one plus the number of exact cut points below the value, which avoids a global sort.
    """
    activity = materialize(
        items.customer_activity(purchases, menu), "customer-activity"
    )
    metrics = {
        "recency_score": unix_date("last_date").cast("bigint"),
        "frequency_score": col("visit_days"),
        "spend_score": col("total_spent"),
    }
    metric_values = activity.select(
        posexplode(array(*metrics.values())).alias("measure", "value")
    )
    cuts_by_metric = dict(
        cut_points(metric_values, "measure", "value", num_buckets).collect()
    )
    return activity.withColumns(
        {
            score_name: _quantile_score(value, cuts_by_metric.get(metric_index, []))
            for metric_index, (score_name, value) in enumerate(metrics.items())
        }
    )


def _quantile_score(value: Column, cuts: list[int]) -> Column:
    return sum(((value > cut).cast("bigint") for cut in cuts), lit(1).cast("bigint"))


def _aggregate_menu_totals(
    purchases: DataFrame, menu: DataFrame, rule: PointsRule
) -> DataFrame:
    product_totals = (
        items.join_menu(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("total_spent"),
            F.sum(rule.everyday_points()).alias("points"),
        )
    )
    named_items = when(col("product_name").isNotNull(), col("items"))
    max_items = F.max(named_items).over(Window.partitionBy("customer_id"))
    return (
        product_totals.withColumn(
            "favorite", when(named_items == max_items, col("product_name"))
        )
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("items", "total_spent", "points")
            ],
            sort_array(collect_list("favorite")).alias("favorites"),
        )
    )

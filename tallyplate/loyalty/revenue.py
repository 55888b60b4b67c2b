"""Restaurant revenue: daily sales by product and a month-over-month revenue bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from tallyplate.functions import total
from tallyplate.loyalty import items


def daily_sales(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate `items`, known `buyers`, `revenue` and `member_revenue` by date and menu product."""
    item_counts = items.tallies(purchases.where(col("order_date").isNotNull()), menu)
    spend = col("quantity") * col("price")
    return (
        items.join_menu(item_counts.join(members, "customer_id", "left"), menu)
        .groupBy("order_date", "product_id")
        .agg(
            F.sum("quantity").alias("items"),
            count("customer_id").alias("buyers"),
            total(spend).alias("revenue"),
            total(when(col("join_date") <= col("order_date"), spend)).alias(
                "member_revenue"
            ),
        )
    )


def monthly_revenue_bridge(menu_items: DataFrame) -> DataFrame:
    """Aggregate `customers`, `revenue` and `previous_revenue` by month and `movement`.

    A customer is `new` in their first month, `lost` in an inactive month after an active one, and
    `returned` in an active month after an inactive one. Otherwise their spend `grew`, `shrank` or
    was `steady`. Items with a null customer ID are treated as a single customer. No `lost` rows
    are returned after the last month with sales.
    """
    month = col("month_start")
    spend = col("spent")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    was_active = lag(month).over(customer_window) == add_months(month, -1)
    is_retained = lead(month).over(customer_window).eqNullSafe(add_months(month, 1))
    prev_spend = when(was_active, lag(spend).over(customer_window)).otherwise(0)
    movement = (
        when(was_active.isNull(), "new")
        .when(~was_active, "returned")
        .when(spend > prev_spend, "grew")
        .when(spend < prev_spend, "shrank")
        .otherwise("steady")
    )
    churn = when(
        ~is_retained, _movement_struct(add_months(month, 1), lit("lost"), lit(0), spend)
    )
    # An unpartitioned window is safe here because the input has only a few rows per month.
    last_month = F.max(when(col("movement") != "lost", month)).over(
        Window.partitionBy()
    )
    return (
        menu_items.where(col("order_date").isNotNull())
        .groupBy("customer_id", trunc("order_date", "month").alias("month_start"))
        .agg(total("price").alias("spent"))
        .select(
            array(_movement_struct(month, movement, spend, prev_spend), churn).alias(
                "moves"
            )
        )
        .select(inline("moves"))
        .groupBy("month_start", "movement")
        .agg(
            count("*").alias("customers"),
            F.sum("revenue").alias("revenue"),
            F.sum("previous_revenue").alias("previous_revenue"),
        )
        .withColumn("last_month", last_month)
        .where(month <= col("last_month"))
        .drop("last_month")
    )


def _movement_struct(
    month: Column, movement: Column, revenue: Column, prev_revenue: Column
) -> Column:
    return struct(
        month.alias("month_start"),
        movement.alias("movement"),
        revenue.alias("revenue"),
        prev_revenue.alias("previous_revenue"),
    )

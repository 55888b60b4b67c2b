"""Loyalty point balances.

`sales` comes from `items.price_items` or `items.aggregate_customer_days`, and `member_days` from
`items.build_member_days`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, trunc, unix_date

from tallyplate.functions import total
from tallyplate.loyalty import items
from tallyplate.loyalty.rules import STANDARD_RULE, PointsRule

PROMOTION_CUTOFF = date(2021, 2, 1)


def loyalty_points(sales: DataFrame) -> DataFrame:
    """Sum each customer's points without the promotion; null if none of their items has a price."""
    return sales.groupBy("customer_id").agg(F.sum("everyday_points").alias("points"))


def promotion_points(
    member_days: DataFrame, before: date = PROMOTION_CUTOFF
) -> DataFrame:
    """Sum each member's points before a cutoff date, including purchases made before joining."""
    before_cutoff = member_days.where(col("order_date") < before)
    return before_cutoff.groupBy("customer_id").agg(F.sum("points").alias("points"))


def promotion_cost(
    member_days: DataFrame, rule: PointsRule = STANDARD_RULE
) -> DataFrame:
    """Break down members' monthly points into base points, product bonus and promotion bonus.

    The promotion bonus is incremental: it excludes points that bonus products would earn anyway.
    """
    base_points = col("spent") * rule.rate
    month = trunc("order_date", "month").alias("month_start")
    return member_days.groupBy(month).agg(
        total(base_points).alias("base_points"),
        total(col("everyday_points") - base_points).alias("product_bonus"),
        total(col("points") - col("everyday_points")).alias("promotion_bonus"),
    )


def points_ledger(member_days: DataFrame) -> DataFrame:
    """Return each member's daily points and running `balance`."""
    daily_points = items.filter_attributable(member_days).fillna({"points": 0})
    balance = F.sum("points").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return daily_points.select(
        "customer_id", "order_date", "points", balance.alias("balance")
    )


def filter_promotion_members(
    purchases: DataFrame, members: DataFrame, rule: PointsRule = STANDARD_RULE
) -> DataFrame:
    """Keep members whose promotion period overlaps the date range of `purchases`.

    No other member can earn a promotion bonus on these purchases.
    """
    epoch_day = unix_date("order_date")
    min_join_day, max_join_day = purchases.agg(
        F.min(epoch_day) - (rule.promotion_days - 1), F.max(epoch_day)
    ).first()
    join_date_range = (
        date_from_unix_date(lit(bound).cast("int"))
        for bound in (min_join_day, max_join_day)
    )
    return members.where(col("join_date").between(*join_date_range))


def points_earned(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rule: PointsRule = STANDARD_RULE,
) -> DataFrame:
    """Return `items` and `points` per known customer, applying the promotion to members."""
    return (
        items.aggregate_customer_days(
            purchases.where(col("customer_id").isNotNull()), menu, rule
        )
        .join(members, "customer_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("items").alias("items"), total(rule.day_points()).alias("points"))
    )

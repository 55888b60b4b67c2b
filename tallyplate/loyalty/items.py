"""Shared transformations of `purchases` that feed the loyalty analyses.

Each purchases row is one item, and duplicate rows all count. The data can be heavily skewed toward
a walk-in counter account, so its rows are aggregated by day, or by day and product, before any
window function is applied. At that grain even a skewed account has few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyplate.functions import total
from tallyplate.loyalty.rules import STANDARD_RULE, PointsRule
from tallyplate.operators import join_catalogue, joins, planning, repeat_rows

# Partition keys for windows over `tallies`. `is_bulk` is determined by the customer, but including
# it lets Spark push the bulk account filter down to the scan, so that no row is ranked twice.
CUSTOMER_KEYS = ("customer_id", "is_bulk")

_ITEM_COUNT_KEYS = ("customer_id", "order_date", "product_id")
_MAX_BYTES_FOR_ONE_TASK = 4 << 20


def join_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Inner join purchases to the menu, adding the product name and price."""
    return join_catalogue(purchases, menu, "product_id")


def filter_attributable(purchases: DataFrame) -> DataFrame:
    """Keep the purchases that have both a customer and a date."""
    return purchases.where(
        col("customer_id").isNotNull() & col("order_date").isNotNull()
    )


def price_items(
    purchases: DataFrame, menu: DataFrame, rule: PointsRule = STANDARD_RULE
) -> DataFrame:
    """Add `spent` and `everyday_points` to the `join_menu` rows; both are null without a price."""
    price_columns = {"spent": col("price"), "everyday_points": rule.everyday_points()}
    return join_menu(purchases, menu).withColumns(price_columns)


def tallies(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count the `quantity` purchased per customer, day and menu product.

    `is_bulk` flags skewed accounts with too many items to explode in a single task.
    """
    menu_purchases = join_catalogue(purchases, menu, "product_id", "left_semi")
    return _aggregate_item_counts(menu_purchases, _is_bulk_account(purchases))


def partial_item_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Like `tallies`, but aggregate only bulk accounts; other rows get a `quantity` of 1.

    Regular accounts rarely buy a product twice in a day, so aggregating them would cost a shuffle
    and save few rows. Suitable for any analysis that ranks days rather than items.
    """
    menu_purchases = join_catalogue(purchases, menu, "product_id", "left_semi")
    is_bulk = _is_bulk_account(purchases)
    single_item_columns = lit(1).cast("bigint").alias("quantity"), lit(False).alias(
        "is_bulk"
    )
    regular_items = menu_purchases.where(~is_bulk).select(
        *_ITEM_COUNT_KEYS, *single_item_columns
    )
    return regular_items.unionByName(
        _aggregate_item_counts(menu_purchases.where(is_bulk), lit(True))
    )


def explode_item_counts(item_counts: DataFrame, menu: DataFrame) -> DataFrame:
    """Explode `tallies` into one `join_menu` row per item, with a zero-based `copy` index.

    Only the rows of bulk accounts are shuffled for the explode.
    """
    return join_menu(
        repeat_rows(item_counts, "quantity", deal_out=col("is_bulk")), menu
    )


def aggregate_customer_days(
    purchases: DataFrame, menu: DataFrame, rule: PointsRule = STANDARD_RULE
) -> DataFrame:
    """Sum `price_items` per customer and day, adding the counts `items` and `named_items`."""
    return (
        price_items(purchases, menu, rule)
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("items"),
            count("product_name").alias("named_items"),
            F.sum("spent").alias("spent"),
            F.sum("everyday_points").alias("everyday_points"),
        )
    )


def join_members(
    days: DataFrame, members: DataFrame, rule: PointsRule = STANDARD_RULE
) -> DataFrame:
    """Inner join `aggregate_customer_days` rows to members, adding `join_date` and total `points`.

    Days before the join date are included.
    """
    return days.join(members, "customer_id").withColumn("points", rule.day_points())


def build_member_days(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rule: PointsRule = STANDARD_RULE,
) -> DataFrame:
    """Build the `join_members` output directly from the raw tables."""
    return join_members(aggregate_customer_days(purchases, menu, rule), members, rule)


def customer_activity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics: `last_date`, `visit_days` and `total_spent`."""
    return (
        aggregate_customer_days(filter_attributable(purchases), menu)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            count("*").alias("visit_days"),
            total("spent").alias("total_spent"),
        )
    )


def _aggregate_item_counts(menu_purchases: DataFrame, is_bulk: Column) -> DataFrame:
    agg_exprs = count("*").alias("quantity"), is_bulk.alias("is_bulk")
    return menu_purchases.groupBy(*_ITEM_COUNT_KEYS).agg(*agg_exprs)


def _is_bulk_account(purchases: DataFrame) -> Column:
    is_large = planning.estimate_size_bytes(purchases) > _MAX_BYTES_FOR_ONE_TASK
    hot_accounts = joins.hot_keys(purchases, "customer_id") if is_large else []
    return joins.is_in_null_safe(
        col("customer_id"), [account for account, _ in hot_accounts]
    )

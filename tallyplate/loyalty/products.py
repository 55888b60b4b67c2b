"""Product sales rankings and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    sort_array,
    trunc,
    try_divide,
    zeroifnull,
)

from tallyplate.functions import total
from tallyplate.loyalty import items
from tallyplate.operators import co_occurrences, top_per_group
from tallyplate.sources import materialize


def best_seller_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count each customer's purchases of the best-selling product; ties go to the lowest id.

    The best seller is chosen from all purchases. If it is not on the menu, the result is empty.
    """
    best_seller = (
        purchases.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias("sold"))
        .orderBy(desc("sold"), "product_id")
        .limit(1)
    )
    sales = purchases.join(broadcast(best_seller), "product_id", "left_semi")
    by_customer = items.join_menu(sales, menu).groupBy("customer_id", "product_name")
    return by_customer.agg(count("product_name").alias("purchases"))


def monthly_top_products(
    purchases: DataFrame, menu: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each month's top products by revenue, including ties, with their revenue share."""
    month = trunc("order_date", "month").alias("month_start")
    dated_purchases = purchases.where(col("order_date").isNotNull())
    units_sold = dated_purchases.groupBy(month, "product_id").agg(
        count("*").alias("items")
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    product_revenue = (
        items.join_menu(units_sold, menu)
        .withColumn("revenue", col("items") * zeroifnull("price"))
        .withColumn("revenue_share", try_divide("revenue", month_revenue))
    )
    return top_per_group(
        product_revenue, ["month_start"], desc("revenue"), top_n
    ).select(
        "month_start",
        "product_id",
        "product_name",
        "items",
        "revenue",
        "place",
        "revenue_share",
    )


def product_affinity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute joint and individual visit counts and `lift` for each product pair bought together.

    A lift above 1 means that the two products co-occur more often than expected by chance.
    """
    baskets = (
        items.join_menu(items.filter_attributable(purchases), menu)
        .groupBy("customer_id", "order_date")
        .agg(sort_array(collect_set("product_id")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("weight"))
    )
    baskets = materialize(baskets, "baskets")
    total_visits = baskets.agg(total("weight")).scalar()
    columns = ["product_a", "product_b", "visits_both", "visits_a", "visits_b"]
    pairs = (
        co_occurrences(baskets)
        .toDF(*columns)
        .where(col("product_a") < col("product_b"))
    )
    expected_visits = col("visits_a") / total_visits * col("visits_b")
    return pairs.withColumn("lift", col("visits_both") / expected_visits)

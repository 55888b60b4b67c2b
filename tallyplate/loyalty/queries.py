"""Entry points that run the loyalty analyses on a directory of raw tables with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.loyalty import (
    customers,
    items,
    membership,
    points,
    products,
    revenue,
    short_menu,
)
from tallyplate.sources import Tables


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend per customer."""
    raw = Tables(spark, data_dir)
    return customers.customer_spend(items.price_items(raw.purchases, raw.menu))


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct visit days per customer."""
    return customers.customer_visit_days(Tables(spark, data_dir).purchases)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each customer bought on their first visit day."""
    raw = Tables(spark, data_dir)
    return customers.first_purchases(_build_item_counts(raw), raw.menu)


def customer_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased products."""
    raw = Tables(spark, data_dir)
    return customers.customer_favorites(raw.purchases, raw.menu)


def purchase_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each item within its customer's purchase history."""
    raw = Tables(spark, data_dir)
    return customers.purchase_ranks(items.tallies(raw.purchases, raw.menu), raw.menu)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer."""
    raw = Tables(spark, data_dir)
    return customers.customer_profile(raw.purchases, raw.menu, raw.members)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores from 1 to 5 for targeting offers."""
    raw = Tables(spark, data_dir)
    return customers.customer_value_scores(raw.purchases, raw.menu)


def first_purchases_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first purchases after joining."""
    raw = Tables(spark, data_dir)
    return membership.first_purchases_as_member(
        _build_item_counts(raw), raw.menu, raw.members
    )


def last_purchases_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last purchases before joining."""
    raw = Tables(spark, data_dir)
    return membership.last_purchases_before_joining(
        _build_item_counts(raw), raw.menu, raw.members
    )


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's purchase totals before joining."""
    return membership.spend_before_joining(_build_member_days(Tables(spark, data_dir)))


def membership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its price, the buyer's membership status that day and the day's rank."""
    raw = Tables(spark, data_dir)
    return membership.membership_timeline(
        _build_item_counts(raw), raw.menu, raw.members
    )


def membership_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visits and spend in the four weeks before and after joining."""
    raw = Tables(spark, data_dir)
    return membership.membership_spend_change(_build_member_days(raw), raw.members)


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort of new members."""
    raw = Tables(spark, data_dir)
    return membership.member_cohort_retention(raw.purchases, raw.members)


def return_visit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to next visit for members and non-members, for scheduling reminders."""
    raw = Tables(spark, data_dir)
    return membership.return_visit_curve(raw.purchases, raw.members)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's points, excluding the new-member promotion."""
    raw = Tables(spark, data_dir)
    return points.loyalty_points(items.price_items(raw.purchases, raw.menu))


def promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members' points through January 2021, including the first-week promotion."""
    return points.promotion_points(_build_member_days(Tables(spark, data_dir)))


def promotion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly member points attributable to each bonus."""
    return points.promotion_cost(_build_member_days(Tables(spark, data_dir)))


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's daily points and running balance."""
    return points.points_ledger(_build_member_days(Tables(spark, data_dir)))


def best_seller_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases of the best-selling product per customer."""
    raw = Tables(spark, data_dir)
    return products.best_seller_by_customer(raw.purchases, raw.menu)


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each month."""
    raw = Tables(spark, data_dir)
    return products.monthly_top_products(raw.purchases, raw.menu)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, as candidates for set meals."""
    raw = Tables(spark, data_dir)
    return products.product_affinity(raw.purchases, raw.menu)


def choose_short_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten products that maximise customer coverage for a reduced menu."""
    raw = Tables(spark, data_dir)
    return short_menu.choose_short_menu(raw.purchases, raw.menu, size=10)


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by customer movement (new, lost, grew, etc.)."""
    raw = Tables(spark, data_dir)
    return revenue.monthly_revenue_bridge(items.join_menu(raw.purchases, raw.menu))


def _build_item_counts(raw: Tables) -> DataFrame:
    return items.partial_item_counts(raw.purchases, raw.menu)


def _build_member_days(raw: Tables) -> DataFrame:
    return items.build_member_days(raw.purchases, raw.menu, raw.members)

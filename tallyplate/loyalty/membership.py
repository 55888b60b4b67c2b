"""Purchase analyses relative to the join date, which counts as the first day of membership.

`item_counts` comes from `items.tallies` or `items.partial_item_counts`, and `member_days` from
`items.build_member_days`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    explode,
    isnull,
    lead,
    lit,
    product,
    sequence,
    trunc,
    when,
    year,
)

from tallyplate.loyalty import items
from tallyplate.operators import top_per_group


def first_purchases_as_member(
    item_counts: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every item from each member's first purchase date on or after joining."""
    since_joining = item_counts.join(members, "customer_id").where(_is_member())
    return _get_nearest_day_items(since_joining, menu, asc("order_date"))


def last_purchases_before_joining(
    item_counts: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every item from each member's last purchase date before joining."""
    before_joining = item_counts.join(members, "customer_id").where(~_is_member())
    return _get_nearest_day_items(before_joining, menu, desc("order_date"))


def spend_before_joining(member_days: DataFrame) -> DataFrame:
    """Return named `items` and `total_spent` before joining, for members with such purchases."""
    return (
        member_days.where(~_is_member())
        .groupBy("customer_id")
        .agg(F.sum("named_items").alias("items"), F.sum("spent").alias("total_spent"))
    )


def membership_timeline(
    item_counts: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Flag each purchased menu item `Y` if the customer was a member that day and `N` otherwise.

    `ranking` is the dense rank of a member's purchase dates since joining, and is null on `N` rows.
    """
    member_order_date = when(_is_member(), col("order_date"))
    customer_window = Window.partitionBy(*items.CUSTOMER_KEYS).orderBy(
        member_order_date.asc_nulls_last()
    )
    ranking = when(_is_member(), dense_rank().over(customer_window)).cast("bigint")
    ranked = item_counts.join(members, "customer_id", "left").withColumn(
        "ranking", ranking
    )
    member_flag = when(isnull("ranking"), "N").otherwise("Y").alias("member")
    return items.explode_item_counts(ranked.drop("join_date"), menu).select(
        "customer_id", "order_date", "product_name", "price", member_flag, "ranking"
    )


def membership_spend_change(
    member_days: DataFrame, members: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare visits and spend in the `window_days` before and from joining, per monthly cohort."""
    day_offset = datediff("order_date", "join_date")
    is_before = day_offset.between(-window_days, -1)
    is_after = day_offset.between(0, window_days - 1)
    cohort_metrics = (
        _with_cohort(member_days)
        .groupBy("join_month")
        .agg(
            count_if(is_before).alias("visits_before"),
            count_if(is_after).alias("visits_after"),
            F.sum(when(is_before, col("spent"))).alias("spent_before"),
            F.sum(when(is_after, col("spent"))).alias("spent_after"),
        )
    )
    cohort_sizes = (
        _with_cohort(members).groupBy("join_month").agg(count("*").alias("members"))
    )
    return cohort_sizes.join(cohort_metrics, "join_month", "left").fillna(0)


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that buys as members in each month since joining.

    Every cohort runs from its join month to the month of the latest purchase overall, including
    months with no activity.
    """
    cohort_members = _with_cohort(members)
    month = trunc("order_date", "month").alias("month")
    active_counts = (
        purchases.groupBy("customer_id", month)
        .agg(F.max("order_date").alias("order_date"))
        .join(cohort_members, "customer_id")
        .where(_is_member())
        .groupBy(
            "join_month", _months_since_joining(col("month")).alias("months_since")
        )
        .agg(count("*").alias("active"))
    )
    latest_date = purchases.agg(F.max("order_date")).scalar()
    month_spine = (
        cohort_members.groupBy("join_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("age", _months_since_joining(latest_date))
        .where(col("age") >= 0)
        .withColumn("months_since", explode(sequence(lit(0), "age")))
    )
    cohort_months = month_spine.join(
        active_counts, ["join_month", "months_since"], "left"
    ).fillna({"active": 0})
    retention = (col("active") / col("cohort_size")).alias("retention")
    return cohort_months.select(
        "join_month", "months_since", "cohort_size", "active", retention
    )


def return_visit_curve(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate the share of visits followed by another within `days`, for members and non-members.

    This is a Kaplan-Meier curve. A customer's last visit is right-censored: it stays in the at-risk
    count (`waiting`) until the end of the data, so that recent visits are not mistaken for churn.
    """
    visits = (
        items.filter_attributable(purchases)
        .select("customer_id", "order_date")
        .distinct()
    )
    next_visit = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    end_date = coalesce("next_visit", purchases.agg(F.max("order_date")).scalar())
    duration_counts = (
        visits.withColumn("next_visit", next_visit)
        .join(members, "customer_id", "left")
        .withColumn("days", datediff(end_date, "order_date").cast("bigint"))
        .groupBy(coalesce(_is_member(), lit(False)).alias("is_member"), "days")
        .agg(count("*").alias("ended"), count("next_visit").alias("returns"))
    )
    segment_window = Window.partitionBy("is_member")
    survival = product(1 - col("returns") / col("waiting")).over(
        segment_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("ended").over(segment_window.orderBy(desc("days")))
        )
        .select(
            "is_member",
            "days",
            "waiting",
            "returns",
            (1 - survival).alias("returned_share"),
        )
        .where(col("returns") > 0)
    )


def _is_member() -> Column:
    """Check whether the order was placed on or after the join date.

    Null if either date is null, so both this predicate and its negation filter out such rows.
    """
    return col("order_date") >= col("join_date")


def _get_nearest_day_items(
    item_counts: DataFrame, menu: DataFrame, sort_order: Column
) -> DataFrame:
    """Complete an as-of join with ties: return all items from each member's top-ranked date."""
    nearest_day_counts = top_per_group(
        item_counts.drop("join_date"), items.CUSTOMER_KEYS, sort_order
    )
    purchased_items = items.explode_item_counts(nearest_day_counts.drop("place"), menu)
    return purchased_items.select("customer_id", "order_date", "product_name")


def _with_cohort(df: DataFrame) -> DataFrame:
    with_join_date = df.where(col("join_date").isNotNull())
    return with_join_date.withColumn("join_month", trunc("join_date", "month"))


def _months_since_joining(date_col: Column) -> Column:
    years = year(date_col) - year("join_month")
    return (years * 12 + F.month(date_col) - F.month("join_month")).cast("bigint")

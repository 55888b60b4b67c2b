"""Estimate the causal effect of joining the loyalty scheme on customer spend.

Customers tend to join when they are already engaged, so comparing members with non-members, or
with their own history, overstates the effect. Instead, each new member is matched to controls who
had a similar profile in the same week but did not join then. The estimate is causal only to the
extent that recent visits and spend account for this selection bias.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    try_multiply,
    var_pop,
    when,
    zeroifnull,
)

from tallyplate.functions import total, week_start
from tallyplate.loyalty import items

_REFERENCE_MONDAY = date(2021, 1, 4)
_BUCKETS_PER_DOUBLING = 2


def membership_causal_effect(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, weeks: int = 4
) -> DataFrame:
    """Estimate incremental spend per member over the `weeks` after the join week.

    Uses matched difference-in-differences. Returns one row per month in which a join week starts,
    plus a grand total row with a null `join_month`. `members` counts those who visited in or
    shortly before their join week and whose pre- and post-periods lie within the data.
    `matched_members` counts those with at least one control, and all means are taken over them.
    `extra_spend` is their change in spend minus that of their controls. Its `standard_error`
    assumes that customer-weeks are independent.
    """
    strata = _aggregate_strata(_build_customer_weeks(purchases, menu, members, weeks))
    matched_count = when(col("others") > 0, col("joiners"))

    def weighted_mean(value: Column | str) -> Column:
        return try_divide(
            F.sum(try_multiply(matched_count, value)), F.sum(matched_count)
        )

    treated_change = col("joiners_after") - col("joiners_before")
    effect = treated_change - (col("others_after") - col("others_before"))
    # The variance has within- and between-stratum components, plus a covariance term because all
    # members of a stratum share the sampling error of its control mean.
    second_moment = col("joiners_variance") + effect**2
    control_mean_var = zeroifnull(try_divide("others_variance", col("others") - 1))
    variance = (
        weighted_mean(second_moment + (matched_count - 1) * control_mean_var)
        - weighted_mean(effect) ** 2
    )
    return (
        strata.where(col("joiners") > 0)
        .rollup(trunc("week", "month").alias("join_month"))
        .agg(
            F.sum("joiners").alias("members"),
            total(matched_count).alias("matched_members"),
            weighted_mean("joiners_before").alias("member_spend_before"),
            weighted_mean("others_before").alias("matched_spend_before"),
            weighted_mean("joiners_after").alias("member_spend_after"),
            weighted_mean("others_after").alias("matched_spend_after"),
            weighted_mean(effect).alias("extra_spend"),
            sqrt(try_divide(F.abs(variance), F.sum(matched_count) - 1)).alias(
                "standard_error"
            ),
        )
    )


def _build_customer_weeks(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, weeks: int
) -> DataFrame:
    """Build treated and control customer-weeks for recently active customers.

    A row is treated (`joins`) if the customer joins that week, and a control if they remain a
    non-member throughout the following `weeks`.
    """
    weekly = (
        items.aggregate_customer_days(items.filter_attributable(purchases), menu)
        .groupBy(
            "customer_id",
            week_start(col("order_date"), _REFERENCE_MONDAY).alias("visit_week"),
        )
        .agg(count("*").alias("visits"), F.sum("spent").alias("spent"))
        .withColumn(
            "first_week", F.min("visit_week").over(Window.partitionBy("customer_id"))
        )
        .join(members.withColumn("enrolled", lit(True)), "customer_id", "left")
        .withColumn("join_week", week_start(col("join_date"), _REFERENCE_MONDAY))
    )
    offset = col("offset")
    start = date_sub("week", 7 * weeks)
    end = date_add("week", 7 * weeks + 6)
    is_treated = col("join_week").eqNullSafe(col("week"))
    is_control = isnull("enrolled") | (col("join_date") > end)
    min_max_dates = struct(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    date_range = purchases.agg(min_max_dates).scalar()
    return (
        weekly.withColumn("offset", explode(sequence(lit(-weeks), lit(weeks))))
        .withColumn("week", date_sub("visit_week", offset * 7))
        .where(
            (is_treated | is_control)
            & (start >= date_range["first"])
            & (end <= date_range["last"])
        )
        .groupBy("customer_id", "week", "first_week", is_treated.alias("joins"))
        .agg(
            total(when(offset < 0, col("visits"))).alias("visits_before"),
            total(when(offset == 0, col("visits"))).alias("visits_now"),
            total(when(offset < 0, col("spent"))).alias("before"),
            total(when(offset > 0, col("spent"))).alias("after"),
        )
        .where(col("visits_before") + col("visits_now") > 0)
    )


def _aggregate_strata(customer_weeks: DataFrame) -> DataFrame:
    """Aggregate both groups by stratum (coarsened exact matching), avoiding a pairwise join."""
    stratum_keys = [
        "week",
        "visits_now",
        _log_bucket(col("visits_before")).alias("visit_band"),
        _log_bucket(col("before")).alias("spend_band"),
        (col("first_week") == col("week")).alias("is_new"),
    ]
    spend_change = col("after") - col("before")

    def group_stats(group: str, in_group: Column) -> list[Column]:
        return [
            count_if(in_group).alias(group),
            avg(when(in_group, col("before"))).alias(f"{group}_before"),
            avg(when(in_group, col("after"))).alias(f"{group}_after"),
            var_pop(when(in_group, spend_change)).alias(f"{group}_variance"),
        ]

    is_treated = col("joins")
    strata = customer_weeks.groupBy(*stratum_keys)
    return strata.agg(
        *group_stats("joiners", is_treated), *group_stats("others", ~is_treated)
    )


def _log_bucket(amount: Column) -> Column:
    return floor(log2(1 + greatest(amount, lit(0))) * _BUCKETS_PER_DOUBLING)

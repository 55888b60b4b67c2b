"""Courier metrics: signups, activation, workload and success rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    median,
    to_date,
    weekday,
    when,
)

from tallyplate.delivery import reports
from tallyplate.functions import NULL_TEXT, rounded_ratio, seconds_between, week_start

WEEK_ANCHOR = date(2021, 1, 1)
_FRIDAY_OFFSET_DAYS = 4


def weekly_signups(runners: DataFrame, anchor: date = WEEK_ANCHOR) -> DataFrame:
    """Count signups per seven-day period aligned to `anchor`, including periods before it."""
    return _count_signups_by_week(runners, week_start(col("registration_date"), anchor))


def weekly_signups_as_written(runners: DataFrame) -> DataFrame:
    """Count signups using legacy weeks, which run Monday to Sunday and are labelled by Friday."""
    signup_date = col("registration_date")
    return _count_signups_by_week(
        runners, date_add(signup_date, _FRIDAY_OFFSET_DAYS - weekday(signup_date))
    )


def deliveries_by_courier(deliveries: DataFrame) -> DataFrame:
    """Count `delivered` orders for each courier with at least one delivery."""
    return deliveries.groupBy("runner_id").agg(count("*").alias("delivered"))


def courier_outcomes(dispatches: DataFrame) -> DataFrame:
    """Count `assigned` and `delivered` orders per courier, excluding null courier ids."""
    return (
        dispatches.where(col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(count("*").alias("assigned"), count_if("delivered").alias("delivered"))
    )


def with_success_rate(outcomes: DataFrame) -> DataFrame:
    """Add `success_rate`, the ratio of delivered to assigned orders, rounded to two decimals."""
    rate = rounded_ratio(col("delivered"), col("assigned"), decimals=2)
    return outcomes.withColumn("success_rate", rate)


def courier_success_rate(dispatches: DataFrame) -> DataFrame:
    """Return assigned and delivered order counts and `success_rate` per non-null courier id."""
    return with_success_rate(courier_outcomes(dispatches))


def courier_success_rate_as_written(runner_orders: DataFrame) -> DataFrame:
    """Compute legacy success rates, where only a pickup time of the string `null` is a failure."""
    is_delivered = ~col("pickup_time").eqNullSafe(NULL_TEXT)
    return courier_success_rate(
        reports.deduplicate_by_order(runner_orders, is_delivered.alias("delivered"))
    )


def courier_scorecard(
    runners: DataFrame, dispatches: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize order counts, pizzas, distance and mean wait per order for each courier.

    Includes couriers that appear in either `runners` or `dispatches`. `orders` is the output of
    `orders.lines.summarize_orders`.
    """
    is_delivered = col("delivered")
    wait_seconds = seconds_between(col("ordered_at"), col("pickup_at"))
    courier_stats = (
        dispatches.where(col("runner_id").isNotNull())
        .join(orders, "order_id", "left")
        .groupBy("runner_id")
        .agg(
            count("*").alias("assigned"),
            count_if(is_delivered).alias("delivered"),
            F.sum(when(is_delivered, col("items"))).alias("pizzas"),
            F.sum(when(is_delivered, col("km"))).alias("total_km"),
            (avg(wait_seconds) / 60).alias("avg_pickup_minutes"),
        )
    )
    all_couriers = runners.join(courier_stats, "runner_id", "full")
    return all_couriers.fillna(0, ["assigned", "delivered", "pizzas", "total_km"])


def courier_activation(
    runners: DataFrame, runner_orders: DataFrame, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Compute activation counts and median days to first pickup per weekly signup cohort.

    Pickups dated before a courier registered are ignored.
    """
    registered = runners.where(col("registration_date").isNotNull())
    parsed_reports = runner_orders.select("runner_id", *reports.parse_report_columns())
    work_days = parsed_reports.select(
        "runner_id", to_date("pickup_at").alias("work_day")
    ).distinct()
    delay_days = datediff("work_day", "registration_date")
    activation_delays = (
        registered.join(work_days, "runner_id", "left")
        .groupBy("runner_id", "registration_date")
        .agg(F.min(when(delay_days >= 0, delay_days)).alias("delay"))
    )
    # The exact median keeps one counter per distinct delay, so the date range bounds its memory.
    return activation_delays.groupBy(
        week_start(col("registration_date"), anchor).alias("week_start")
    ).agg(
        count("*").alias("signups"),
        count("delay").alias("activated"),
        count_if(col("delay") < 7).alias("activated_first_week"),
        median("delay").alias("median_days"),
    )


def _count_signups_by_week(runners: DataFrame, week: Column) -> DataFrame:
    return runners.groupBy(week.alias("week_start")).agg(count("*").alias("signups"))

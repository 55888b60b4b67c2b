"""Delivery distance, duration and speed metrics."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    floor,
    lag,
    lit,
    log,
    log2,
    posexplode,
    to_date,
    trunc,
    try_divide,
    when,
)

from tallyplate.delivery import reports
from tallyplate.functions import all_digits, hour_of_day
from tallyplate.operators import cut_points, join_many_to_one
from tallyplate.sources import materialize

_HOURS = range(24)


def distance_by_customer(reported_lines: DataFrame) -> DataFrame:
    """Compute the mean distance of each customer's reported orders, counting each order once."""
    orders = reported_lines.dropDuplicates(["order_id", "customer_id"])
    return orders.groupBy("customer_id").agg(avg("km").alias("avg_km"))


def duration_range(parsed_reports: DataFrame) -> DataFrame:
    """Return the maximum minus the minimum reported duration. Duplicate reports have no effect."""
    return parsed_reports.agg(
        (F.max("minutes") - F.min("minutes")).alias("range_minutes")
    )


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Compute km per minute for each delivery, or null if a value is missing or duration is 0."""
    speed = try_divide("km", "minutes").alias("km_per_minute")
    return deliveries.select("runner_id", "order_id", speed)


def delivery_speed_as_written(runner_orders: DataFrame) -> DataFrame:
    """Compute speeds using the legacy digits-only parsing, which reads 12.5 km as 125."""
    deliveries = reports.deduplicate_by_order(
        runner_orders.where(reports.is_delivered()),
        all_digits(col("distance")).alias("km"),
        all_digits(col("duration")).alias("minutes"),
    )
    return delivery_speed(deliveries)


def speed_by_hour_and_distance(trips: DataFrame) -> DataFrame:
    """Compute the geometric mean speed by pickup hour and distance bucket.

    Buckets start at 0, 1, 2, 4 km and so on. The geometric mean is far less sensitive to a single
    mistyped value than the arithmetic mean.
    """
    distance_bucket = when(col("km") >= 1, F.pow(lit(2), floor(log2("km")))).otherwise(
        0.0
    )
    hour = hour_of_day(col("pickup_at"))
    return trips.groupBy(
        hour.alias("pickup_hour"), distance_bucket.alias("from_km")
    ).agg(
        count("*").alias("trips"), exp(avg(log("km_per_minute"))).alias("km_per_minute")
    )


def courier_speed_trend(trips: DataFrame) -> DataFrame:
    """Compute each courier's monthly speed and its ratio to that of their previous active month."""
    month = trunc(to_date("pickup_at"), "month").alias("month_start")
    monthly_speeds = trips.groupBy("runner_id", month).agg(
        count("*").alias("trips"),
        (F.sum("km") / F.sum("minutes")).alias("km_per_minute"),
    )
    courier_window = Window.partitionBy("runner_id").orderBy("month_start")
    return monthly_speeds.withColumns(
        {
            "previous_month": lag("month_start").over(courier_window),
            "speed_ratio": try_divide(
                "km_per_minute", lag("km_per_minute").over(courier_window)
            ),
        }
    )


def delivery_speed_outliers(trips: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return trips more than `factor` times faster or slower than their courier's exact median."""
    speeds = materialize(
        trips.select("order_id", "runner_id", "km_per_minute"), "speeds"
    )
    medians = cut_points(speeds, "runner_id", "km_per_minute", parts=2)
    medians = medians.select("runner_id", col("cuts")[0].alias("median_speed"))
    # Round to six decimals so floating-point error does not flag a ratio of exactly `factor`.
    ratio = F.round(try_divide("km_per_minute", "median_speed"), 6)
    outlier_type = (
        when(ratio > factor, "fast").when(ratio < 1 / factor, "slow").alias("verdict")
    )
    return (
        join_many_to_one(speeds, materialize(medians, "median-speeds"), "runner_id")
        .select("order_id", "runner_id", "km_per_minute", "median_speed", outlier_type)
        .where(col("verdict").isNotNull())
    )


def courier_adjusted_speed(trips: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each courier's typical speed, controlling for hour of day.

    Log speed is modelled as a courier effect plus an hour effect and fitted by backfitting: each
    iteration updates the courier effects from the hour effects, and then vice versa.
    """
    courier_stats = materialize(_aggregate_by_courier_hour(trips), "courier-hours")
    hour_effects = _fit_hour_effects(courier_stats, num_iterations - 1)
    total_hour_effect = sum(
        col("hour_trips")[hour] * float(hour_effects[hour]) for hour in _HOURS
    )
    courier_effect = (col("log_speeds") - total_hour_effect) / col("trips")
    return courier_stats.select(
        "runner_id", "trips", exp(courier_effect).alias("adjusted_km_per_minute")
    )


def _aggregate_by_courier_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and log speed sums per courier, as totals and as hourly arrays."""
    hourly_stats = trips.groupBy("runner_id", F.hour("pickup_at").alias("hour")).agg(
        count("*").alias("trips"), F.sum(log("km_per_minute")).alias("log_speeds")
    )

    def sum_by_hour(metric):
        sums = [
            F.sum(when(col("hour") == hour, col(metric)).otherwise(0))
            for hour in _HOURS
        ]
        return array(*sums).alias(f"hour_{metric}")

    return hourly_stats.groupBy("runner_id").agg(
        F.sum("trips").alias("trips"),
        F.sum("log_speeds").alias("log_speeds"),
        sum_by_hour("trips"),
        sum_by_hour("log_speeds"),
    )


def _fit_hour_effects(courier_stats: DataFrame, num_iterations: int) -> np.ndarray:
    """Fit the hour effects with `num_iterations` backfitting steps, using one pass over the data.

    After substituting in the courier effects, each iteration is the affine map
    `offset + weights @ effects` on 24 values. Spark aggregates the coefficients once, so extra
    iterations require no additional scans.
    """
    courier_hours = courier_stats.select(
        "*", posexplode("hour_trips").alias("hour", "here")
    )
    trip_share = col("here") / col("trips")
    residual = col("hour_log_speeds")[col("hour")] - trip_share * col("log_speeds")
    overlaps = [F.sum(trip_share * col("hour_trips")[hour]) for hour in _HOURS]
    hourly_totals = (
        courier_hours.where(col("here") > 0)
        .groupBy("hour")
        .agg(F.sum("here"), F.sum(residual), array(*overlaps))
    )
    offset = np.zeros(len(_HOURS))
    weights = np.zeros((len(_HOURS), len(_HOURS)))
    for hour, trip_count, residual_sum, overlap in hourly_totals.collect():
        offset[hour], weights[hour] = (
            residual_sum / trip_count,
            np.array(overlap) / trip_count,
        )
    effects = np.zeros(len(_HOURS))
    for _ in range(num_iterations):
        effects = offset + weights @ effects
    return effects

"""Entry points that run the delivery analyses on a directory of raw tables with defaults."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.delivery import couriers, fleet, reports, speed, waits
from tallyplate.orders.lines import summarize_orders
from tallyplate.sources import Tables


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier signups per week, with weeks starting on Friday."""
    return couriers.weekly_signups(Tables(spark, data_dir).runners)


def weekly_signups_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier signups per week using the legacy week labels."""
    return couriers.weekly_signups_as_written(Tables(spark, data_dir).runners)


def deliveries_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per courier."""
    tables = Tables(spark, data_dir)
    return couriers.deliveries_by_courier(reports.get_deliveries(tables.runner_orders))


def courier_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of assigned orders that each courier delivered."""
    tables = Tables(spark, data_dir)
    return couriers.courier_success_rate(reports.get_dispatches(tables.runner_orders))


def courier_success_rate_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy success rates, which count a missing pickup time as a success."""
    return couriers.courier_success_rate_as_written(
        Tables(spark, data_dir).runner_orders
    )


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, pizzas, distance and mean wait time per courier."""
    tables = Tables(spark, data_dir)
    dispatches = reports.get_dispatches(tables.runner_orders)
    return couriers.courier_scorecard(
        tables.runners, dispatches, summarize_orders(tables.customer_orders)
    )


def courier_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute courier activation counts and time to first pickup per signup week."""
    tables = Tables(spark, data_dir)
    return couriers.courier_activation(tables.runners, tables.runner_orders)


def pickup_minutes_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup wait time per courier, weighted by pizza count."""
    return waits.pickup_minutes_by_courier(
        _get_tallies_with_waits(Tables(spark, data_dir))
    )


def prep_time_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and seconds until pickup of each delivered order."""
    return waits.prep_time_by_order(_get_tallies_with_waits(Tables(spark, data_dir)))


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean preparation time by order size."""
    return waits.prep_time_by_order_size(
        _get_tallies_with_waits(Tables(spark, data_dir))
    )


def prep_time_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the preparation minutes added by each additional pizza in an order."""
    tables = Tables(spark, data_dir)
    orders = summarize_orders(tables.customer_orders)
    return waits.prep_time_relationship(
        orders, reports.get_deliveries(tables.runner_orders)
    )


def approx_pickup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 pickup wait times by hour of day."""
    tables = Tables(spark, data_dir)
    lines = reports.join_lines_with_reports(
        tables.customer_orders, reports.get_deliveries(tables.runner_orders)
    )
    return waits.approx_pickup_quantiles(lines)


def distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery distance per customer."""
    tables = Tables(spark, data_dir)
    dispatches = reports.get_dispatches(tables.runner_orders)
    orders = reports.count_reported_lines(
        tables.customer_orders, dispatches, "customer_id"
    )
    return speed.distance_by_customer(orders)


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the longest and shortest ride durations."""
    tables = Tables(spark, data_dir)
    return speed.duration_range(
        tables.runner_orders.select(*reports.parse_report_columns())
    )


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each delivery."""
    return speed.delivery_speed(
        reports.get_deliveries(Tables(spark, data_dir).runner_orders)
    )


def delivery_speed_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery speeds using the legacy parsing, which drops decimal points."""
    return speed.delivery_speed_as_written(Tables(spark, data_dir).runner_orders)


def speed_by_hour_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean speed by pickup hour and distance bucket."""
    return speed.speed_by_hour_and_distance(
        reports.get_trips(Tables(spark, data_dir).runner_orders)
    )


def courier_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each courier's speed."""
    tables = Tables(spark, data_dir)
    return speed.courier_speed_trend(reports.get_courier_trips(tables.runner_orders))


def delivery_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose speed is an outlier relative to the courier's median."""
    tables = Tables(spark, data_dir)
    return speed.delivery_speed_outliers(
        reports.get_courier_trips(tables.runner_orders)
    )


def courier_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each courier's speed, adjusted for hour-of-day effects."""
    tables = Tables(spark, data_dir)
    return speed.courier_adjusted_speed(reports.get_courier_trips(tables.runner_orders))


def peak_deliveries_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides per day, which determines the required fleet size."""
    return fleet.peak_deliveries_under_way(Tables(spark, data_dir).runner_orders)


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy and idle time per courier and working day."""
    return fleet.courier_utilisation(Tables(spark, data_dir).runner_orders)


def delivery_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group couriers into service areas that have no customers in common."""
    tables = Tables(spark, data_dir)
    return fleet.delivery_service_areas(
        tables.customer_orders, reports.get_deliveries(tables.runner_orders)
    )


def _get_tallies_with_waits(tables: Tables) -> DataFrame:
    deliveries = reports.get_deliveries(tables.runner_orders)
    line_counts = reports.count_reported_lines(
        tables.customer_orders, deliveries, "order_time"
    )
    return reports.with_wait_seconds(line_counts)

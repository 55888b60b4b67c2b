"""Fleet metrics: peak concurrent deliveries, courier utilisation and service areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from tallyplate.delivery import reports
from tallyplate.functions import (
    add_seconds,
    first_whole_number,
    parse_timestamp,
    seconds_between,
)
from tallyplate.operators import (
    connected_components,
    daily_peaks,
    join_many_to_one,
    merge_intervals,
)
from tallyplate.sources import materialize

_MINUTES_PER_DAY = 24 * 60

# Upper bound on pickup times, since a parseable timestamp has a four-digit year.
_MAX_TIMESTAMP = "9999-12-31 23:59:59"


def peak_deliveries_under_way(runner_orders: DataFrame) -> DataFrame:
    """Return the number of rides started, peak concurrent rides and time of the peak per day.

    A ride lasts for its reported duration in whole minutes and counts toward every day it overlaps.
    """
    pickup_at = col("pickup_at")
    duration_seconds = col("minutes") * 60
    ends_in_range = duration_seconds <= seconds_between(
        pickup_at, lit(_MAX_TIMESTAMP).cast("timestamp_ntz")
    )
    arrival_at = when(
        ends_in_range, add_seconds(pickup_at, duration_seconds.cast("bigint"))
    )
    rides = _get_valid_rides(runner_orders).withColumn("arrival_at", arrival_at)
    peaks = daily_peaks(rides, "pickup_at", "arrival_at")
    return peaks.withColumnsRenamed({"day": "pickup_date", "starts": "rides"})


def courier_utilisation(
    runner_orders: DataFrame, max_ride_minutes: int = _MINUTES_PER_DAY
) -> DataFrame:
    """Compute `rides` started, busy time and idle time per courier and `work_date`.

    Rides that cross midnight are split by day. Overlapping rides count once toward `busy_minutes`,
    and `idle_minutes` is the sum of the gaps between the day's rides. A duration above
    `max_ride_minutes` is treated as a data entry error: the ride counts toward both `rides` and
    `implausible_rides`, but is given zero duration.
    """
    group_cols = ["runner_id", "work_date"]
    work_date = col("work_date")
    is_implausible = col("minutes") > max_ride_minutes
    duration_seconds = (
        when(is_implausible, 0).otherwise(col("minutes")).cast("bigint") * 60
    )
    end_date = to_date(greatest("pickup_at", add_seconds(col("arrival_at"), -1)))
    is_ride_start = col("start") == col("pickup_at")
    # Pickups have second precision, so grouping by start time bounds the rows per courier and day
    # regardless of order volume.
    ride_intervals = (
        _get_valid_rides(runner_orders.where(col("runner_id").isNotNull()))
        .withColumn("arrival_at", add_seconds(col("pickup_at"), duration_seconds))
        .withColumn("work_date", explode(sequence(to_date("pickup_at"), end_date)))
        .withColumn("start", greatest("pickup_at", work_date.cast("timestamp_ntz")))
        .groupBy(*group_cols, "start")
        .agg(
            F.max(
                least("arrival_at", date_add(work_date, 1).cast("timestamp_ntz"))
            ).alias("end"),
            count_if(is_ride_start).alias("rides"),
            count_if(is_ride_start & is_implausible).alias("implausible_rides"),
        )
    )
    count_cols = ["rides", "implausible_rides"]
    busy_intervals = merge_intervals(
        ride_intervals, group_cols, "start", "end", *count_cols, gap_seconds=0
    )
    busy_seconds = F.sum(seconds_between(col("start"), col("end")))
    on_duty_seconds = seconds_between(F.min("start"), F.max("end"))
    return busy_intervals.groupBy(*group_cols).agg(
        *[F.sum(col_name).alias(col_name) for col_name in count_cols],
        (busy_seconds / 60).alias("busy_minutes"),
        ((on_duty_seconds - busy_seconds) / 60).alias("idle_minutes"),
    )


def delivery_service_areas(
    customer_orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Group couriers into service areas: the connected components formed by shared customers.

    Each area is identified by its lowest courier id. Customers are first mapped to their lowest
    courier id, so the graph contains only couriers, and a customer served by k couriers adds
    k edges rather than one per pair.
    """
    lines = customer_orders.where(col("customer_id").isNotNull())
    order_couriers = deliveries.select("order_id", "runner_id").where(
        col("runner_id").isNotNull()
    )
    links = join_many_to_one(lines, order_couriers, "order_id").select(
        "customer_id", "runner_id"
    )
    links = materialize(links.distinct(), "courier-customer-links")
    min_courier_ids = links.groupBy("customer_id").agg(F.min("runner_id").alias("home"))
    edges = (
        join_many_to_one(links, min_courier_ids, "customer_id")
        .groupBy("runner_id", "home")
        .count()
    )
    edges = materialize(edges, "courier-edges")

    assigned_customers = when(col("runner_id") == col("home"), col("count")).otherwise(
        0
    )
    components = connected_components(edges.select("runner_id", "home"))
    couriers = (
        edges.groupBy("runner_id")
        .agg(F.sum(assigned_customers).alias("customers"))
        .join(components.withColumnRenamed("node", "runner_id"), "runner_id", "left")
        .withColumn("component", coalesce("component", "runner_id"))
    )
    couriers = materialize(couriers, "courier-components")
    areas = couriers.groupBy("component").agg(
        F.min("runner_id").alias("area_id"),
        count("*").alias("area_couriers"),
        F.sum("customers").alias("area_customers"),
    )
    return join_many_to_one(couriers, areas, "component").select(
        "runner_id", "area_id", "area_couriers", "area_customers"
    )


def _get_valid_rides(runner_orders: DataFrame) -> DataFrame:
    """Return one row per order with a parseable pickup time and positive whole `minutes`."""
    return reports.deduplicate_by_order(
        runner_orders.where(reports.is_delivered()),
        parse_timestamp(col("pickup_time")).alias("pickup_at"),
        first_whole_number(col("duration")).alias("minutes"),
    ).where(col("pickup_at").isNotNull() & (col("minutes") > 0))

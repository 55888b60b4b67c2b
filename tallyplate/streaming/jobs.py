"""Factories that build each streaming job from the raw tables, using default settings."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyplate.sources import Tables
from tallyplate.streaming import couriers, feeds, pickups, totals
from tallyplate.streaming.live_job import LiveJob


class Sources(NamedTuple):
    """The streaming sources and static tables that a job reads.

    `stream` takes a table name and the job's output folder. `clock` returns the current local
    time; it is None for backfills, which replay only historical data.
    """

    stream: Callable[[str, str], DataFrame]
    fixed: Tables
    clock: Callable[[], datetime] | None = None


def live_sources(
    spark: SparkSession, data_dir: str, clock: Callable[[], datetime] = datetime.now
) -> Sources:
    """Create sources that ingest files as they land in each table's folder."""
    static_tables = Tables(spark, data_dir)
    return Sources(
        lambda table, _: feeds.stream_table(spark, data_dir, table),
        static_tables,
        clock,
    )


def replay_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Create sources that replay the tables' current contents over several micro-batches."""
    return Sources(partial(feeds.replay, spark, data_dir), Tables(spark, data_dir))


def hourly_volume(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that counts pizzas ordered and customised per clock hour."""
    return totals.hourly_volume(
        sources.stream("customer_orders", output_dir), output_dir
    )


def ingredient_demand(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that counts portions ordered per ingredient over sliding 24-hour windows."""
    order_lines = sources.stream("customer_orders", output_dir)
    static_tables = sources.fixed
    return totals.ingredient_demand(
        order_lines,
        static_tables.pizza_recipes,
        static_tables.pizza_toppings,
        output_dir,
    )


def loyalty_points(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that maintains each customer's points balance."""
    purchases = sources.stream("purchases", output_dir)
    static_tables = sources.fixed
    return totals.loyalty_points(
        purchases, static_tables.menu, static_tables.members, output_dir
    )


def courier_success(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that tracks each courier's delivery success rate."""
    return couriers.courier_success(
        sources.stream("runner_orders", output_dir), output_dir
    )


def courier_shifts(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that sessionizes each courier's pickups into shifts."""
    return couriers.courier_shifts(
        sources.stream("runner_orders", output_dir), output_dir
    )


def order_pickups(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that computes each pizza's wait time from order to pickup."""
    order_lines = sources.stream("customer_orders", output_dir)
    reports = sources.stream("runner_orders", output_dir)
    return pickups.order_pickups(order_lines, reports, output_dir)


def overdue_orders(sources: Sources, output_dir: str) -> LiveJob:
    """Build the job that raises alerts for orders that were not picked up in time."""
    order_lines = sources.stream("customer_orders", output_dir)
    reports = sources.stream("runner_orders", output_dir)
    return pickups.overdue_orders(order_lines, reports, output_dir, clock=sources.clock)


LIVE_JOBS: dict[str, Callable[[Sources, str], LiveJob]] = {
    job.__name__: job
    for job in (
        hourly_volume,
        ingredient_demand,
        loyalty_points,
        courier_success,
        courier_shifts,
        order_pickups,
        overdue_orders,
    )
}

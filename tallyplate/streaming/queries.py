"""Backfills that run each streaming job over the full raw tables and return its final result.

The result and checkpoint are stored in `output_dir`, so rerunning with the same folder resumes the
backfill. Without `output_dir`, a backfill uses scratch storage that is removed when the session ends.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyplate.sources import scratch_folder
from tallyplate.streaming import jobs
from tallyplate.streaming.live_job import LiveJob


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count pizzas ordered and customised per clock hour."""
    return _backfill(jobs.hourly_volume, spark, data_dir, output_dir)


def stream_ingredient_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count portions ordered per ingredient in 24-hour windows that slide every six hours."""
    return _backfill(jobs.ingredient_demand, spark, data_dir, output_dir)


def stream_loyalty_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's points balance, including the first-week promotion for members."""
    return _backfill(jobs.loyalty_points, spark, data_dir, output_dir)


def stream_courier_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each courier's success rate from deduplicated order reports."""
    return _backfill(jobs.courier_success, spark, data_dir, output_dir)


def stream_courier_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each courier's pickups into shifts, using a two-hour inactivity gap."""
    return _backfill(jobs.courier_shifts, spark, data_dir, output_dir)


def stream_order_pickups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pizza picked up within three hours, with its courier and wait time."""
    return _backfill(jobs.order_pickups, spark, data_dir, output_dir)


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order that was not picked up within 45 minutes, with the reason."""
    return _backfill(jobs.overdue_orders, spark, data_dir, output_dir)


def _backfill(
    job: Callable[[jobs.Sources, str], LiveJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    folder = output_dir or scratch_folder(spark, job.__name__)
    return job(jobs.replay_sources(spark, data_dir), folder).catch_up()

"""Streaming courier metrics, computed from reports that may contain duplicates.

Duplicates are dropped no matter how late they arrive; see `deduplicate_stream`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, floor, lit

from tallyplate.delivery.couriers import courier_outcomes, with_success_rate
from tallyplate.delivery.reports import parse_report_columns
from tallyplate.functions import add_seconds, seconds_between
from tallyplate.operators import merge_intervals
from tallyplate.sources import KeyedTable, RunningTotals, staged
from tallyplate.sources.keyed_table import TOMBSTONE_COLUMN
from tallyplate.streaming.feeds import deduplicate_stream
from tallyplate.streaming.live_job import LiveJob

_SHIFT_KEYS = ["runner_id", "first_pickup"]
_SHIFT_SCHEMA = "runner_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, deliveries bigint"


def courier_success(runner_orders: DataFrame, output_dir: str) -> LiveJob:
    """Maintain assigned and delivered counts per known courier, adding the success rate on read."""
    schema = "runner_id bigint, assigned bigint, delivered bigint"
    aggregations = {"assigned": F.sum, "delivered": F.sum}
    table = RunningTotals(runner_orders.sparkSession, output_dir, schema, aggregations)

    def store_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.add(courier_outcomes(batch_df), batch_id)

    def read() -> DataFrame:
        return with_success_rate(table.read())

    reports = deduplicate_stream(_select_complete_reports(runner_orders, "delivered"))
    return LiveJob(reports, store_batch, read, output_dir, state_per_order=True)


def courier_shifts(
    runner_orders: DataFrame, output_dir: str, gap: timedelta = timedelta(minutes=120)
) -> LiveJob:
    """Sessionize each courier's pickups into shifts, separated by at least `gap` of inactivity.

    A late pickup can extend an existing shift or merge two shifts, regardless of their age.
    """
    table = KeyedTable(
        runner_orders.sparkSession, output_dir, _SHIFT_SCHEMA, _SHIFT_KEYS
    )
    gap_seconds = int(gap.total_seconds())

    def store_batch(batch_df: DataFrame, batch_id: int) -> bool:
        version = table.next_version()
        if table.has_batch(batch_id):
            return False
        with staged(
            _aggregate_pickup_slots(batch_df, gap_seconds), "spells"
        ) as intervals:
            adjacent_shifts = _find_adjacent_shifts(intervals, table, gap_seconds)
            return table.upsert(
                _compute_shift_changes(adjacent_shifts, intervals, gap_seconds),
                batch_id,
                version,
            )

    pickups = deduplicate_stream(_select_complete_reports(runner_orders, "pickup_at"))
    return LiveJob(pickups, store_batch, table.read, output_dir, state_per_order=True)


def _select_complete_reports(runner_orders: DataFrame, column: str) -> DataFrame:
    """Select the order ID, courier ID and one parsed column, dropping rows where any is null."""
    parsed_reports = runner_orders.select(
        "order_id", "runner_id", *parse_report_columns()
    )
    return parsed_reports.select("order_id", "runner_id", column).dropna()


def _aggregate_pickup_slots(pickups: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each courier's pickups into tumbling windows of `gap_seconds`.

    Pickups in the same window always belong to the same shift. This leaves a few rows per courier
    per day, even for high-volume agency accounts.
    """
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("pickup_at")
    )
    return (
        pickups.groupBy("runner_id", floor(epoch_seconds / gap_seconds).alias("slot"))
        .agg(
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
            count("*").alias("deliveries"),
        )
        .drop("slot")
    )


def _find_adjacent_shifts(
    intervals: DataFrame, table: KeyedTable, gap_seconds: int
) -> DataFrame:
    """Find stored shifts within `gap_seconds` of the time range of their courier's new pickups."""
    lower_bound = add_seconds(F.min("first_pickup"), -gap_seconds)
    upper_bound = add_seconds(F.max("last_pickup"), gap_seconds)
    bounds = intervals.groupBy("runner_id").agg(
        lower_bound.alias("since"), upper_bound.alias("until")
    )
    cutoff = lit(intervals.agg(lower_bound.cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return (
        table.read(among=col("last_pickup") > cutoff)
        .join(bounds, "runner_id")
        .where(
            (col("last_pickup") > col("since")) & (col("first_pickup") < col("until"))
        )
        .drop("since", "until")
    )


def _compute_shift_changes(
    existing_shifts: DataFrame, new_intervals: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the merged shifts, plus tombstones for existing keys that no longer start a shift."""
    intervals = existing_shifts.unionByName(new_intervals)
    merged_shifts = merge_intervals(
        intervals,
        ["runner_id"],
        "first_pickup",
        "last_pickup",
        "deliveries",
        gap_seconds=gap_seconds,
    )
    return (
        merged_shifts.withColumn(TOMBSTONE_COLUMN, lit(False))
        .unionByName(existing_shifts.withColumn(TOMBSTONE_COLUMN, lit(True)))
        .groupBy(*_SHIFT_KEYS)
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.max("deliveries").alias("deliveries"),
            bool_and(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN),
        )
    )

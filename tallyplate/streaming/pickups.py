"""Streaming jobs that join order lines with courier reports."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    first,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from tallyplate.delivery.reports import parse_report_columns
from tallyplate.functions import seconds_between
from tallyplate.operators import join_many_to_one
from tallyplate.orders.lines import PICKUP_DEADLINE, filter_with_order_time
from tallyplate.sources import BatchLog, KeyedTable, cached, within_ranges_of
from tallyplate.sources.batch_log import is_snapshot, versions_since_snapshot
from tallyplate.sources.keyed_table import TOMBSTONE_COLUMN
from tallyplate.streaming.live_job import LiveJob

_LINE_COLUMNS = ["order_id", "pizza_id", "order_time"]
_PICKUP_COLUMNS = ["order_id", "runner_id", "pickup_at"]
_MATCH_LOG_SCHEMA = (
    "order_id bigint, pizza_id bigint, order_time timestamp_ntz, runner_id bigint, "
    "pickup_at timestamp_ntz, wait_seconds bigint, kind string"
)


def order_pickups(
    order_lines: DataFrame,
    runner_orders: DataFrame,
    output_dir: str,
    max_wait: timedelta = timedelta(hours=3),
) -> LiveJob:
    """Append each order line once it matches a pickup at most `max_wait` after the order time.

    Either side may arrive first and arbitrarily late. A stream-stream join would therefore keep
    every line in executor state indefinitely and send a large order's lines to a single task.
    Instead, state holds only pickups and unmatched lines, written as Parquet in the same commit as
    the matches. It is periodically compacted into a snapshot, range-partitioned by order ID,
    without the lines that have since matched. Each batch thus opens few folders and reads only the
    pages near its own IDs.
    """
    log = BatchLog(
        order_lines.sparkSession, output_dir, _MATCH_LOG_SCHEMA, partition_by=["kind"]
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> bool:
        version = log.next_version()
        if log.has_batch(batch_id):
            return False
        state_df = log.read(versions_since_snapshot(version))
        write_snapshot = is_snapshot(version)
        with cached(batch_df):
            state_df = (
                state_df
                if write_snapshot
                else state_df.where(within_ranges_of(batch_df, "order_id"))
            )
            pickups = _merge_pickups(batch_df, state_df)
            pickup_entries = pickups.where(col("is_new") | write_snapshot).select(
                *_PICKUP_COLUMNS, _kind_column("pickup")
            )
            line_entries = _match_lines_to_pickups(
                batch_df, state_df, pickups, max_wait, write_snapshot
            )
            entries = line_entries.unionByName(pickup_entries, allowMissingColumns=True)
            if write_snapshot and version:
                # Salt with the source partition ID to spread a very large order across partitions.
                entries = entries.withColumn("origin", spark_partition_id())
                entries = entries.repartitionByRange("kind", "order_id", "origin").drop(
                    "origin"
                )
            return log.append(
                entries.sortWithinPartitions("kind", "order_id"), batch_id, version
            )

    def read() -> DataFrame:
        return _filter_by_kind(log.read(), "match").drop("kind", "version")

    reports = runner_orders.select("order_id", "runner_id", *parse_report_columns())
    pickup_events = reports.where(col("pickup_at").isNotNull()).select(
        *_PICKUP_COLUMNS, _kind_column("pickup")
    )
    line_events = filter_with_order_time(order_lines).select(
        *_LINE_COLUMNS, _kind_column("line")
    )
    return LiveJob(
        line_events.unionByName(pickup_events, True), store_batch, read, output_dir
    )


def overdue_orders(
    order_lines: DataFrame,
    runner_orders: DataFrame,
    output_dir: str,
    deadline: timedelta = PICKUP_DEADLINE,
    clock: Callable[[], datetime] | None = None,
) -> LiveJob:
    """Maintain an alert for each order with no valid pickup within `deadline` of its first line.

    Both streams are aggregated into one small row per order, which is re-evaluated whenever it
    changes. A late report can therefore retract an alert, and a late line with an earlier order
    time can raise one. Stored alerts do not depend on processing time. If `clock` is given, reads
    exclude unreported orders whose deadline has not passed.
    """
    schema = (
        "order_id bigint, ordered_at timestamp_ntz, runner_id bigint, reason string"
    )
    table = KeyedTable(order_lines.sparkSession, output_dir, schema, ["order_id"])
    reports = runner_orders.select("order_id", "runner_id", *parse_report_columns())
    orders = (
        filter_with_order_time(order_lines)
        .unionByName(reports, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("ordered_at"),
            *[
                F.max(column).alias(column)
                for column in ("runner_id", "delivered", "pickup_at")
            ],
        )
    )
    reason = (
        when(isnull("delivered"), "no_report")
        .when(~col("delivered"), "failed")
        .when(isnull("pickup_at"), "unreadable")
        .when(col("pickup_at") > col("ordered_at") + lit(deadline), "late")
    )
    alert_updates = (
        orders.where(col("ordered_at").isNotNull())
        .select("order_id", "ordered_at", "runner_id", reason.alias("reason"))
        .withColumn(TOMBSTONE_COLUMN, isnull("reason"))
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> bool:
        version = table.next_version()
        if table.has_batch(batch_id):
            return False
        with cached(batch_df):
            if version == 0:
                # There are no alerts to retract yet, so skip the lookup.
                return table.upsert(batch_df, batch_id, version)
            existing_alerts = table.read(
                within_ranges_of(batch_df.where(TOMBSTONE_COLUMN), "order_id"),
                one_scan=True,
            )
            existing_keys = existing_alerts.select(
                "order_id", lit(True).alias("stands")
            )
            # Referencing the batch twice in this plan would miss the cache and rerun the state update.
            joined_df = batch_df.join(existing_keys, "order_id", "left")
            return table.upsert(
                joined_df.where(~col(TOMBSTONE_COLUMN) | col("stands")),
                batch_id,
                version,
            )

    def read() -> DataFrame:
        alerts = table.read(one_scan=True)
        return alerts if clock is None else filter_due_alerts(alerts, clock(), deadline)

    return LiveJob(alert_updates, store_batch, read, output_dir, state_per_order=True)


def filter_due_alerts(
    alerts: DataFrame, now: datetime, deadline: timedelta = PICKUP_DEADLINE
) -> DataFrame:
    """Drop alerts for unreported orders whose deadline has not passed at local time `now`."""
    within_deadline = col("ordered_at") + lit(deadline) >= lit(now.isoformat()).cast(
        "timestamp_ntz"
    )
    return alerts.where(~(within_deadline & (col("reason") == "no_report")))


def _merge_pickups(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Deduplicate pickups by order, setting `is_new` for those first seen in this batch."""
    return (
        _union_batch_with_state(batch_df, state_df, "pickup", _PICKUP_COLUMNS)
        .groupBy("order_id")
        .agg(
            first("runner_id").alias("runner_id"),
            first("pickup_at").alias("pickup_at"),
            bool_and("in_batch").alias("is_new"),
        )
    )


def _match_lines_to_pickups(
    batch_df: DataFrame,
    state_df: DataFrame,
    pickups: DataFrame,
    max_wait: timedelta,
    write_snapshot: bool,
) -> DataFrame:
    """Return this batch's new matches and unmatched lines, plus older unmatched lines for a snapshot."""
    joined_df = join_many_to_one(
        _union_batch_with_state(batch_df, state_df, "line", _LINE_COLUMNS),
        pickups,
        "order_id",
        "left",
    )
    order_time = col("order_time")
    pickup_at = col("pickup_at")
    is_new_pair = col("in_batch") | col("is_new")
    kind = when(pickup_at.isNull() & (col("in_batch") | write_snapshot), "line").when(
        is_new_pair & pickup_at.between(order_time, order_time + lit(max_wait)), "match"
    )
    wait_seconds = seconds_between(order_time, pickup_at).alias("wait_seconds")
    entries = joined_df.select(
        *_LINE_COLUMNS, "runner_id", "pickup_at", wait_seconds, kind.alias("kind")
    )
    return entries.where(col("kind").isNotNull())


def _union_batch_with_state(
    batch_df: DataFrame, state_df: DataFrame, kind: str, columns: list[str]
) -> DataFrame:
    new_entries = _filter_by_kind(batch_df, kind).select(
        *columns, lit(True).alias("in_batch")
    )
    return new_entries.unionByName(
        _filter_by_kind(state_df, kind).select(*columns, lit(False).alias("in_batch"))
    )


def _kind_column(kind: str) -> Column:
    return lit(kind).alias("kind")


def _filter_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    return entries.where(col("kind") == kind)

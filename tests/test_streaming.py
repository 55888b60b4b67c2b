"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyplate import cross_checks
from tallyplate.sources import SCHEMAS, BatchLog, SourceError, batch_log
from tallyplate.streaming import feeds, jobs
from tests import samples
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)

SQL_STATEMENTS = cross_checks.load_sql_statements()
STREAMED_TABLES = ("purchases", "customer_orders", "runner_orders")


class StreamingJobHarness:
    """Manage the raw-table landing directory and output directory for one streaming job."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.data_dir = str(folder / "raw")
        self.output_dir = str(folder / "out")
        for table in SCHEMAS:
            (folder / "raw" / f"{table}.parquet").mkdir(parents=True)

    def land(self, **tables):
        for table, rows in tables.items():
            folder = self.folder / "raw" / f"{table}.parquet"
            pq.write_table(
                make_arrow_table(table, rows),
                folder / f"{len([*folder.iterdir()])}.parquet",
            )

    def catch_up(self, job, clock=datetime.now):
        return job(
            jobs.live_sources(self.spark, self.data_dir, clock), self.output_dir
        ).catch_up()


@pytest.fixture
def shop(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamingJobHarness(spark, tmp_path)


def test_replay_runs_multiple_batches_and_preserves_spark_conf(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.overdue_orders(jobs.replay_sources(spark, small_dir), str(tmp_path)).catch_up()
    assert len([*(tmp_path / "rows").iterdir()]) == 3
    assert spark.conf.getAll == original_conf


def make_runner_order_row(order_id, pickup_time):
    return (order_id, 1, f"2021-01-01 {pickup_time}:00", "1km", "5")


def line(order_id, order_time):
    return (order_id, 1, 1, "", "", f"2021-01-01 {order_time}:00")


def test_late_pickup_merges_shifts_and_duplicate_is_ignored(shop):
    ten_am = datetime(2021, 1, 1, 10)
    noon = datetime(2021, 1, 1, 12)
    shop.land(
        runner_orders=[
            make_runner_order_row(1, "10:00"),
            make_runner_order_row(2, "12:00"),
        ]
    )
    shifts = collect_rows(shop.catch_up(jobs.courier_shifts))
    assert_same_rows(shifts, [(1, ten_am, ten_am, 1), (1, noon, noon, 1)])
    for _ in range(2):
        shop.land(runner_orders=[make_runner_order_row(3, "11:00")])
        assert collect_rows(shop.catch_up(jobs.courier_shifts)) == [
            (1, ten_am, noon, 3)
        ]


def test_deduplicates_reports_across_batches(shop):
    for order_id in (1, 2, 1):
        shop.land(runner_orders=[make_runner_order_row(order_id, "10:00")] * 2)
        success_rates = shop.catch_up(jobs.courier_success)
    assert collect_rows(success_rates) == [(1, 2, 2, 1.0)]


def test_pickup_join_limits_scanned_folders_and_evicts_matched_lines(shop, monkeypatch):
    input_folder_counts = []
    original_append = BatchLog.append

    def counting_append(log, df, *args):
        input_folder_counts.append(
            len({file.split("/attempt=")[0] for file in df.inputFiles()})
        )
        return original_append(log, df, *args)

    monkeypatch.setattr(BatchLog, "append", counting_append)
    monkeypatch.setattr(batch_log, "SNAPSHOT_EVERY", 2)
    shop.land(**dict.fromkeys(SCHEMAS, []))
    for ordered_id, reported_id in [(1, 5), (2, 1), (3, 9), (4, 3), (5, 2)]:
        lines = [line(ordered_id, "10:00")] * 2
        reports = [make_runner_order_row(reported_id, "10:20")]
        shop.land(customer_orders=lines, runner_orders=reports)
        matched_df = shop.catch_up(jobs.order_pickups)
    assert_matches_sql(
        matched_df, SQL_STATEMENTS["stream_order_pickups"], shop.data_dir
    )
    assert input_folder_counts == [0, 1, 2, 1, 2]
    [unmatched_lines_dir] = shop.folder.glob("out/rows/version=4/*/kind=line")
    assert pq.read_table(unmatched_lines_dir)["order_id"].to_pylist() == [4, 4]


def test_no_tombstone_is_written_for_order_without_prior_alert(shop):
    shop.land(customer_orders=[line(1, "10:00")])
    shop.catch_up(jobs.overdue_orders)
    reports = [make_runner_order_row(1, "10:10"), make_runner_order_row(2, "10:10")]
    shop.land(customer_orders=[line(2, "10:00")], runner_orders=reports)
    assert shop.catch_up(jobs.overdue_orders).isEmpty()
    changes = pq.read_table(
        shop.folder / "out/rows/version=1", columns=["order_id", "removed"]
    )
    assert changes.to_pylist() == [{"order_id": 1, "removed": True}]


def test_order_state_is_updated_once_per_batch(shop, large_facts, monkeypatch):
    monkeypatch.setattr(batch_log, "SNAPSHOT_EVERY", 2)
    for order_id in range(3):
        lines = [line(order_id, "10:00")]
        reports = [make_runner_order_row(order_id - 1, "10:10")]
        shop.land(customer_orders=lines, runner_orders=reports)
        job = jobs.overdue_orders(
            jobs.live_sources(shop.spark, shop.data_dir), shop.output_dir
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        assert [
            batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
        ] == [2]


def test_alerts_handle_null_ids_duplicates_and_null_timestamps(shop, large_facts):
    # Synthetic input. The last batch has no order timestamps, so it emits no alert status.
    null_time_line = (5, None, None, None, None, None)
    batches = [
        ([line(order_id, "10:00") for order_id in (None, 1, 1, 2, 3)], []),
        (
            [line(4, "10:00")],
            [make_runner_order_row(order_id, "10:10") for order_id in (None, 1, 1, 4)],
        ),
        ([line(1, "10:00")], [(2, None, None, None, None)] * 2),
        ([null_time_line], [make_runner_order_row(5, "23:00")]),
    ]
    for lines, reports in batches:
        shop.land(customer_orders=lines, runner_orders=reports)
        alerts = shop.catch_up(jobs.overdue_orders)
    expected = [(None, "no_report"), (2, "failed"), (3, "no_report")]
    assert_same_rows(collect_rows(alerts.select("order_id", "reason")), expected)


def test_late_report_retracts_alert_and_earlier_order_line_reopens_it(shop):
    def get_alert_reasons():
        return [alert.reason for alert in shop.catch_up(jobs.overdue_orders).collect()]

    shop.land(customer_orders=[line(1, "10:00")])
    assert get_alert_reasons() == ["no_report"]
    shop.land(runner_orders=[make_runner_order_row(1, "10:45")])
    assert get_alert_reasons() == []
    shop.land(customer_orders=[line(1, "09:59")])
    assert get_alert_reasons() == ["late"]


def test_unreported_order_alerts_only_after_deadline(shop):
    lines = [line(1, "10:00"), line(2, "10:01"), line(3, "10:40")]
    shop.land(customer_orders=lines, runner_orders=[(3, 1, "null", "null", "null")])
    alerts = shop.catch_up(
        jobs.overdue_orders, clock=lambda: datetime(2021, 1, 1, 10, 46)
    )
    assert dict(collect_rows(alerts.select("order_id", "reason"))) == {
        1: "no_report",
        3: "failed",
    }


def test_table_with_many_files_is_replayed_in_place(spark, shop, monkeypatch):
    monkeypatch.delattr(feeds, "_cut_into_files")
    for order_id in range(7):
        shop.land(customer_orders=[line(order_id, "10:30")])
    counts = jobs.hourly_volume(
        jobs.replay_sources(spark, shop.data_dir), shop.output_dir
    ).catch_up()
    assert collect_rows(counts) == [(datetime(2021, 1, 1, 10), 7, 0)]


def test_streaming_source_rejects_files_with_missing_column(shop):
    lines = make_arrow_table("customer_orders", [line(1, "10:00")]).drop_columns(
        "extras"
    )
    pq.write_table(lines, f"{shop.data_dir}/customer_orders.parquet/0.parquet")
    with pytest.raises(SourceError, match="extras is missing"):
        shop.catch_up(jobs.hourly_volume)

"""Tests for the command-line interface."""

import shutil

import pyarrow.parquet as pq
import pytest

from tallyplate import cli
from tallyplate.plans import retention
from tallyplate.plans.merges import OrderStatuses, PointsBalances
from tallyplate.registry import JOBS, QUERIES
from tallyplate.sources import current_version, versions
from tests import samples
from tests.support import make_arrow_table, assert_same_rows, collect_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_list_prints_all_queries_and_jobs(capsys):
    cli.main(["list"])
    assert {*QUERIES, *JOBS, "overdue_orders"} <= set(capsys.readouterr().out.split())


def test_run_writes_result_under_query_name(spark, worked_dir, tmp_path):
    cli.main(["run", "items_ordered", worked_dir, "--output", str(tmp_path)])
    version_dir = current_version(spark, tmp_path / "items_ordered")
    assert pq.read_table(version_dir).to_pylist() == [{"items": 6}]


def test_run_prints_current_and_outdated_version_dirs(
    worked_dir, tmp_path, monkeypatch, capsys
):
    command = ["run", "items_ordered", worked_dir, "--output", str(tmp_path)]
    cli.main(command)
    [first_version] = tmp_path.glob("items_ordered/version-*")
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    cli.main(command)
    [second_version] = {*tmp_path.glob("items_ordered/version-*")} - {first_version}
    stdout_tokens = capsys.readouterr().out.split()
    assert stdout_tokens[-4:] == [
        "current:",
        str(second_version),
        "outdated:",
        str(first_version),
    ]


def test_job_writes_its_own_tables(spark, worked_dir, tmp_path, capsys):
    cli.main(["run", "clean_deliveries", worked_dir, "--output", str(tmp_path)])
    version_dir = current_version(
        spark, tmp_path / "clean_deliveries" / "typed_deliveries"
    )
    assert (
        len(pq.read_table(version_dir)) == 5 and version_dir in capsys.readouterr().out
    )


def test_recall_accepts_ingredient_and_date_range(spark, worked_dir, tmp_path):
    cli.main(
        [
            "recall",
            "Olive",
            "2021-01-11",
            "2021-01-13",
            worked_dir,
            "--output",
            str(tmp_path),
        ]
    )
    customers_to_notify = pq.read_table(
        f"{current_version(spark, tmp_path)}/customers_to_notify"
    )
    assert customers_to_notify.sort_by("orders").to_pydict() == {
        "customer_id": [11, 10],
        "orders": [1, 2],
    }


def test_merge_skips_already_applied_purchase_batch(spark, tmp_path, capsys):
    batch_dir = write_tables(
        tmp_path / "raw", menu=[(1, "tea", 3)], purchases=[(7, "2021-01-05", 1)]
    )
    for batch_id in "122":
        cli.main(["merge", "purchases", batch_id, batch_dir, "--output", str(tmp_path)])
    assert capsys.readouterr().out.count("skipped") == 1
    balances_df = PointsBalances(spark, str(tmp_path / "points_balances")).read()
    assert collect_rows(balances_df.select("customer_id", "items", "points")) == [
        (7, 2, 60)
    ]


def test_order_lines_and_reports_are_merged_into_one_table(spark, tmp_path):
    line = (4, 7, 1, "", "", "2021-01-05 12:00:00")
    report = (4, 2, "null", "", "")
    batch_dir = write_tables(
        tmp_path / "raw", customer_orders=[line], runner_orders=[report]
    )
    for batch_id, table_name in enumerate(["customer_orders", "runner_orders"]):
        cli.main(
            ["merge", table_name, str(batch_id), batch_dir, "--output", str(tmp_path)]
        )
    statuses_df = OrderStatuses(spark, str(tmp_path / "order_statuses")).read()
    assert collect_rows(statuses_df.select("order_id", "items", "status")) == [
        (4, 1, "failed")
    ]


def test_forget_lists_outdated_copies_and_succeeds_after_removal(
    spark, tmp_path, monkeypatch, capsys
):
    raw_dir = write_tables(
        tmp_path / "raw", purchases=[(n, f"2021-0{n}-15", 1) for n in (1, 2, 3)]
    )
    store_dir = str(tmp_path / "stored")
    cli.main(["forget", "2021-02-01", store_dir, "--load", raw_dir])
    [outdated_dir] = tmp_path.glob("stored/tables-*")
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    with pytest.raises(SystemExit, match="1"):
        cli.main(["forget", "2021-03-01", store_dir])
    assert str(outdated_dir) in capsys.readouterr().err
    shutil.rmtree(outdated_dir)
    cli.main(["forget", "2021-03-01", store_dir])
    customer_ids_df = retention.read_stored_tables(spark, store_dir).purchases.select(
        "customer_id"
    )
    assert_same_rows(collect_rows(customer_ids_df), [(None,), (None,), (3,)])


def test_backfill_writes_checkpoint_to_output_dir(worked_dir, tmp_path):
    cli.main(["run", "stream_hourly_volume", worked_dir, "--output", str(tmp_path)])
    assert (tmp_path / "stream_hourly_volume" / "progress" / "offsets" / "2").exists()


def test_follow_processes_existing_files_in_landing_dir(tmp_path, capsys):
    landing_dir = tmp_path / "customer_orders.parquet"
    landing_dir.mkdir()
    order_lines = make_arrow_table(
        "customer_orders", samples.WORKED_EXAMPLE_TABLES["customer_orders"]
    )
    pq.write_table(order_lines, landing_dir / "monday.parquet")
    cli.main(
        ["follow", "hourly_volume", str(tmp_path), "--output", str(tmp_path / "live")]
    )
    assert "2021-01-13 12:00:00|    2|      1" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "items_ordered", str(tmp_path)])
    assert "table customer_orders is missing" in capsys.readouterr().err

"""Tests for table maintenance jobs: incremental refresh, data retention and status history."""

import shutil
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyplate import cross_checks
from tallyplate.plans import daily_sales, retention
from tallyplate.plans.status_history import StatusHistory
from tallyplate.sources import ConcurrentWriteError, Tables, versions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_tables,
)


def day(day_number):
    return date(2021, 1, 1) + timedelta(day_number - 1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_incremental_sales_refresh_matches_full_recompute(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = cross_checks.load_sql_statements()["daily_sales_refresh"]
    assert_matches_sql(daily_sales.daily_sales_refresh(spark, data_dir), sql, data_dir)


def test_refresh_replaces_date_range_atomically_without_modifying_files(
    spark, tmp_path, power_cut
):
    output_dir = str(tmp_path / "sales")

    def refresh(refresh_no, days, **date_range):
        purchases = [(1, day(n), 1) for n in days]
        data_dir = write_tables(
            tmp_path / "raw", menu=[(1, "tea", 3)], purchases=purchases
        )
        daily_sales.refresh(spark, data_dir, output_dir, refresh_no, **date_range)

    def read_sales_by_day():
        sales = daily_sales.read(spark, output_dir).collect()
        return {row.order_date.day: (row.revenue, row.refresh_no) for row in sales}

    refresh(1, [1, 2, 3, 4])
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("sales/**/*.parquet")
    }
    power_cut(after_commit=False)
    with pytest.raises(OSError, match="power cut"):
        refresh(2, [1, 1, 3, 3], since=day(2), before=day(4))
    assert read_sales_by_day() == {1: (3, 1), 2: (3, 1), 3: (3, 1), 4: (3, 1)}
    refresh(2, [1, 1, 3, 3], since=day(2), before=day(4))
    assert read_sales_by_day() == {1: (3, 1), 3: (6, 2), 4: (3, 1)}
    assert all(path.read_bytes() == content for path, content in original_files.items())


PURCHASES = [
    (1, day(1), 1),
    (1, None, 2),
    (2, day(0), 1),
    (2, None, 1),
    (3, day(-9), 1),
] * 2
PURCHASES += [(None, day(5), 1)]
MEMBERS = [(1, day(-50)), (2, day(0)), (3, day(1)), (4, None)]


@pytest.fixture
def store_dir(spark, tmp_path):
    raw = Tables(
        spark, write_tables(tmp_path / "raw", purchases=PURCHASES, members=MEMBERS)
    )
    retention.store_tables(raw.purchases, raw.members, str(tmp_path / "stored"))
    return tmp_path / "stored"


def read_stored_customer_ids(folder):
    tables = [pq.read_table(path) for path in folder.glob("**/part-*")]
    return {
        customer_id
        for table in tables
        for customer_id in table["customer_id"].to_pylist()
    }


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_retention_loses_no_data_and_retry_erases_inactive_ids(
    spark, store_dir, power_cut, after_commit
):
    power_cut(after_commit)
    with pytest.raises(OSError, match="power cut"):
        retention.forget_inactive_customers(spark, str(store_dir))
    assert retention.read_stored_tables(spark, str(store_dir)).purchases.count() == len(
        PURCHASES
    )

    expected = [
        ("purchases", None if customer_id == 2 else customer_id, *rest)
        for customer_id, *rest in PURCHASES
    ]
    expected += [("members", 1, day(-50), None), ("members", 3, day(1), None)]
    assert_same_rows(
        collect_rows(retention.forget_inactive_customers(spark, str(store_dir))),
        expected,
    )
    assert read_stored_customer_ids(store_dir) == {1, 3, None}


def test_versions_from_previous_run_require_explicit_erasure(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    [old_version] = store_dir.glob("tables-*")
    with pytest.raises(retention.ErasurePendingError) as exc_info:
        retention.forget_inactive_customers(spark, str(store_dir))
    assert exc_info.value.folders == [
        str(old_version)
    ] and 2 in read_stored_customer_ids(old_version)
    retention.forget_inactive_customers(spark, str(store_dir), erase=shutil.rmtree)
    assert read_stored_customer_ids(store_dir) == {1, 3, None}


def test_retention_preserves_extra_columns(spark, tmp_path):
    raw = Tables(
        spark, write_tables(tmp_path / "raw", purchases=PURCHASES, members=MEMBERS)
    )
    extra_values = {
        name: f"own {name}" for name in ("kept", "row", "salt", "till.number")
    }
    extra_cols = [lit(value).alias(name) for name, value in extra_values.items()]
    dfs = {
        name: getattr(raw, name).select(*extra_cols, "*")
        for name in ("purchases", "members")
    }
    retention.store_tables(*dfs.values(), str(tmp_path / "stored"))
    retention.forget_inactive_customers(spark, str(tmp_path / "stored"))
    assert read_stored_customer_ids(tmp_path / "stored") == {1, 3, None}
    for name, df in dfs.items():
        [table] = map(pq.read_table, tmp_path.glob(f"stored/*/{name}.parquet"))
        assert table.column_names == df.columns
        assert all(extra_values.items() <= row.items() for row in table.to_pylist())


def test_retention_does_not_overwrite_concurrent_write(spark, store_dir, monkeypatch):
    def simulate_concurrent_write(tables, retained_ids):
        retention.store_tables(
            tables.purchases.union(tables.purchases), tables.members, store_dir
        )
        return True

    monkeypatch.setattr(retention, "_names_others", simulate_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        retention.forget_inactive_customers(spark, str(store_dir))
    assert retention.read_stored_tables(
        spark, str(store_dir)
    ).purchases.count() == 2 * len(PURCHASES)


# Completes retention on one store, then crashes between commit and cleanup on a second.
SUBPROCESS_SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
from tallyplate.plans import retention
from tallyplate.sources import Tables

builder = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2")
spark = builder.config("spark.ui.enabled", "false").getOrCreate()
raw, finished, stopped = Tables(spark, sys.argv[1]), *sys.argv[2:]
for folder in (finished, stopped):
    retention.store_tables(raw.purchases, raw.members, folder)
retention.forget_inactive_customers(spark, finished)
retention._retire = lambda *_: os._exit(7)
retention.forget_inactive_customers(spark, stopped)
"""


def snapshot_folder(folder):
    return {path: path.is_file() and path.read_bytes() for path in folder.glob("**/*")}


def test_retention_in_new_process_is_idempotent_and_resumes_interrupted_run(
    spark, tmp_path
):
    raw_dir = write_tables(tmp_path / "raw", purchases=PURCHASES, members=MEMBERS)
    finished_dir = tmp_path / "finished"
    crashed_dir = tmp_path / "stopped"
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        raw_dir,
        finished_dir,
        crashed_dir,
    ]
    assert (
        subprocess.run(command, cwd=Path(__file__).parents[1], timeout=600).returncode
        == 7
    )

    before = snapshot_folder(finished_dir)
    expected = collect_rows(
        retention.forget_inactive_customers(spark, str(finished_dir))
    )
    assert snapshot_folder(finished_dir) == before and read_stored_customer_ids(
        finished_dir
    ) == {1, 3, None}

    assert 2 in read_stored_customer_ids(crashed_dir)
    recovered_df = retention.forget_inactive_customers(
        spark, str(crashed_dir), erase=shutil.rmtree
    )
    assert_same_rows(collect_rows(recovered_df), expected)
    assert (
        read_stored_customer_ids(crashed_dir) == {1, 3, None}
        and len([*crashed_dir.glob("commits/0*")]) == 2
    )


def test_old_version_requires_erasure_only_if_it_contains_inactive_ids(
    spark, store_dir, monkeypatch
):
    retention.forget_inactive_customers(spark, str(store_dir))
    cleaned_tables = retention.read_stored_tables(spark, str(store_dir))
    retention.store_tables(
        cleaned_tables.purchases, cleaned_tables.members, str(store_dir)
    )
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    before = snapshot_folder(store_dir)
    retention.forget_inactive_customers(spark, str(store_dir))
    assert snapshot_folder(store_dir) == before
    with pytest.raises(retention.ErasurePendingError) as exc_info:
        retention.forget_inactive_customers(spark, str(store_dir), cutoff=day(2))
    assert len(exc_info.value.folders) == 2


def test_status_periods_close_on_inactivity_and_merge_on_late_visit(
    spark, tmp_path, power_cut
):
    history = StatusHistory(spark, str(tmp_path / "history"))

    def update(batch_id, visits, members=()):
        purchases = [
            (customer_id, day(day_number), 1) for customer_id, day_number in visits
        ]
        raw = Tables(
            spark, write_tables(tmp_path / "raw", purchases=purchases, members=members)
        )
        return history.update(raw.purchases, raw.members, batch_id)

    update(1, [(1, 1), (2, 2)], [(1, day(5))])
    pre_membership = (1, day(1), day(5), "N", True)
    initial_periods = [
        pre_membership,
        (1, day(5), None, "Y", True),
        (2, day(2), None, "N", True),
    ]
    power_cut(after_commit=False)
    with pytest.raises(OSError, match="power cut"):
        update(2, [(2, 40)])
    assert_same_rows(collect_rows(history.read()), initial_periods)

    assert update(2, [(2, 40)]) and not update(2, [(2, 40)])
    member_periods = [
        pre_membership,
        (1, day(5), day(29), "Y", True),
        (1, day(29), None, "Y", False),
    ]
    closed_periods = [
        (2, day(2), day(30), "N", True),
        (2, day(30), day(40), "N", False),
    ]
    assert_same_rows(
        collect_rows(history.read()),
        [*member_periods, *closed_periods, (2, day(40), None, "N", True)],
    )

    update(3, [(2, 12)])
    assert_same_rows(
        collect_rows(history.read()), [*member_periods, (2, day(2), None, "N", True)]
    )

    update(4, [(None, 68)])
    churned_periods = [(2, day(2), day(68), "N", True), (2, day(68), None, "N", False)]
    assert_same_rows(collect_rows(history.read()), [*member_periods, *churned_periods])

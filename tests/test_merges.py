"""Tests for tables maintained by incremental batch upserts."""

from datetime import date, datetime

import pytest

from tallyplate.plans.merges import OrderStatuses, PointsBalances
from tallyplate.sources import Tables
from tests.support import assert_same_rows, collect_rows


def test_balance_merge_recovers_from_crash_and_is_idempotent(
    spark, worked_dir, tmp_path, power_cut
):
    raw = Tables(spark, worked_dir)
    batch_1, batch_2 = (
        raw.purchases.where(f"order_date {op} '2021-01-11'") for op in ("<", ">=")
    )
    balances = PointsBalances(spark, str(tmp_path))
    unchanged = (3, 2, 140, date(2021, 1, 2), 1, 1)
    assert balances.merge_purchases(batch_1, raw.menu, 1)

    power_cut(after_commit=False)
    with pytest.raises(OSError, match="power cut"):
        balances.merge_purchases(batch_2, raw.menu, 2)
    assert_same_rows(
        collect_rows(balances.read()), [(1, 3, 310, date(2021, 1, 10), 1, 1), unchanged]
    )

    restarted = PointsBalances(spark, str(tmp_path))
    assert restarted.merge_purchases(batch_2, raw.menu, 2)
    assert not restarted.merge_purchases(batch_2, raw.menu, 2)
    updated = (1, 6, 650, date(2021, 1, 17), 1, 2)
    inserted = (2, 3, 310, date(2021, 2, 1), 2, 2)
    assert_same_rows(collect_rows(restarted.read()), [updated, inserted, unchanged])


def test_regular_batch_does_not_read_existing_balances(spark, worked_dir, tmp_path):
    menu = Tables(spark, worked_dir).menu
    balances = PointsBalances(spark, str(tmp_path))
    purchase_exprs = [
        "id AS customer_id",
        "DATE '2021-01-05' AS order_date",
        "2L AS product_id",
    ]
    balances.merge_purchases(spark.range(10_000).selectExpr(*purchase_exprs), menu, 1)
    original_files = {path: path.read_bytes() for path in tmp_path.glob("**/*.parquet")}
    # Corrupt the files so that any attempt to read them fails.
    for path in original_files:
        path.write_bytes(b"not Parquet")
    assert balances.merge_purchases(
        spark.range(0, 10_000, 20).selectExpr(*purchase_exprs), menu, 2
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert spark.read.parquet(str(tmp_path / "rows" / "version=1")).count() == 500
    assert_same_rows(
        collect_rows(balances.read().groupBy("points").count()), [(40, 9500), (80, 500)]
    )


def test_statuses_do_not_depend_on_arrival_order(spark, worked_dir, tmp_path):
    raw = Tables(spark, worked_dir)
    order_lines = raw.customer_orders.where("order_id <> 4")
    reports = raw.runner_orders.where("order_id < 5")
    statuses = OrderStatuses(spark, str(tmp_path))
    assert statuses.merge_lines(order_lines.where("extras <=> ''"), 1)
    assert statuses.merge_reports(reports, 2)
    assert statuses.merge_lines(order_lines.where("NOT extras <=> ''"), 3)
    assert not statuses.merge_lines(order_lines, 3)
    assert statuses.merge_reports(reports, 4)
    assert_same_rows(
        collect_rows(statuses.read()),
        [
            (
                1,
                10,
                datetime(2021, 1, 11, 18),
                2,
                "delivered",
                1,
                datetime(2021, 1, 11, 18, 20),
            ),
            (
                2,
                10,
                datetime(2021, 1, 12, 23, 55),
                1,
                "delivered",
                1,
                datetime(2021, 1, 13, 0, 6),
            ),
            (
                3,
                11,
                datetime(2021, 1, 13, 12),
                1,
                "delivered",
                2,
                datetime(2021, 1, 13, 12, 9),
            ),
            (4, None, None, 0, "failed", 2, None),
            (5, 12, datetime(2021, 1, 15, 18, 10), 1, "placed", None, None),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "rows" / "version=3")).isEmpty()

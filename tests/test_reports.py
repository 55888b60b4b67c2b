"""Tests for report jobs: written output, return values and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyplate import cross_checks
from tallyplate.operators import joins
from tallyplate.plans import reports
from tallyplate.sources import SourceError, current_version
from tests import samples
from tests.support import assert_same_rows, connect_duckdb, collect_rows, write_tables

SQL_STATEMENTS = cross_checks.load_sql_statements()

CONTROLS = {
    reports.loyalty_report: {
        "customer_spend": "total_spent",
        "customer_visit_days": "visit_days",
        "first_purchases": "NULL",
        "best_seller_by_customer": "purchases",
        "customer_favorites": "NULL",
        "first_purchases_as_member": "NULL",
        "last_purchases_before_joining": "NULL",
        "spend_before_joining": "total_spent",
        "loyalty_points": "points",
        "promotion_points": "points",
        "membership_timeline": "ranking",
    },
    reports.order_metrics_report: {
        "items_ordered": "items",
        "distinct_orders": "orders",
        "deliveries_by_courier": "delivered",
        "delivered_by_product": "items",
        "ordered_by_customer_product": "items",
        "largest_delivered_order": "items",
        "changed_vs_unchanged": "changed",
        "delivered_with_both_changes": "items",
        "volume_by_hour": "items",
        "volume_by_weekday": "items",
    },
    reports.delivery_report: {
        "weekly_signups": "signups",
        "pickup_minutes_by_courier": "avg_minutes",
        "prep_time_by_order": "prep_seconds",
        "prep_time_by_order_size": "avg_minutes",
        "distance_by_customer": "avg_km",
        "duration_range": "range_minutes",
        "delivery_speed": "km_per_minute",
        "courier_success_rate": "delivered",
    },
    reports.ingredient_report: {
        "recipe_ingredients": "length(topping_name)",
        "top_extra": "times",
        "top_exclusion": "times",
        "order_labels": "length(label)",
        "ingredient_lists": "length(ingredient_list)",
        "ingredient_usage": "portions",
    },
}


def test_topping_totals_share_one_order_lines_scan(spark, worked_dir, monkeypatch):
    scans_lines, original_store = {}, reports.store

    def store_spy(df, path):
        scans_lines[Path(path).name] = any(
            "customer_orders" in file for file in df.inputFiles()
        )
        return original_store(df, path)

    monkeypatch.setattr(reports, "store", store_spy)
    reports.ingredient_report(spark, worked_dir)
    assert scans_lines["order_labels"]
    assert not any(
        scans_lines[name] for name in ("top_extra", "top_exclusion", "ingredient_usage")
    )


@pytest.mark.parametrize("hot", [[], [(1, 0.3), (None, 0.2)]])
def test_top_toppings_count_all_requests_and_usage_counts_only_delivered(
    spark, tmp_path, large_facts, monkeypatch, hot
):
    monkeypatch.setattr(joins, "hot_keys", lambda facts, key: hot)
    # Synthetic order lines with duplicate, malformed and oversized IDs, and nulls in every column.
    order_lines = [
        *[(1, 1, 1, "1, 3, 01", "2", None)] * 2,
        (1, 1, 1, None, "x, " + "9" * 30, None),
        (1, 1, None, f"{'9' * 30}, {'9' * 30}", "null", None),
        (2, 1, 1, "3", "3, 3", None),
        (3, 1, 1, "", "3", None),
        (None, None, 1, "1", "3", None),
    ]
    pickups = [(1, "picked up"), (1, "picked up"), (2, "null"), (None, "picked up")]
    data_dir = write_tables(
        tmp_path / "raw",
        customer_orders=order_lines,
        runner_orders=[(order, 7, pickup, "", "") for order, pickup in pickups],
        pizza_recipes=[(1, "1, 2")],
        pizza_toppings=[(1, "Egg"), (2, "Fig"), (3, "Kale")],
    )
    reports.ingredient_report(spark, data_dir, str(tmp_path / "out"))

    def read_output(name):
        return collect_rows(
            spark.read.parquet(current_version(spark, tmp_path / "out" / name))
        )

    assert (read_output("top_exclusion"), read_output("top_extra")) == (
        [("Egg", 5)],
        [("Kale", 4)],
    )
    assert_same_rows(read_output("ingredient_usage"), [("Fig", 5), ("Egg", 1)])


def test_empty_input_produces_six_empty_ingredient_outputs(spark, empty_dir):
    expected = [(name, 0, None) for name in CONTROLS[reports.ingredient_report]]
    assert_same_rows(
        collect_rows(reports.ingredient_report(spark, empty_dir)), expected
    )


def test_rerun_replaces_partial_output_and_preserves_unrelated_files(
    spark, worked_dir, tmp_path
):
    expected = collect_rows(
        reports.order_metrics_report(spark, worked_dir, str(tmp_path))
    )
    part_file = next(
        Path(current_version(spark, tmp_path / "volume_by_hour")).glob("*.parquet")
    )
    part_file.with_name("part-left-over.parquet").write_bytes(part_file.read_bytes())
    truncated_file = Path(
        current_version(spark, tmp_path / "items_ordered"), "part-torn.parquet"
    )
    truncated_file.write_bytes(b"PAR1")
    (tmp_path / "notes.txt").write_text("not the report's")
    assert_same_rows(
        collect_rows(reports.order_metrics_report(spark, worked_dir, str(tmp_path))),
        expected,
    )
    assert (tmp_path / "notes.txt").exists()


def test_invalid_input_schema_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", **samples.WORKED_EXAMPLE_TABLES)
    runners_path = tmp_path / "raw" / "runners.parquet"
    pq.write_table(
        pq.read_table(runners_path).drop_columns("registration_date"), runners_path
    )
    with pytest.raises(SourceError, match="registration_date is missing"):
        reports.delivery_report(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

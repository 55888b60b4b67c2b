"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re

import pytest

from tallyplate.loyalty import items
from tallyplate.operators import joins
from tallyplate.registry import ANALYSES
from tallyplate.sources import files
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, small_dir, large_facts):
    return lambda name: get_physical_plan(ANALYSES[name](spark, small_dir))


def get_scanned_columns(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if field
    }


def get_shuffle_keys(plan_text):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan_text)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("items_ordered", set()),
        ("duration_range", {"duration"}),
        ("deliveries_by_courier", {"order_id", "runner_id", "pickup_time"}),
        ("distance_by_customer", {"order_id", "customer_id", "distance"}),
        ("customer_spend", {"customer_id", "product_id", "price"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert get_scanned_columns(plan(name)) == columns


def test_salted_join_preserves_column_pruning(plan, monkeypatch):
    monkeypatch.setattr(joins, "hot_keys", lambda facts, key: [(7, 0.3)])
    salted_plan = plan("approx_pickup_quantiles")
    assert "order_id, salt" in get_shuffle_keys(salted_plan)
    assert get_scanned_columns(salted_plan) == {"order_id", "order_time", "pickup_time"}


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("promotion_points", "LessThan(order_date,2021-02-01)"),
        ("delivery_speed", "Not(EqualTo(pickup_time,null))"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert any(
        condition in pushed for pushed in re.findall("PushedFilters: .*", plan(name))
    )


def test_deduplication_join_and_aggregation_share_one_shuffle_per_table(plan):
    assert get_shuffle_keys(plan("largest_delivered_order")) == ["order_id", "order_id"]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("delivered_by_product", "pizza_id"),
        ("changed_vs_unchanged", "customer_id"),
        ("distance_by_customer", "customer_id"),
        ("prep_time_by_order", "order_time"),
    ],
)
def test_order_lines_are_aggregated_before_join(plan, name, column):
    assert f"order_id, {column}" in get_shuffle_keys(plan(name))


@pytest.mark.parametrize(
    ("name", "fact_column", "windows"),
    [
        ("first_purchases", "order_date", 1),
        ("first_purchases_as_member", "order_date", 1),
        ("last_purchases_before_joining", "order_date", 1),
        ("membership_timeline", "order_date", 1),
        ("purchase_ranks", "order_date", 2),
        ("demand_subtotals", "order_time", 0),
    ],
)
def test_no_redundant_fact_scans_or_windows(
    plan, monkeypatch, name, fact_column, windows
):
    monkeypatch.delattr(files, "TemporaryFolder")
    plan_text = plan(name)
    assert len(re.findall(f"ReadSchema: .*{fact_column}", plan_text)) == 1
    assert len(re.findall(r"^\(\d+\) Window$", plan_text, re.MULTILINE)) == windows


def test_ranking_items_without_skew_uses_two_shuffles(plan):
    assert len(get_shuffle_keys(plan("purchase_ranks"))) == 2


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("first_purchases", 1),
        ("first_purchases_as_member", 2),
        ("last_purchases_before_joining", 2),
        ("membership_timeline", 2),
    ],
)
def test_ranking_days_without_skew_uses_one_shuffle_per_table(plan, name, tables):
    keys = [key.removesuffix(", is_bulk") for key in get_shuffle_keys(plan(name))]
    assert keys == ["customer_id"] * tables


@pytest.mark.parametrize(
    "name", ["first_purchases", "membership_timeline", "purchase_ranks"]
)
def test_bulk_account_split_is_pushed_down(plan, monkeypatch, name):
    monkeypatch.setattr(items, "_MAX_BYTES_FOR_ONE_TASK", 0)
    monkeypatch.setattr(joins, "hot_keys", lambda facts, key: [(7, 0.3)])
    plan_text = plan(name)
    assert re.search(r"PushedFilters: .*EqualTo\(customer_id,7\)", plan_text)
    assert re.search(
        r"NOT \(customer_id#\d+L = 7\)", plan_text[: plan_text.index(") HashAggregate")]
    )


@pytest.mark.parametrize("name", ["order_labels", "order_line_changes"])
def test_order_line_formatting_does_not_shuffle(plan, name):
    assert get_shuffle_keys(plan(name)) == []


def test_audit_sample_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 20, Partial", plan("sample_deliveries_for_audit")
    )

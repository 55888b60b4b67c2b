"""End-to-end analyses on data skewed by one customer, one order and one duplicated report."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyplate import cross_checks
from tallyplate.loyalty import items
from tallyplate.operators import joins
from tallyplate.registry import QUERIES
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    drop_all_shuffle_output,
    get_physical_plan,
    write_tables,
)

SQL_STATEMENTS = cross_checks.load_sql_statements()
HOT_KEY_COPIES = 12_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    tables = samples.make_edge_case_tables(seed=1)
    noon = datetime(2021, 1, 1, 12)
    tables["members"].append((777, date(2021, 1, 1)))
    tables["purchases"] += [
        (777, date(2021, 1, 1), 1),
        (None, None, 2),
    ] * HOT_KEY_COPIES
    tables["customer_orders"] += [
        (777, 1, 1 + n % 3, "3", "5", noon - timedelta(seconds=n))
        for n in range(HOT_KEY_COPIES)
    ]
    tables["runner_orders"] += [(777, 1, str(noon), "3km", "9")] * HOT_KEY_COPIES
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.fixture(autouse=True)
def probe_tables_of_any_size(large_facts, monkeypatch):
    monkeypatch.setattr(joins, "_MIN_PROBED_BYTES", 0)


@pytest.mark.parametrize(
    "name",
    [
        "first_purchases",
        "first_purchases_as_member",
        "membership_timeline",
        "changed_vs_unchanged",
        "delivered_by_product",
        "largest_delivered_order",
        "prep_time_by_order",
        "distance_by_customer",
    ],
)
def test_preaggregated_queries_match_sql_without_skew_probe(
    spark, skewed_dir, monkeypatch, name
):
    monkeypatch.delattr(joins, "hot_keys")
    assert_matches_sql(
        QUERIES[name](spark, skewed_dir), SQL_STATEMENTS[name], skewed_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "first_purchases",
        "first_purchases_as_member",
        "membership_timeline",
        "purchase_ranks",
    ],
)
def test_bulk_account_spans_multiple_partitions(
    spark, configure, skewed_dir, monkeypatch, name
):
    configure({"spark.sql.shuffle.partitions": "31"})
    monkeypatch.setattr(items, "_MAX_BYTES_FOR_ONE_TASK", 0)
    result = QUERIES[name](spark, skewed_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], skewed_dir)
    customer_partitions = (
        result.select("customer_id", spark_partition_id()).distinct().collect()
    )
    assert sum(customer == 777 for customer, _ in customer_partitions) > 1


@pytest.mark.parametrize("name", ["ingredient_usage", "wasted_ingredients"])
def test_joins_are_salted_and_results_match_sql(spark, skewed_dir, name):
    result = QUERIES[name](spark, skewed_dir)
    assert "salt#" in get_physical_plan(result)
    assert_matches_sql(result, SQL_STATEMENTS[name], skewed_dir)


@pytest.mark.parametrize(
    "name", ["purchase_ranks", "ingredient_lists", "stream_order_pickups"]
)
def test_results_match_sql_with_many_duplicates(spark, skewed_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, skewed_dir), SQL_STATEMENTS[name], skewed_dir
    )


@pytest.mark.parametrize(
    "name", ["membership_timeline", "purchase_ranks", "ingredient_lists"]
)
def test_recomputation_does_not_lose_or_duplicate_rows(
    spark, configure, skewed_dir, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = []
    for row in QUERIES[name](spark, skewed_dir).toLocalIterator():
        if len(rows) % 3000 == 0:
            drop_all_shuffle_output(spark)
        rows.append(tuple(row))
    with connect_duckdb(skewed_dir) as connection:
        assert_same_rows(rows, connection.sql(SQL_STATEMENTS[name]).fetchall())

"""Tests that compare sketch estimates and samples with exact results."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import rand

from tallyplate import cross_checks
from tallyplate.functions import sketches
from tallyplate.orders import demand
from tallyplate.quality import audit
from tallyplate.recipes import changes
from tallyplate.registry import ANALYSES
from tallyplate.sources import Tables, current_version
from tests.support import assert_same_rows, connect_duckdb, collect_rows, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(cross_checks.with_shared_ctes(sql)).fetchall()


def test_active_customers_are_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    estimates = collect_rows(
        ANALYSES["approx_active_customers"](spark, data_dir, str(tmp_path))
    )
    daily_rows = run_reference_sql(
        data_dir,
        """SELECT order_time::DATE, list(customer_id) FROM lines
           WHERE order_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    customers_by_day = dict(daily_rows)
    assert sorted(row[0] for row in estimates) == sorted(customers_by_day)
    for day, items, customers, customers_28d in estimates:
        recent_ids = {
            customer_id
            for lag in range(28)
            for customer_id in customers_by_day.get(day - timedelta(lag), [])
        }
        assert items == len(customers_by_day[day])
        assert customers == pytest.approx(
            len(set(customers_by_day[day])), rel=0.03, abs=2
        )
        assert customers_28d == pytest.approx(len(recent_ids), rel=0.03, abs=2)
    sketches_df = spark.read.parquet(
        current_version(spark, tmp_path / "daily_customer_sketches")
    )
    assert demand.active_customers(sketches_df, days=7).count() == len(customers_by_day)


def test_wait_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    hourly_rows = run_reference_sql(
        data_dir,
        """SELECT hour(order_time), list(wait_seconds ORDER BY wait_seconds) FROM lines
           WHERE wait_seconds IS NOT NULL GROUP BY ALL""",
    )
    waits_by_hour = dict(hourly_rows)
    estimates = collect_rows(ANALYSES["approx_pickup_quantiles"](spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(waits_by_hour)
    for hour, items, *quantiles in estimates:
        assert items == len(waits_by_hour[hour]) and quantiles == sorted(quantiles)
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * items)
            max_rank = math.ceil((probability + 0.002) * items)
            assert wait in waits_by_hour[hour][max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row[:3]: row[3] for row in collect_rows(estimates_df)}
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.00025 * total


def test_frequent_customizations(spark, data_dir):
    customizations = run_reference_sql(
        data_dir,
        """SELECT pizza_id,
                  coalesce(string_agg(id, ', ' ORDER BY id) FILTER (change = 'exclusion'), ''),
                  coalesce(string_agg(id, ', ' ORDER BY id) FILTER (change = 'extra'), '')
           FROM (SELECT DISTINCT rn, change, topping_id AS id FROM requests WHERE len(piece) <= 18)
           JOIN lines USING (rn) WHERE pizza_id IS NOT NULL GROUP BY rn, pizza_id""",
    )
    estimates_df = ANALYSES["approx_frequent_customizations"](spark, data_dir)
    assert_heavy_hitters(estimates_df, Counter(customizations))


def test_frequent_customizations_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    extras = [str(rare_id) for rare_id in range(1000, 150_000)]
    extras += [str(common_id) for common_id in range(30) for _ in range(10 * common_id)]
    random.Random(0).shuffle(extras)
    data_dir = write_tables(
        tmp_path, customer_orders=[(1, 1, 1, "", ids, None) for ids in extras]
    )
    order_lines_df = Tables(spark, data_dir).customer_orders.repartition(4)
    exact_counts = Counter((1, "", ids) for ids in extras)
    assert_heavy_hitters(
        changes.approx_frequent_customizations(order_lines_df), exact_counts
    )


def test_audit_sample_has_up_to_twenty_eligible_orders_per_courier(spark, data_dir):
    eligible_orders = run_reference_sql(
        data_dir,
        """SELECT order_id, runner_id, distance, duration FROM dispatches
           WHERE delivered AND runner_id IS NOT NULL""",
    )
    counts_by_courier = Counter(row[1] for row in eligible_orders)
    sample = collect_rows(ANALYSES["sample_deliveries_for_audit"](spark, data_dir))
    assert len({row[:4] for row in sample} & set(eligible_orders)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        key: min(n, 20) for key, n in counts_by_courier.items()
    }
    assert all(
        row[4] == counts_by_courier[row[1]] / min(counts_by_courier[row[1]], 20)
        for row in sample
    )


def test_audit_sample_is_deterministic_and_unbiased_by_ids_or_duplicates(
    spark, tmp_path
):
    reports = [
        (order_id, order_id % 200, "picked up", "", "") for order_id in range(20_000)
    ]
    data_dir = write_tables(tmp_path, runner_orders=reports + reports[:10_000] * 3)
    reports_df = Tables(spark, data_dir).runner_orders
    sample = collect_rows(audit.sample_deliveries(reports_df))
    assert sum(row[0] < 10_000 for row in sample) / len(sample) == pytest.approx(
        0.5, abs=0.03
    )
    assert_same_rows(
        collect_rows(audit.sample_deliveries(reports_df.orderBy(rand(1)))), sample
    )
    assert set(collect_rows(audit.sample_deliveries(reports_df, seed=1))) != set(sample)

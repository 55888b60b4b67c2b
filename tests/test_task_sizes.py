"""Tests that the data held or read per task stays bounded as tables grow."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyplate import cross_checks
from tallyplate.operators import planning, spread_alike, spreading
from tallyplate.registry import ANALYSES
from tallyplate.sources import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def tasks_for_reports(spark, awkward_dir, large_facts, monkeypatch):
    """Lower the target bytes per task so `runner_orders` alone needs more tasks than cores."""
    num_tasks = spark.sparkContext.defaultParallelism + 1
    size_bytes = planning.source_bytes(Tables(spark, awkward_dir).runner_orders)
    monkeypatch.setattr(spreading, "_SOURCE_BYTES_PER_TASK", size_bytes // num_tasks)
    return num_tasks


def get_fixed_partition_counts(df, key):
    """Return the partition counts of shuffles on `key` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION_BY_NUM"
    return list(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


@pytest.mark.parametrize("times", [2, 6])
def test_partition_size_stays_bounded_as_input_grows(
    spark, configure, monkeypatch, times
):
    num_tasks = spark.sparkContext.defaultParallelism * times
    configure({"spark.sql.shuffle.partitions": str(num_tasks)})
    monkeypatch.setattr(spreading, "_SOURCE_BYTES_PER_TASK", 8 * 1000)
    key_counts = (
        spark.range(num_tasks * 1000).groupBy((-col("id")).alias("key")).count()
    )
    [repartitioned_df] = spread_alike(["key"], key_counts)
    sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1200 and sum(sizes) == num_tasks * 1000


def test_skips_repartition_for_small_or_unknown_size_tables(spark):
    dfs = [spark.range(9), spark.sparkContext.parallelize([(1,)]).toDF("id bigint")]
    assert spread_alike(["id"], *dfs) == dfs


def test_rule_change_impact_repartitions_large_results(
    spark, awkward_dir, tasks_for_reports, monkeypatch
):
    result_df = ANALYSES["rule_change_impact"](spark, awkward_dir)
    for key in ("order_id", "customer_id", "runner_id"):
        assert (
            min(get_fixed_partition_counts(result_df, key), default=0)
            >= tasks_for_reports
        )
    monkeypatch.undo()
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(ANALYSES["rule_change_impact"](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name", ["largest_delivered_order", "changed_vs_unchanged", "distance_by_customer"]
)
def test_large_aggregates_are_copartitioned_with_reports(
    spark, awkward_dir, tasks_for_reports, name
):
    result_df = ANALYSES[name](spark, awkward_dir)
    line_partitions, report_partitions = get_fixed_partition_counts(
        result_df, "order_id"
    )
    assert line_partitions == report_partitions > tasks_for_reports
    assert_matches_sql(result_df, cross_checks.load_sql_statements()[name], awkward_dir)

"""Tests for downstream exports: JSON order documents and food recall lists."""

import gzip
import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit, size, to_date, translate

from tallyplate import cross_checks
from tallyplate.operators import spreading
from tallyplate.operators.joins import CATALOGUE_BYTES_SETTING
from tallyplate.orders.documents import build_order_documents
from tallyplate.plans import order_export
from tallyplate.plans.order_export import (
    UNDATED,
    export_order_documents,
    read_order_documents,
)
from tallyplate.plans.recall import read_recall, trace_ingredient_recall
from tallyplate.registry import JOBS
from tallyplate.sources import Tables, current_version, versions
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)

SQL_STATEMENTS = cross_checks.load_sql_statements()


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
@pytest.mark.parametrize("name", ["export_order_documents", "trace_ingredient_recall"])
def test_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("catalogue_bytes", ["1000000", "-1"])
def test_matches_reference_sql_on_edge_cases(
    spark, awkward_dir, configure, large_facts, catalogue_bytes
):
    configure({CATALOGUE_BYTES_SETTING: catalogue_bytes})
    documents_df = export_order_documents(spark, awkward_dir)
    assert_matches_sql(
        documents_df, SQL_STATEMENTS["export_order_documents"], awkward_dir
    )
    orders_df = trace_ingredient_recall(spark, awkward_dir, ingredient="Egg")
    sql = SQL_STATEMENTS["trace_ingredient_recall"].replace("Capers", "Egg")
    assert_matches_sql(orders_df, sql, awkward_dir)
    assert orders_df.select("status", "certain").distinct().count() >= 5


def test_round_trips_names_and_timestamps_and_reads_single_partition(spark, tmp_path):
    # A synthetic name containing the characters that are special to JSON or line-based readers.
    name = 'a"b\\c\n\r\t\0 ﻿🌶 '
    timestamps = [
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1500, 1, 1),
        datetime.max,
        None,
    ]
    order_lines = [
        (order_id, None, 1, "2, 9, 1, 2", None, ts)
        for order_id, ts in enumerate(timestamps)
    ]
    catalogues = {"pizza_names": [(1, name)], "pizza_toppings": [(1, ""), (2, "null")]}
    data_dir = write_tables(
        tmp_path / "raw", customer_orders=order_lines * 2, **catalogues
    )
    output_dir = str(tmp_path / "documents")

    expected_line = {
        "pizza_id": 1,
        "pizza_name": name,
        "exclusions": ["null", "", "null"],
        "extras": [],
    }
    expected = [
        (order_id, None, ts, None, None, [expected_line] * 2)
        for order_id, ts in enumerate(timestamps)
    ]
    assert_same_rows(
        collect_rows(export_order_documents(spark, data_dir, output_dir)), expected
    )
    assert (
        collect_rows(read_order_documents(spark, output_dir, UNDATED)) == expected[-1:]
    )
    partition_df = read_order_documents(spark, output_dir, date(2021, 3, 14))
    assert collect_rows(partition_df) == expected[:1]
    [json_file] = Path(current_version(spark, output_dir)).glob(
        "order_date=2021-03-14/*.json"
    )
    assert (
        json.loads(json_file.read_text())["ordered_at"] == "2021-03-14T02:30:00.000001"
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_export_leaves_no_partial_or_duplicate_output(
    spark, worked_dir, tmp_path, power_cut, monkeypatch, after_commit
):
    expected = collect_rows(export_order_documents(spark, worked_dir, str(tmp_path)))
    power_cut(after_commit)
    with pytest.raises(OSError, match="power cut"):
        export_order_documents(spark, worked_dir, str(tmp_path))
    assert_same_rows(collect_rows(read_order_documents(spark, str(tmp_path))), expected)
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    assert_same_rows(
        collect_rows(export_order_documents(spark, worked_dir, str(tmp_path))), expected
    )


def test_large_order_with_duplicate_lines_is_fully_exported(spark, tmp_path):
    tables = samples.WORKED_EXAMPLE_TABLES | {
        "customer_orders": samples.WORKED_EXAMPLE_TABLES["customer_orders"][:2] * 20_000
    }
    documents_df = export_order_documents(spark, write_tables(tmp_path, **tables))
    assert collect_rows(documents_df.select(size("lines"))) == [(40_000,)]


def test_order_lines_are_shuffled_once_before_name_lookup(
    spark, awkward_dir, large_facts
):
    tables = Tables(spark, awkward_dir)
    documents_df = build_order_documents(
        tables.customer_orders,
        tables.runner_orders,
        tables.pizza_names,
        tables.pizza_toppings,
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", get_physical_plan(documents_df))
    [lines_exchange] = [
        exchange
        for exchange in exchanges
        if "customer_id" in exchange or "min" in exchange
    ]
    assert "extras" in lines_exchange and "pizza_name" not in lines_exchange


def test_large_export_shuffles_reports_once_without_sorting(
    spark, awkward_dir, large_facts, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.text
    original_conf = spark.conf.getAll

    def spy_write(writer, *args, **kwargs):
        writer._df.collect()
        plans.append(
            writer._df._jdf.queryExecution()
            .executedPlan()
            .finalPhysicalPlan()
            .toString()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write)
    monkeypatch.setattr(spreading, "_SOURCE_BYTES_PER_TASK", 500)
    export_order_documents(spark, awkward_dir)
    [plan] = plans
    order_shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(order_id.*\n(.*)", plan
    )
    assert len(order_shuffle_inputs) == 2 and "Sort " not in plan
    # Resent reports are still deduplicated map-side, and AQE coalesces only the shuffle by date.
    assert any(
        "partial_first(runner_id" in operator for operator in order_shuffle_inputs
    )
    assert plan.count("AQEShuffleRead") == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("bytes_per_task", [100, 8 << 20])
def test_null_ids_and_duplicate_reports_produce_one_document_per_order(
    spark, tmp_path, large_facts, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(spreading, "_SOURCE_BYTES_PER_TASK", bytes_per_task)
    order_lines = [
        (order_id, None, None, None, None, None) for order_id in (None, 1, 2, 3)
    ] * 2
    reports = [
        (None, 6, "null", "", ""),
        (1, 7, "picked up", "", ""),
        (2, None, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path, customer_orders=order_lines, runner_orders=reports * 500
    )
    expected_lines = [
        {"pizza_id": None, "pizza_name": None, "exclusions": [], "extras": []}
    ] * 2
    outcomes = {None: (None, None), 1: (7, True), 2: (None, False), 3: (None, None)}
    expected = [
        (order_id, None, None, *outcome, expected_lines)
        for order_id, outcome in outcomes.items()
    ]
    assert_same_rows(collect_rows(export_order_documents(spark, data_dir)), expected)


def test_nested_arrays_are_serialized_before_rebalance_by_date(
    spark, awkward_dir, monkeypatch
):
    rebalanced_dtypes = []
    df_class = type(spark.range(0))
    original_hint = df_class.hint

    def spy_hint(df, name, *parameters):
        if name == "rebalance":
            rebalanced_dtypes.append(dict(df.dtypes))
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(df_class, "hint", spy_hint)
    export_order_documents(spark, awkward_dir)
    [dtypes] = rebalanced_dtypes
    assert (dtypes["lines"], dtypes["ordered_at"]) == ("string", "timestamp_ntz")


def test_exported_files_match_spark_json_writer_output(spark, awkward_dir, tmp_path):
    def read_json_lines(output_dir):
        part_files = Path(output_dir).glob("order_date=*/part-*.json")
        return sorted(
            (path.parent.name, line) for path in part_files for line in path.open("rb")
        )

    tables = Tables(spark, awkward_dir)
    documents_df = build_order_documents(
        tables.customer_orders,
        tables.runner_orders,
        tables.pizza_names,
        tables.pizza_toppings,
    )
    formatted_columns = {
        "ordered_at": translate(col("ordered_at").cast("string"), " ", "T"),
        "order_date": coalesce(to_date("ordered_at").cast("string"), lit(UNDATED)),
    }
    writer = documents_df.withColumns(formatted_columns).write.partitionBy("order_date")
    writer.json(str(tmp_path / "expected"), ignoreNullFields=False)
    export_order_documents(spark, awkward_dir, str(tmp_path / "export"))
    exported_lines = read_json_lines(current_version(spark, tmp_path / "export"))
    assert (
        exported_lines == read_json_lines(tmp_path / "expected")
        and len(exported_lines) == documents_df.count()
    )


@pytest.mark.parametrize(("codec", "suffix"), [(None, ".gz"), ("none", ".json")])
def test_large_export_is_compressed_unless_disabled(
    spark, awkward_dir, tmp_path, large_facts, monkeypatch, codec, suffix
):
    monkeypatch.setattr(order_export, "_MAX_PLAIN_LINE_BYTES", 1000)
    monkeypatch.setattr(spreading, "_SOURCE_BYTES_PER_TASK", 500)
    documents_df = export_order_documents(spark, awkward_dir, str(tmp_path), codec)
    assert_matches_sql(
        documents_df, SQL_STATEMENTS["export_order_documents"], awkward_dir
    )
    part_files = list(
        Path(current_version(spark, str(tmp_path))).glob("order_date=*/part-*")
    )
    assert {path.suffix for path in part_files} == {suffix}
    file_bytes = b"".join(path.read_bytes() for path in part_files)
    json_lines = (file_bytes if codec else gzip.decompress(file_bytes)).splitlines()
    order_ids = [(json.loads(line)["order_id"],) for line in json_lines]
    assert_same_rows(order_ids, collect_rows(documents_df.select("order_id")))


def test_recall_deduplicates_customers_and_separates_anonymous_orders(spark, tmp_path):
    order_lines = [
        (1, 10, 1, "", "", "2021-03-01 00:00:00"),
        (1, 11, 2, "", "", "2021-02-01 00:00:00"),
        (2, 10, 1, "1", "1", "2021-03-31 23:59:59.999999"),
        (3, 12, 1, "1", "", "2021-03-05 12:00:00"),
        (4, 13, 1, "2", "", "2021-03-05 12:00:00"),
        *[(5, None, None, "", "x, 2", None)] * 2,
        (6, 14, 1, "", "", "2021-04-01 00:00:00"),
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        customer_orders=order_lines,
        runner_orders=[*[(1, 7, "picked up", "", "")] * 2, (4, 7, "null", "", "")],
        pizza_recipes=[(1, "1, 3"), (2, "3")],
        pizza_toppings=[(1, "Capers"), (2, "Capers"), (3, "Capers ")],
    )
    for _ in range(2):
        orders_df = trace_ingredient_recall(spark, data_dir, str(tmp_path / "recall"))
    anonymous_order = (5, [], 2, False, "placed")
    expected = [
        (1, [10, 11], 1, True, "delivered"),
        (2, [10], 1, True, "placed"),
        anonymous_order,
    ]
    assert_same_rows(collect_rows(orders_df), [*expected, (4, [13], 1, True, "failed")])
    recall_tables = read_recall(spark, str(tmp_path / "recall"))
    assert_same_rows(
        collect_rows(recall_tables.customers_to_notify), [(10, 2), (11, 1)]
    )
    assert collect_rows(recall_tables.anonymous_orders) == [anonymous_order]

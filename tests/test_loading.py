"""Tests for loading and cleaning raw tables."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyplate import cross_checks
from tallyplate.plans import loading
from tallyplate.sources import SCHEMAS, Tables, current_version
from tests import samples
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

SQL_STATEMENTS = cross_checks.load_sql_statements()


def test_load_registers_profiles_and_overwrites_tables(
    spark, awkward_dir, worked_dir, tmp_path
):
    loading.load_source_tables(spark, worked_dir, str(tmp_path), database="shop")
    profile = loading.load_source_tables(
        spark, awkward_dir, str(tmp_path), database="shop"
    )
    expected = [
        (
            table,
            column,
            len(rows),
            values.count(None),
            values.count(""),
            values.count("null"),
        )
        for table, rows in samples.make_edge_case_tables().items()
        for column, values in zip(SCHEMAS[table].fieldNames(), zip(*rows))
    ]
    assert_same_rows(collect_rows(profile), expected)
    order_lines = collect_rows(Tables(spark, awkward_dir).customer_orders)
    assert_same_rows(
        collect_rows(spark.sql("SELECT * FROM shop.customer_orders")), order_lines
    )
    loaded = Tables(spark, current_version(spark, tmp_path))
    assert_same_rows(collect_rows(loaded.customer_orders), order_lines)


def test_trial_load_does_not_modify_persistent_tables(
    spark, worked_dir, empty_dir, tmp_path
):
    loading.load_source_tables(spark, worked_dir, str(tmp_path))
    loading.load_source_tables(spark, empty_dir)
    assert spark.table("tallyplate.menu").count() == 3
    assert spark.table("tallyplate_trial.menu").count() == 0
    with pytest.raises(ValueError, match="lasting"):
        loading.load_source_tables(spark, empty_dir, database="tallyplate")


def test_load_rejects_table_name_conflict(spark, worked_dir, tmp_path):
    spark.sql("CREATE DATABASE canteen")
    spark.range(4).write.saveAsTable("canteen.menu")
    with pytest.raises(ValueError, match="canteen.menu exists"):
        loading.load_source_tables(spark, worked_dir, str(tmp_path), database="canteen")
    assert spark.table("canteen.menu").count() == 4


def test_load_rejects_source_dir_as_output(spark, worked_dir):
    with pytest.raises(ValueError, match="raw tables"):
        loading.load_source_tables(spark, worked_dir, f"{worked_dir}/")
    assert Tables(spark, worked_dir).menu.count() == 3


@pytest.mark.parametrize(
    ("job", "folder", "raw_column"),
    [
        (loading.clean_order_lines, "typed_order_lines", "extras"),
        (loading.clean_deliveries, "typed_deliveries", "pickup_time"),
    ],
)
def test_invalid_rows_are_quarantined_and_overwritten_on_rerun(
    spark, awkward_dir, worked_dir, tmp_path, job, folder, raw_column
):
    sql = SQL_STATEMENTS[job.__name__]
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)
    version_dir = current_version(spark, tmp_path / folder)
    clean = pq.read_table(f"{version_dir}/outcome=clean")
    quarantine = pq.read_table(f"{version_dir}/outcome=quarantine")
    assert set(clean["problem"].to_pylist()) == {None}
    assert len(set(quarantine["problem"].to_pylist()) - {None}) == 4
    assert quarantine["problem"].null_count == 0 and any(
        quarantine[raw_column].to_pylist()
    )

    assert_matches_sql(job(spark, worked_dir, str(tmp_path)), sql, worked_dir)


def test_partitioned_write_does_not_sort(spark, awkward_dir, monkeypatch):
    original_store, plans = loading.store, []

    def store_spy(df, folder, partition_by):
        df.limit(0).write.partitionBy(partition_by).saveAsTable("outcomes")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO outcomes TABLE {rows}", rows=df).first()[0]
        )
        return original_store(df, folder, partition_by)

    monkeypatch.setattr(loading, "store", store_spy)
    order_lines = loading.clean_order_lines(spark, awkward_dir)
    assert_matches_sql(order_lines, SQL_STATEMENTS["clean_order_lines"], awkward_dir)
    assert "WriteFiles" in plans[0] and "Sort [" not in plans[0]


def test_malformed_csv_records_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed records are synthetic.
    malformed = ["2,7,unknown,,,2021-01-01 10:00:00", "3,7,1,,,yesterday noon", "4,7"]
    records = ["order_id,customer_id,pizza_id,exclusions,extras,order_time", *malformed]
    records += ['1,,1,"","3,\n4",2021-01-01 10:00:00', "1,7,1,null,,"]
    (tmp_path / "export.csv").write_text("\n".join(records) + "\n")
    result = loading.load_order_lines_csv(
        spark, str(tmp_path / "export.csv"), str(tmp_path)
    )
    expected = [
        (1, None, 1, "", "3,\n4", datetime(2021, 1, 1, 10)),
        (1, 7, 1, "null", None, None),
    ]
    assert_same_rows(collect_rows(result.clean), expected)
    assert_same_rows(
        collect_rows(result.quarantine.select("bad_record")),
        [(text,) for text in malformed],
    )

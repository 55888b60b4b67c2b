"""Ingestion jobs that load raw data as catalog tables, from CSV, and as validated typed tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallyplate.plans.concurrency import run_concurrently
from tallyplate.quality import profiling, validation
from tallyplate.session import configured
from tallyplate.sources import (
    SCHEMAS,
    Tables,
    VersionedFolder,
    read_table,
    scratch_folder,
    store,
)
from tallyplate.sources.csv_exports import BAD_RECORD_COLUMN, read_csv
from tallyplate.sources.files import child, qualify_path
from tallyplate.sources.tables import table_path

DATABASE = "tallyplate"
TRIAL_DATABASE = "tallyplate_trial"

# Allow more open writers than `outcome` values, or each task sorts its rows by partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class LoadResult(NamedTuple):
    """The stored rows, split into those that passed validation and those that were quarantined."""

    clean: DataFrame
    quarantine: DataFrame


def load_source_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the nine raw tables unchanged into a database and return their missing-value counts.

    All tables are validated and written before any catalog location is updated. The output has
    the same layout as the raw data, so the `current_version` of `output_dir` can be used as the
    `data_dir` of any analysis. Without an `output_dir`, this is a trial run in scratch space that
    uses a separate database and does not affect the real one.
    """
    if database and not output_dir:
        raise ValueError(f"the tables of {database} need a lasting output folder")
    database = database or (DATABASE if output_dir else TRIAL_DATABASE)
    sources = run_concurrently(
        spark, SCHEMAS, lambda name: read_table(spark, data_dir, name)
    )
    folder = qualify_path(spark, output_dir or scratch_folder(spark, "source-tables"))
    if folder == qualify_path(spark, data_dir):
        raise ValueError(f"loading into {folder} would put copies among the raw tables")
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
        {"database": database, "folder": folder},
    )
    for name in sources:
        _check_loadable(spark, f"{database}.{name}", sources[name])
    versions = VersionedFolder(spark, folder)
    with versions.new_version() as version_dir:

        def copy_table(name: str) -> DataFrame:
            sources[name].write.parquet(table_path(version_dir, name))
            return read_table(spark, version_dir, name)

        loaded = run_concurrently(spark, sources, copy_table)
    for name, df in loaded.items():
        _set_table_location(f"{database}.{name}", table_path(version_dir, name), df)
    versions.discard_own_outdated()
    return profiling.count_missing_values(
        {name: spark.table(f"{database}.{name}") for name in loaded}
    )


def load_order_lines_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> LoadResult:
    """Load CSV exports of order lines, quarantining malformed records with their raw text."""
    records = read_csv(spark, csv_dir, SCHEMAS["customer_orders"])
    folder = child(output_dir or scratch_folder(spark, "csv-load"), "order_lines")
    return _write_clean_and_quarantine(
        records, isnull(BAD_RECORD_COLUMN), [BAD_RECORD_COLUMN], folder
    )


def clean_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines with parsed id arrays, quarantine invalid rows, and return both sets."""
    raw = Tables(spark, data_dir)
    lines = validation.validate_order_lines(
        raw.customer_orders, raw.pizza_names, raw.pizza_toppings
    )
    folder = child(output_dir or scratch_folder(spark, "cleaning"), "typed_order_lines")
    return _store_validated(lines, ["exclusions", "extras"], folder)


def clean_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed report per order, quarantine invalid rows, and return both sets."""
    reports = validation.validate_reports(Tables(spark, data_dir).runner_orders)
    folder = child(output_dir or scratch_folder(spark, "cleaning"), "typed_deliveries")
    return _store_validated(reports, ["pickup_time", "distance", "duration"], folder)


def _check_loadable(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Raise if `table` exists, unless it matches an earlier load: external, with the same schema."""
    if not spark.catalog.tableExists(table):
        return
    is_external = spark.catalog.getTable(table).tableType == "EXTERNAL"
    if not is_external or spark.table(table).dtypes != rows.dtypes:
        raise ValueError(f"{table} exists and is not the table of an earlier load")


def _set_table_location(table: str, path: str, rows: DataFrame) -> None:
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": table, "path": path},
        )
    else:
        spark.catalog.createTable(table, path, "parquet", rows.schema)


def _store_validated(
    validated: DataFrame, raw_columns: Sequence[str], folder: str
) -> DataFrame:
    result = _write_clean_and_quarantine(
        validated, isnull("problem"), raw_columns, folder
    )
    return result.clean.unionByName(result.quarantine.drop(*raw_columns))


def _write_clean_and_quarantine(
    rows: DataFrame, is_clean: Column, raw_columns: Sequence[str], folder: str
) -> LoadResult:
    """Write the folders `outcome=clean` and `outcome=quarantine`; only the latter keeps raw text.

    One partitioned write parses the input once and replaces both folders together, even if one
    of them gets no rows this time. Rows stream into the two open files, so no task holds them all.
    """
    outcome = when(is_clean, "clean").otherwise("quarantine")
    raw_if_invalid = {column: when(~is_clean, col(column)) for column in raw_columns}
    with configured(rows.sparkSession, _UNSORTED_WRITE_CONF):
        stored = store(
            rows.withColumns({"outcome": outcome, **raw_if_invalid}),
            folder,
            ["outcome"],
        )
    return LoadResult(
        clean=stored.where(col("outcome") == "clean").drop("outcome", *raw_columns),
        quarantine=stored.where(col("outcome") == "quarantine").drop("outcome"),
    )

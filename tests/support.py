"""Test helpers for writing raw tables and comparing results."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyplate.sources import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Dates and timestamps may be ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    columns = zip(*rows) if rows else [[] for _ in schema]
    arrays = [
        pa.array(values).cast(field.type) for values, field in zip(columns, schema)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all nine raw tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in a directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan, including operator details."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the operator names in a DataFrame's physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def drop_all_shuffle_output(spark: SparkSession) -> None:
    """Simulate losing every executor, forcing the input of unfinished tasks to be recomputed."""
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match within a small float tolerance, ignoring order unless `ordered` is set."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        if got != wanted:
            assert len(got) == len(wanted) and all(
                map(_is_close, got, wanted)
            ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, ordered=False) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.child)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(field_type)}' for name, field_type in kind.children)}>"
    return _SPARK_TYPES[str(kind)]


def _sort_key(row: tuple) -> list[tuple]:
    return [(0,) if value is None else (1, value) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""Readers and schema validation for the raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyplate.sources import files
from tallyplate.sources.schemas import SCHEMAS


class SourceError(ValueError):
    """Raised when a raw table is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return a raw table's path: `<name>.parquet`, either a single file or a folder of files."""
    return files.child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a raw table and read only its declared columns, in schema order."""
    validate_table_schema(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(SCHEMAS[name].fieldNames())


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise `SourceError` unless a raw table has its declared columns (case-insensitive) and types.

    Spark would otherwise fill a missing column with nulls and detect a type mismatch only mid-scan.
    """
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise SourceError(f"table {name} is missing: there is nothing at {path}")
    mismatches = _find_schema_mismatches(
        files.read_parquet_schema(spark, path), SCHEMAS[name]
    )
    if mismatches:
        raise SourceError(f"table {name} at {path}: {'; '.join(mismatches)}")


class Tables:
    """The raw tables in a folder, exposed as attributes that are lazily loaded and validated."""

    purchases: DataFrame
    menu: DataFrame
    members: DataFrame
    customer_orders: DataFrame
    runner_orders: DataFrame
    runners: DataFrame
    pizza_names: DataFrame
    pizza_recipes: DataFrame
    pizza_toppings: DataFrame

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no raw table named {name}")
        table = read_table(self._spark, self._data_dir, name)
        setattr(self, name, table)
        return table


def _find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            mismatches.append(f"column {field.name} is missing")
        elif actual_type != expected_type:
            mismatches.append(
                f"column {field.name} is {actual_type}, not {expected_type}"
            )
    return mismatches

"""Missing-value profiling and referential integrity checks for the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyplate.functions import NULL_TEXT
from tallyplate.sources import Tables

# Maps each id column to its checks, as (check name, referencing table, referenced table).
ID_CHECKS = {
    "product_id": [("product_not_on_menu", "purchases", "menu")],
    "customer_id": [("member_without_purchase", "members", "purchases")],
    "order_id": [
        ("order_not_dispatched", "customer_orders", "runner_orders"),
        ("dispatch_without_lines", "runner_orders", "customer_orders"),
    ],
    "runner_id": [("courier_not_registered", "runner_orders", "runners")],
    "pizza_id": [
        ("pizza_not_listed", "customer_orders", "pizza_names"),
        ("pizza_without_recipe", "customer_orders", "pizza_recipes"),
    ],
}


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, nulls, empty strings and literal `null` strings per table and column."""
    profiles = (
        df.agg(
            array(*[_profile_column(*column) for column in df.dtypes]).alias("columns")
        ).select(lit(name).alias("table_name"), inline("columns"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def unmatched_references(raw: Tables) -> DataFrame:
    """Return each id that fails one of the `ID_CHECKS`, with the number of rows referencing it."""
    violations = (
        _find_unmatched_ids(raw, column, checks) for column, checks in ID_CHECKS.items()
    )
    return reduce(DataFrame.unionByName, violations)


def _profile_column(name: str, dtype: str) -> Column:
    def count_matches(text: str) -> Column:
        return (
            count_if(col(name) == text) if dtype == "string" else lit(0).cast("bigint")
        )

    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(name)).alias("null_count"),
        count_matches("").alias("empty_count"),
        count_matches(NULL_TEXT).alias("null_text_count"),
    )


def _find_unmatched_ids(
    raw: Tables, column: str, checks: list[tuple[str, str, str]]
) -> DataFrame:
    """Evaluate all anti-joins on one id column in one pass, using each id's row count per table."""
    tables = sorted({table for _, *pair in checks for table in pair})
    id_dfs = (
        getattr(raw, table).select(column, lit(table).alias("source"))
        for table in tables
    )
    counts = (
        reduce(DataFrame.unionByName, id_dfs)
        .where(col(column).isNotNull())
        .groupBy(col(column).alias("missing_id"))
        .agg(*[count_if(col("source") == table).alias(table) for table in tables])
    )
    check_results = [
        struct(
            lit(check_name).alias("check_name"),
            col(child_table).alias("row_count"),
            col(parent_table).alias("matches"),
        )
        for check_name, child_table, parent_table in checks
    ]
    return (
        counts.select("missing_id", inline(array(*check_results)))
        .where((col("row_count") > 0) & (col("matches") == 0))
        .select("check_name", "missing_id", "row_count")
    )

"""Export orders as JSON Lines documents, partitioned by order date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    replace,
    rtrim,
    struct,
    to_date,
)

from tallyplate.functions import json_text
from tallyplate.operators import spread_tasks
from tallyplate.operators.planning import source_bytes
from tallyplate.orders.documents import DOCUMENT_SCHEMA, build_order_documents
from tallyplate.session import configured
from tallyplate.sources import Tables, current_version, files, replacing, scratch_folder

# Partition value for orders with no timestamp.
UNDATED = "undated"

_PARTITION_COLUMN = "order_date"

# Uncompressed JSON documents are about 14 times the size of the raw order lines.
_MAX_PLAIN_LINE_BYTES = 32 << 20

# With one open writer per date partition, a task does not have to buffer and sort its documents.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def export_order_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Export each order as a JSON document with its pizzas and delivery, and read the export back.

    Once complete, a new export atomically replaces the previous one.

    Files are uncompressed `.json` for up to 32 MB of raw order lines, and `.json.gz` above that.
    Pass a `codec`, such as `none` or `gzip`, to use the same compression regardless of size.
    """
    raw = Tables(spark, data_dir)
    path = output_dir or scratch_folder(spark, "order-documents")
    tables = raw.customer_orders, raw.runner_orders, raw.pizza_names, raw.pizza_toppings
    json_lines = _to_json_lines_by_day(
        build_order_documents(*tables, lines_as_json=True)
    )
    if codec is None:
        codec = (
            "gzip"
            if source_bytes(raw.customer_orders) > _MAX_PLAIN_LINE_BYTES
            else "none"
        )
    # Match the order lines' partition count so the join reuses the report deduplication shuffle.
    num_partitions = spread_tasks(raw.customer_orders, raw.runner_orders)
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    with replacing(spark, path) as folder, configured(
        spark, _CONCURRENT_WRITERS_CONF | shuffle_conf
    ):
        json_lines.write.mode("append").partitionBy(_PARTITION_COLUMN).text(
            folder, compression=codec
        )
        # The text writer has no option to set the file extension.
        files.rename_all(spark, files.child(folder, "*", "part-*"), ".txt", ".json")
    return read_order_documents(spark, path)


def read_order_documents(
    spark: SparkSession, output_dir: str, day: date | str | None = None
) -> DataFrame:
    """Read the latest export. If `day` is a date or `UNDATED`, scan only that partition."""
    schema = f"{DOCUMENT_SCHEMA.replace('timestamp_ntz', 'string')}, {_PARTITION_COLUMN} string"
    stored = spark.read.json(
        current_version(spark, output_dir), schema, mode="FAILFAST"
    )
    filtered = (
        stored if day is None else stored.where(col(_PARTITION_COLUMN) == str(day))
    )
    return filtered.withColumn(
        "ordered_at", col("ordered_at").cast("timestamp_ntz")
    ).drop(_PARTITION_COLUMN)


def _to_json_lines_by_day(documents: DataFrame) -> DataFrame:
    """Return each document as a JSON line with its order date, rebalanced by date.

    Nested arrays compress poorly in a shuffle, as do numbers and timestamps formatted as strings.
    An order's lines are therefore shuffled as one string, and its other fields are serialized
    after the shuffle.
    """
    flat_columns = {
        "lines": array_join("lines", ","),
        _PARTITION_COLUMN: to_date("ordered_at"),
    }
    # Rebalancing yields one file for a small date partition and splits a large one across tasks.
    rebalanced = documents.withColumns(flat_columns).hint(
        "rebalance", _PARTITION_COLUMN
    )
    # Casting preserves the microseconds and the era, which Spark's JSON timestamp format drops.
    string_columns = {
        "ordered_at": replace(col("ordered_at").cast("string"), lit(" "), lit("T")),
        _PARTITION_COLUMN: coalesce(
            col(_PARTITION_COLUMN).cast("string"), lit(UNDATED)
        ),
    }
    header_json = json_text(struct(*documents.drop("lines").columns))
    document = concat(
        rtrim(header_json, lit("}")), lit(',"lines":['), "lines", lit("]}")
    )
    return rebalanced.withColumns(string_columns).select(
        document.alias("document"), _PARTITION_COLUMN
    )

"""Read and write CSV files that round-trip arbitrary text.

A null is an empty field and the empty string is `""`. Quotes are escaped by doubling, and a quoted
value may span lines. Multiline CSV is not splittable, so an export should consist of many files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

BAD_RECORD_COLUMN = "bad_record"

# About 16 MB per file for order lines.
_RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export a DataFrame to a new directory of CSV files, with microsecond timestamps.

    Each file must be read by a single task, so the number of records per file is capped.
    """
    writer = df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.options(**_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export whose header matches the schema.

    If a value cannot be parsed as its type, the record's raw text is kept in `BAD_RECORD_COLUMN`.
    """
    read_schema = StructType(
        [*schema.fields, StructField(BAD_RECORD_COLUMN, StringType())]
    )
    # Spark reads both an empty field and `nullValue` as null, so `nullValue` must never match data.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BAD_RECORD_COLUMN,
    }
    return spark.read.schema(read_schema).options(**_CSV_OPTIONS, **options).csv(path)

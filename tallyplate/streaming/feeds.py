"""Streaming file sources for the raw tables."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyplate.sources import SCHEMAS, SourceError, files, read_table
from tallyplate.sources.tables import validate_table_schema, table_path

MAX_FILES_PER_BATCH = 10_000

# Below this size, the overhead of opening files outweighs the gain from reading them in parallel.
_MIN_ROWS_PER_FILE = 25_000


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a raw table's files as they land in its folder, which may initially be empty."""
    folder = table_path(data_dir, table)
    if not files.is_folder(spark, folder):
        raise SourceError(f"table {table} cannot be followed: {folder} is not a folder")
    if any(not name.startswith(("_", ".")) for name in files.list_names(spark, folder)):
        validate_table_schema(spark, data_dir, table)
    return _read_file_stream(spark, folder, table, MAX_FILES_PER_BATCH)


def replay(
    spark: SparkSession, data_dir: str, table: str, output_dir: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly `batches` micro-batches or more, to backfill a streaming job.

    A table with enough files is streamed in place. A file cannot be split across micro-batches, so
    a table with too few is first copied into smaller files, preserving row order. The copy is
    written once under `output_dir`, so a restarted job finds the files its checkpoint references.
    """
    df = read_table(spark, data_dir, table)
    source_path = table_path(data_dir, table)
    replay_dir = files.child(output_dir, "replay", table)
    marker = files.child(replay_dir, "complete")
    if len(df.inputFiles()) < batches and not files.exists(spark, marker):
        attempt_id = uuid.uuid4().hex
        _cut_into_files(df, files.child(replay_dir, attempt_id), batches)
        files.publish(spark, marker, attempt_id)
    if files.exists(spark, marker):
        source_path = files.child(replay_dir, files.read_text(spark, marker))
        df = spark.read.schema(df.schema).parquet(source_path)
    files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    return _read_file_stream(
        spark, source_path, table, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    Unlike a streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle, so
    a heavily duplicated row does not skew a single task. `current_timestamp` is constant within a
    batch, so a row is new exactly when its first and last seen times match. State never expires.
    """
    timestamped_df = stream_df.withColumn("seen_at", current_timestamp())
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .where("is_new")
        .drop("is_new")
    )


def _read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    # By default, Spark ignores files that are more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def _cut_into_files(rows: DataFrame, folder: str, batches: int) -> None:
    spark = rows.sparkSession
    rows_per_batch = max(math.ceil(rows.count() / batches), 1)
    num_tasks = min(
        math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    rows.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
    ).parquet(folder)

"""A daily sales table that is refreshed incrementally by recomputing date ranges."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyplate.loyalty.revenue import daily_sales
from tallyplate.operators.planning import get_shuffle_partitions
from tallyplate.sources import (
    BatchLog,
    ConcurrentWriteError,
    Tables,
    files,
    scratch_folder,
)

FIRST_LOAD_END = date(2021, 6, 1)
LATE_DATA_WINDOW = timedelta(days=14)

_VALUE_COLUMNS = [
    "product_id",
    "items",
    "buyers",
    "revenue",
    "member_revenue",
    "refresh_no",
]
_SCHEMA = ", ".join(
    ["order_date date", *(f"{column} bigint" for column in _VALUE_COLUMNS)]
)
_PARTITION_PREFIX = "order_date="


def daily_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catch_ups: int = 2,
) -> DataFrame:
    """Load daily sales through May 2021, then catch up with a two-week lookback for late data."""
    table_dir = output_dir or scratch_folder(spark, "daily-sales")
    refresh(spark, data_dir, table_dir, 1, before=FIRST_LOAD_END)
    for _ in range(catch_ups):
        refresh(spark, data_dir, table_dir, 2, since=FIRST_LOAD_END - LATE_DATA_WINDOW)
    return read(spark, table_dir)


def refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    refresh_no: int,
    since: date = date.min,
    before: date | None = None,
) -> None:
    """Replace the stored sales for a date range, labelling the new rows with `refresh_no`.

    A refresh writes only new files and takes effect atomically on commit. It then supersedes
    earlier data for every date in its range, including dates for which it found no sales.
    """
    raw = Tables(spark, data_dir)
    log = _log(spark, output_dir)
    bounds = [
        since.isoformat(),
        (before - timedelta(days=1) if before else date.max).isoformat(),
    ]
    purchases = raw.purchases.where(col("order_date").between(*bounds))
    sales = daily_sales(purchases, raw.menu, raw.members)
    batch = sales.withColumn("refresh_no", lit(refresh_no).cast("bigint"))
    version = log.next_version()
    partitioned = batch.repartition(get_shuffle_partitions(batch), "order_date")
    if not log.append(partitioned, batch_id=version, version=version, note=bounds):
        raise ConcurrentWriteError(f"another refresh of {output_dir} finished first")


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sales for each date from the latest committed refresh that covers it."""
    log = _log(spark, output_dir)
    covered_ranges = []
    partition_dirs = []
    for version in reversed(range(log.next_version())):
        for name in files.list_names(spark, log.folder(version)):
            day = name.removeprefix(_PARTITION_PREFIX)
            if day != name and not any(
                start <= day <= end for start, end in covered_ranges
            ):
                partition_dirs.append(files.child(log.folder(version), name))
        covered_ranges.insert(0, log.note(version))
    return log.read_folders(partition_dirs).select("order_date", *_VALUE_COLUMNS)


def _log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, output_dir, _SCHEMA, partition_by=["order_date"])

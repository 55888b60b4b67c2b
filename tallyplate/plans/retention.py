"""Data retention: erase the ids of long-inactive customers while keeping every sale.

Each version stores `purchases` and `members` in one folder. A new version atomically replaces the
previous one when its commit marker is published, so an interrupted job never loses rows.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyplate.operators import join_many_to_one
from tallyplate.sources import (
    ConcurrentWriteError,
    SourceError,
    Tables,
    VersionedFolder,
    staged,
)
from tallyplate.sources.tables import validate_table_schema, table_path

RETENTION_CUTOFF = date(2021, 1, 1)

_TABLES = ("purchases", "members")


class ErasurePendingError(RuntimeError):
    """The tables were replaced, but `folders` from earlier runs may still contain expired ids."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these outdated copies to finish: {', '.join(folders)}"
        )
        self.folders = folders


def store_tables(
    purchases: DataFrame,
    members: DataFrame,
    store_dir: str,
    made_from: str | None = None,
) -> None:
    """Write `purchases` and `members` as a new version of the stored tables.

    Raise `ConcurrentWriteError` if `made_from`, the source version's folder, is no longer current.
    """
    versions = _get_versioned_folder(purchases.sparkSession, store_dir)
    with versions.new_version() as folder:
        if made_from and made_from != versions.current():
            raise ConcurrentWriteError(f"another job replaced {store_dir} first")
        for name, df in zip(_TABLES, (purchases, members)):
            df.write.parquet(table_path(folder, name))


def copy_tables_to_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Copy `purchases` and `members`, with all columns, from `data_dir` to a new stored version."""
    for name in _TABLES:
        validate_table_schema(spark, data_dir, name)
    store_tables(*_read_with_all_columns(spark, data_dir), store_dir)


def read_stored_tables(spark: SparkSession, store_dir: str) -> Tables:
    """Read the current version of `purchases` and `members`."""
    return Tables(spark, _get_versioned_folder(spark, store_dir).current())


def forget_inactive_customers(
    spark: SparkSession,
    store_dir: str,
    cutoff: date = RETENTION_CUTOFF,
    erase: Callable[[str], None] | None = None,
) -> DataFrame:
    """Erase the ids of customers with no purchase or join date on or after `cutoff`.

    Their `members` rows are deleted and their customer ids in `purchases` are set to null. Other
    columns are left unchanged, even if they identify a customer. Return all rows of the stored
    tables once no earlier version contains an expired id. If there are no ids to erase, nothing is
    written. That check is based on the data, so it works across processes. If another job writes
    the tables concurrently, this job fails instead of overwriting them and can be rerun.

    The job itself deletes only versions written by this process. Any other version that contains
    an expired id or was never committed is passed to `erase`. Without that callback, the job raises
    `ErasurePendingError` listing those folders.
    """
    versions = _get_versioned_folder(spark, store_dir)
    source_dir = versions.current()
    stored = Tables(spark, source_dir)
    recent_buyers = stored.purchases.where(col("order_date") >= cutoff).select(
        "customer_id"
    )
    new_members = stored.members.where(col("join_date") >= cutoff).select("customer_id")
    with staged(
        recent_buyers.union(new_members).distinct().withColumn("kept", lit(True)),
        "kept",
    ) as retained_ids:
        if _names_others(stored, retained_ids):
            purchases, members = _read_with_all_columns(spark, source_dir)
            members = members.join(
                retained_ids,
                members["customer_id"] == retained_ids["customer_id"],
                "left_semi",
            )
            store_tables(
                _mask_unretained_customers(purchases, retained_ids),
                members,
                store_dir,
                made_from=source_dir,
            )
        _retire(versions, retained_ids, erase)
    return _union_tables(read_stored_tables(spark, store_dir))


def _get_versioned_folder(spark: SparkSession, store_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, store_dir, "tables")


def _read_with_all_columns(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(folder, name)) for name in _TABLES]


def _mask_unretained_customers(
    purchases: DataFrame, retained_ids: DataFrame
) -> DataFrame:
    """Null out expired ids. Rows are joined as structs to avoid column name collisions."""
    packed = purchases.select("customer_id", struct("*").alias("row"))
    flagged = join_many_to_one(packed, retained_ids, "customer_id", "left")
    masked_row = col("row").withField(
        "customer_id", when(col("kept"), col("customer_id"))
    )
    return flagged.select(masked_row.alias("row")).select("row.*")


def _names_others(tables: Tables, retained_ids: DataFrame) -> bool:
    """Return whether the tables contain any customer id that is not in `retained_ids`."""
    ids = tables.purchases.select("customer_id").union(
        tables.members.select("customer_id")
    )
    return (
        not ids.dropna()
        .distinct()
        .join(retained_ids, "customer_id", "left_anti")
        .isEmpty()
    )


def _retire(
    versions: VersionedFolder,
    retained_ids: DataFrame,
    erase: Callable[[str], None] | None,
) -> None:
    versions.discard_own_outdated()
    committed = versions.finished()

    def is_compliant(folder: str) -> bool:
        try:
            return folder in committed and not _names_others(
                Tables(retained_ids.sparkSession, folder), retained_ids
            )
        except SourceError:
            # An interrupted erasure left a partial version that cannot be verified.
            return False

    to_erase = {folder for folder in versions.outdated() if not is_compliant(folder)}
    for folder in sorted(to_erase) if erase else []:
        erase(folder)
    if pending := sorted(to_erase.intersection(versions.outdated())):
        raise ErasurePendingError(pending)


def _union_tables(stored: Tables) -> DataFrame:
    def read_with_table_name(table: str, date_column: str) -> DataFrame:
        df = getattr(stored, table).withColumnRenamed(date_column, "row_date")
        return df.select(lit(table).alias("table_name"), "*")

    purchases = read_with_table_name("purchases", "order_date")
    members = read_with_table_name("members", "join_date")
    return purchases.unionByName(members, allowMissingColumns=True)

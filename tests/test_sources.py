"""Tests for schema validation, CSV exports, scratch storage and exactly-once table writes."""

import random
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, spark_partition_id, when

from tallyplate.sources import (
    BatchLog,
    ConcurrentWriteError,
    KeyedTable,
    RunningTotals,
    SourceError,
    Tables,
    batch_log,
    current_version,
    files,
    read_table,
    scratch,
    staged,
    store,
    versions,
    within_ranges_of,
)
from tallyplate.sources.csv_exports import BAD_RECORD_COLUMN, read_csv, write_csv
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)


def test_read_table_ignores_column_case_and_order(spark, tmp_path):
    arrow_table = pa.table({"NOTE": ["x"], "Pizza_Name": ["Garden"], "PIZZA_ID": [1]})
    pq.write_table(arrow_table, tmp_path / "pizza_names.parquet")
    df = read_table(spark, str(tmp_path), "pizza_names")
    assert (df.columns, collect_rows(df)) == (
        ["pizza_id", "pizza_name"],
        [(1, "Garden")],
    )


def test_reads_date_partitioned_table(spark, worked_dir, tmp_path):
    purchases = Tables(spark, worked_dir).purchases
    purchases.write.partitionBy("order_date").parquet(
        str(tmp_path / "purchases.parquet")
    )
    assert_same_rows(
        collect_rows(Tables(spark, str(tmp_path)).purchases), collect_rows(purchases)
    )


def test_read_table_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"product_id": ["1"], "price": [3]}), tmp_path / "menu.parquet"
    )
    error_pattern = "product_id is string, not bigint.*product_name is missing"
    with pytest.raises(SourceError, match=error_pattern):
        read_table(spark, str(tmp_path), "menu")


def test_read_table_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="table members is missing"):
        read_table(spark, str(tmp_path), "members")


def test_store_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            store(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def count_stored_rows(spark, path):
    return spark.read.parquet(current_version(spark, path)).count()


def test_overwrite_deletes_only_versions_from_current_run(spark, tmp_path, monkeypatch):
    store(spark.range(1), str(tmp_path))
    previous_run_dir = current_version(spark, tmp_path)
    monkeypatch.setattr(versions, "_made_in_this_run", {})
    for row_count in (2, 3):
        store(spark.range(row_count), str(tmp_path))
    assert count_stored_rows(spark, tmp_path) == 3
    assert versions.VersionedFolder(spark, str(tmp_path)).outdated() == [
        previous_run_dir
    ]
    assert spark.read.parquet(previous_run_dir).count() == 1


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_overwrite_is_atomic(spark, tmp_path, power_cut, after_commit):
    store(spark.range(1), str(tmp_path))
    power_cut(after_commit)
    with pytest.raises(OSError, match="power cut"):
        store(spark.range(2), str(tmp_path))
    assert count_stored_rows(spark, tmp_path) == (2 if after_commit else 1)
    store(spark.range(3), str(tmp_path))
    assert (
        count_stored_rows(spark, tmp_path) == 3
        and len(list(tmp_path.glob("version-*"))) == 1
    )


def test_concurrent_overwrite_rejects_second_commit(spark, tmp_path):
    slow_writer = versions.VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        ConcurrentWriteError
    ), slow_writer.new_version() as uncommitted_dir:
        store(spark.range(2), str(tmp_path))
        assert Path(uncommitted_dir).exists()
    assert count_stored_rows(spark, tmp_path) == 2 and slow_writer.outdated() == []


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    # Generate synthetic strings from tokens that have special meaning in CSV.
    tokens = [
        ",",
        '"',
        "'",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "\\N",
        "#",
        "null",
        "\ufeff",
        "🌶",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=n % 4 + 2)) for n in range(400)),
    ]
    texts += ['""', "x" * 100_000, "a\0b"]
    times = [None, "2021-03-14 02:30:00.000001", "1500-01-01 00:00:00"]
    lines = [
        (n, None, 1, text, rng.choice(texts), times[n % 3])
        for n, text in enumerate(texts)
    ]
    source_df = Tables(
        spark, write_tables(tmp_path, customer_orders=lines)
    ).customer_orders
    write_csv(source_df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"), source_df.schema)
    assert_same_rows(
        collect_rows(loaded_df),
        collect_rows(source_df.withColumn(BAD_RECORD_COLUMN, lit(None))),
    )


def test_single_partition_csv_export_can_be_read_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    source_df = spark.range(600_000, numPartitions=1)
    write_csv(source_df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"), source_df.schema)
    partition_stats = loaded_df.groupBy(spark_partition_id()).agg(
        count("id"), F.sum("id")
    )
    _, counts, sums = zip(*partition_stats.collect())
    assert sorted(counts) == [100_000, 250_000, 250_000] and sum(sums) == sum(
        range(600_000)
    )


def test_scratch_folder_is_unique_and_under_checkpoint_dir(spark):
    path = scratch.scratch_folder(spark, "trial")
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert path.startswith(checkpoint_dir) and path != scratch.scratch_folder(
        spark, "trial"
    )


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.scratch_folder(spark, "trial")


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(3), "trial") as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3 and staged_file.exists()
    assert not staged_file.parent.exists()


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])


def make_changes_df(spark, **values):
    """Build a DataFrame of changes from arguments like `k1=5`; None marks a key for deletion."""
    rows = [
        f"({key[1:]}L, {value or 0}L, {value is None})" for key, value in values.items()
    ]
    return spark.sql(f"VALUES {', '.join(rows)} AS changes(key, value, removed)")


def test_upserts_and_deletes_across_snapshots(spark, table, monkeypatch):
    monkeypatch.setattr(batch_log, "SNAPSHOT_EVERY", 3)
    batches = [
        {"k1": 1, "k2": 2, "k3": None},
        {"k1": None, "k3": 3},
        {"k1": 4, "k3": None},
        {"k2": None, "k4": 5},
        {"k2": 6},
    ]
    expected = {}
    assert collect_rows(table.read()) == []
    for batch_id, batch in enumerate(batches):
        assert table.upsert(make_changes_df(spark, **batch), batch_id)
        expected |= {int(key[1:]): value for key, value in batch.items()}
        assert_same_rows(
            collect_rows(table.read()), [row for row in expected.items() if row[1]]
        )
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_single_scan_read_matches_default_read_for_large_changesets(
    spark, table, large_facts
):
    batches = [
        [
            (1, 1, False),
            (2, 2, False),
            (3, 3, False),
            (4, None, False),
            (None, 5, False),
        ],
        [(1, None, False), (2, 2, True), (6, 6, False), (7, 7, True), (None, 8, False)],
        [],
        [(2, 9, False), (3, 3, True), (6, 6, True), (None, 10, False)],
    ]
    assert collect_rows(table.read(one_scan=True)) == []
    for batch_id, rows in enumerate(batches):
        table.upsert(
            spark.createDataFrame(rows, "key long, value long, removed boolean"),
            batch_id,
        )
        for key_filter in (None, col("key") < 3):
            assert_same_rows(
                collect_rows(table.read(key_filter, one_scan=True)),
                collect_rows(table.read(key_filter)),
            )
    assert get_physical_plan(table.read(one_scan=True)).count("ReadSchema") == 2


def test_small_changeset_does_not_shuffle_snapshot(spark, table):
    for batch_id in range(2):
        table.upsert(make_changes_df(spark, k1=batch_id + 1), batch_id)
    assert "hashpartitioning" not in get_physical_plan(table.read(one_scan=True))


@pytest.fixture
def totals(spark, tmp_path):
    return RunningTotals(
        spark, str(tmp_path), "key bigint, value bigint", {"value": F.sum}
    )


def test_out_of_order_batches_are_applied_exactly_once(spark, totals):
    applied = [
        totals.add(make_changes_df(spark, k1=10), batch_id) for batch_id in (5, 2, 5, 2)
    ]
    assert applied == [True, True, False, False]
    assert collect_rows(totals.read()) == [(1, 20)]


def test_increments_are_aggregated_on_read_and_snapshot(
    spark, totals, monkeypatch, power_cut
):
    monkeypatch.setattr(batch_log, "SNAPSHOT_EVERY", 3)
    assert collect_rows(totals.read()) == []
    for batch_id in range(5):
        batch = make_changes_df(spark, k9=1, **{f"k{batch_id}": 7})
        power_cut(after_commit=batch_id % 2 == 0)
        with pytest.raises(OSError, match="power cut"):
            totals.add(batch, batch_id)
        totals.add(batch, batch_id)
        expected = [(9, batch_id + 1), *((key, 7) for key in range(batch_id + 1))]
        assert_same_rows(collect_rows(totals.read()), expected)
    scanned_versions = {
        re.search("version=(.)", file)[1] for file in totals.read().inputFiles()
    }
    assert len(totals.superseded_folders()) == 3 and scanned_versions == {"3", "4"}
    assert "EqualTo(key,9)" in get_physical_plan(totals.read().where("key = 9"))


def test_running_totals_rejects_upsert_table(spark, table, totals):
    table.upsert(make_changes_df(spark, k1=1), 0)
    with pytest.raises(SourceError, match="not increments"):
        totals.read()


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(make_changes_df(spark, k1=1), 0)
    failing_df = spark.range(9).select(
        col("id").alias("key"),
        when(col("id") < 8, col("id"))
        .otherwise(raise_error("power cut"))
        .alias("value"),
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df, 1)
    assert collect_rows(table.read()) == [(1, 1)]
    assert table.upsert(make_changes_df(spark, k1=2), 1)
    assert collect_rows(table.read()) == [(1, 2)]


def test_concurrent_writers_commit_batch_only_once(spark, tmp_path, monkeypatch):
    commit_barrier = threading.Barrier(2, timeout=60)
    original_publish = files.publish

    def publish_after_barrier(*args):
        commit_barrier.wait()
        return original_publish(*args)

    monkeypatch.setattr(files, "publish", publish_after_barrier)
    logs = [BatchLog(spark, str(tmp_path), "id bigint") for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        committed = list(
            pool.map(lambda log: log.append(spark.range(5), 0, version=0), logs)
        )
    assert sorted(committed) == [False, True]
    assert logs[0].read().count() == 5


def test_upsert_rejects_stale_version(spark, table):
    version = table.next_version()
    table.upsert(make_changes_df(spark, k1=1), 7)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(make_changes_df(spark, k1=2), 8, version)
    assert collect_rows(table.read()) == [(1, 1)] and not table.has_batch(8)


def test_batch_key_range_filter_is_pushed_down(spark, table):
    table.upsert(spark.range(10_000).selectExpr("id AS key", "id AS value"), 0)
    filtered_df = table.read(
        among=within_ranges_of(make_changes_df(spark, k5=1, k8=1, k9000=1), "key")
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_physical_plan(filtered_df))
    )
    assert "And(GreaterThanOrEqual(key,5),LessThanOrEqual(key,8))" in pushed_filters
    assert (
        "And(GreaterThanOrEqual(key,9000),LessThanOrEqual(key,9000))" in pushed_filters
    )


@pytest.mark.parametrize(
    "keys",
    [
        "(-9223372036854775808), (9223372036854775806), (9223372036854775807)",
        "(7)",
        "(TIMESTAMP_NTZ '2021-03-14 02:30:00'), (TIMESTAMP_NTZ '1500-01-01 00:00:00.000001')",
    ],
)
def test_key_range_filter_matches_all_batch_keys(spark, keys):
    batch = spark.sql(f"VALUES {keys} AS batch(key)")
    assert batch.where(within_ranges_of(batch, "key")).count() == batch.count()
    assert batch.where(within_ranges_of(batch.limit(0), "key")).isEmpty()

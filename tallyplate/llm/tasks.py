"""Run vectorized code in Spark tasks on size-limited blocks of rows to bound worker memory."""

import ctypes
import io
import platform
import threading
import uuid
import warnings
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, isnotnull, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyplate
from tallyplate.llm.arrays import pack, unpack
from tallyplate.sources import files, scratch_folder

# Task output: either arrays keyed by column name, or a list of row dicts.
Columns = Mapping[str, Any] | list[dict[str, Any]]

BLOCK_BYTES = 2 << 20

# For operations that benefit from having many occurrences of a word in the same block.
LARGE_BLOCK_BYTES = 8 << 20

# Spark closes a batch only after it exceeds this size, so leave headroom to fit one large block.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = LARGE_BLOCK_BYTES * 15 // 16

MAX_FREQUENT_KEYS = 1 << 20
_COUNT_STEPS_PER_THRESHOLD = 32
_SUM_SLICES = 64
_ROWS_PER_BATCH = 128

_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

_sessions_with_package = weakref.WeakSet()
_package_lock = threading.Lock()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to one large block, unless a size is already configured.

    Spark's default batches are up to 64 MB. The JVM holds two off-heap copies of each and the
    Python worker holds a third, regardless of the block size the batch is later split into.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def pieces(block: pa.RecordBatch, chunk_bytes: int) -> list[pa.RecordBatch]:
    """Split a block into chunks of whole texts, for steps that need many times the text's memory."""
    return [block[chunk_slice] for chunk_slice in _slices(block["text"], chunk_bytes)]


def map_documents(
    documents: DataFrame,
    work: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `work` to the texts; return `doc_id`, its output columns and the row as `document`."""
    result = make_text_udf(documents.sparkSession, work, schema, block_bytes)("text")
    result_df = documents.select(
        "doc_id", result.alias("result"), struct("*").alias("document")
    )
    return result_df.select("doc_id", "result.*", "document")


def make_text_udf(
    spark: SparkSession,
    work: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `work` on blocks of a text column and any additional columns."""
    arrow_schema = _prepare_arrow_schema(spark, schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            for block_slice in _slices(columns[0], block_bytes):
                result = work(*(column[block_slice] for column in columns))
                yield _to_record_batch(result, arrow_schema).to_struct_array()
            _release_memory()

    # Mark as nondeterministic so Spark does not evaluate the UDF again for a filter on its result.
    udf = arrow_udf(apply, schema).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def map_blocks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Flat-map `work` over blocks of rows, with block size measured on the `sized_by` column."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes, sized_by):
            yield from (
                _to_record_batch(result, arrow_schema) for result in work(block)
            )

    return rows.mapInArrow(apply, schema)


def map_partitions(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `work` as tuples and return the rows it yields."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches, BLOCK_BYTES)
        results = work(
            row for block in blocks for row in zip(*block.to_pydict().values())
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield _to_record_batch(
                dict(zip(arrow_schema.names, zip(*chunk))), arrow_schema
            )

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each group. The caller must ensure that groups fit in memory."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(work(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    arrow_schema = _prepare_arrow_schema(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: _to_arrow_table(work(left, right), arrow_schema), schema
    )


def sum_block_vectors(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray | None:
    """Sum the equal-length vectors that `work` returns per block, or return None for empty input.

    Each task emits one partial sum. These are shuffled in slices and aggregated incrementally.
    """
    schema = "slice int, values binary"
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        return _to_record_batch(
            [{"slice": i, "values": pack(values)} for i, values in slices.items()],
            arrow_schema,
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(work, _iter_blocks(batches, block_bytes)))
        if np.ndim(total):
            yield serialize_slices(dict(enumerate(np.array_split(total, _SUM_SLICES))))

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["slice"]] = totals.get(row["slice"], 0) + unpack(
                    row["values"]
                )
        yield serialize_slices(totals)

    partial_sums_df = rows.mapInArrow(sum_blocks, schema).repartition("slice")
    slices = sorted(partial_sums_df.mapInArrow(sum_slices, schema).collect())
    return (
        np.concatenate([unpack(bytes(row["values"])) for row in slices])
        if slices
        else None
    )


@dataclass(frozen=True)
class FrequentKeys:
    """Keys too frequent for a single task, their approximate counts, and the total count of all keys."""

    keys: np.ndarray
    counts: np.ndarray
    total: int

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's approximate count, or 0 if it is not frequent."""
        index, counts = self._lookup
        return counts[index.get_indexer(keys)]

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.keys), np.append(self.counts, 0)


def find_frequent_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    threshold: int,
) -> FrequentKeys:
    """Approximately count the 64-bit keys of all blocks and return those that reach `threshold`.

    Each block rounds its counts, without bias, to a small fraction of the threshold, so most rare
    keys are never shuffled. Use the result only for partitioning, never for filtering. At most the
    top `MAX_FREQUENT_KEYS` keys are returned. If more reach the threshold, a warning reports the
    highest count among those omitted.
    """
    step = max(threshold // _COUNT_STEPS_PER_THRESHOLD, 1)

    def count_keys(block: pa.RecordBatch) -> Iterator[Columns]:
        keys = np.sort(extract_keys(block))
        sampled_keys, sample_counts = np.unique(
            keys[int(keys.sum()) % step :: step], return_counts=True
        )
        yield {"key": sampled_keys.view(np.int64), "hits": sample_counts * step}
        yield {"key": [None], "hits": [len(keys)]}

    key_counts = (
        map_blocks(rows, count_keys, "key bigint, hits bigint")
        .groupBy("key")
        .agg(F.sum("hits").alias("hits"))
        .where(isnull("key") | (col("hits") >= threshold))
        .orderBy(isnotnull("key"), desc("hits"), "key")
        .limit(MAX_FREQUENT_KEYS + 2)
        .toArrow()
    )
    if len(key_counts) > MAX_FREQUENT_KEYS + 1:
        warnings.warn(
            f"over {MAX_FREQUENT_KEYS} keys occur {threshold} times or more; those that occur up "
            f"to about {key_counts['hits'][-1]} times are not split, so their tasks need more memory"
        )
        key_counts = key_counts[:-1]
    keys = key_counts["key"][1:].to_numpy()
    counts = key_counts["hits"].to_numpy()
    return FrequentKeys(keys.view(np.uint64), counts[1:], int(counts[:1].sum()))


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a task's DDL output schema to Arrow, and ensure the executors have this package."""
    _ship_package_to_executors(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    if not isinstance(columns, Mapping):
        return pa.RecordBatch.from_pylist(columns, arrow_schema)
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if sized_by in batch.schema.names:
            yield from (
                batch[block_slice]
                for block_slice in _slices(batch[sized_by], block_bytes)
            )
        else:
            yield batch
        _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS, or a reused worker would retain both Arrow's and NumPy's peak."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def _slices(values: pa.Array, block_bytes: int) -> list[slice]:
    """Split texts or numeric lists into even slices that exceed `block_bytes` by at most one value."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths()
        byte_width = values.type.value_type.byte_width
    else:
        lengths, byte_width = pc.binary_length(values), 1
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * byte_width + 1
    offsets = np.cumsum(sizes) - sizes
    target_offsets = np.linspace(0, sizes.sum(), sizes.sum() // block_bytes + 2)
    boundaries = np.unique(np.searchsorted(offsets, target_offsets)).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    with _package_lock:
        if spark.sparkContext in _sessions_with_package:
            return
        package_dir = Path(tallyplate.__file__).parent
        buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    name = module_path.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, module_path.read_bytes())
            path = files.child(
                scratch_folder(spark, "code"), f"tallyplate-{uuid.uuid4().hex}.zip"
            )
            files.write_new_file(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _sessions_with_package.add(spark.sparkContext)

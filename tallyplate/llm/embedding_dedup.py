"""Find near-duplicate vectors with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other.
Vectors are sorted by their cell in a grid of that width on the leading principal axes. Two
intervals of the sorted data are split and joined recursively, pruning pairs whose bounding boxes
are more than epsilon apart. Spark runs this recursion down to pairs of block ids. The sorted data
is written once to shared storage, and each task reads the blocks for its pairs from there and
continues the recursion locally.

The join is exact. Pruning depends on how much variance the leading axes explain: for vectors that
are spread uniformly in all directions, the cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from functools import cache, lru_cache, partial, reduce
from itertools import pairwise, product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    when,
)

from tallyplate.llm import arrays, link_tallies, tasks
from tallyplate.llm.components import with_component_leaders
from tallyplate.llm.hashing import digest
from tallyplate.llm.shelves import write_partitioned_table
from tallyplate.llm.tasks import Columns
from tallyplate.operators import join_many_to_one, number_rows
from tallyplate.operators.planning import get_shuffle_partitions
from tallyplate.sources import materialize

_FAN_OUT = 16
_PAIRS_PER_TASK, _WIDEST_TILE = 1024, 4
_STORED_COLUMNS = ["node", "copies", "embedding", "coordinates"]

# Intervals of at most this many vectors are compared with a single matrix multiplication.
_LEAF_ROWS = 256

# Tolerance so that floating-point rounding never prunes a matching pair.
_EPSILON = 1e-9


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster `embeddings` (`vec_id`, `embedding`), linking rows with cosine >= `min_cosine`.

    Returns each row's `vec_id`, its number of links to other rows as `n_links`, the smallest id in
    its connected component as `component_id`, and whether that is its own id as `kept`. Other
    columns are ignored.

    Vectors that are null, empty, all zeros, or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Rows with null or duplicate ids each count, and a
    component with only null ids has a null `component_id`. Exact duplicates are collapsed before
    the join, and links are aggregated within each task, so a dense cluster is stored as about one
    row per vector. Empty input returns no rows. Each task holds up to six blocks of `block_rows`
    vectors in memory, regardless of their dimension.
    """
    hashed_df = embeddings.select(
        "vec_id", _hash_vector(col("embedding")).alias("digest"), "embedding"
    )
    distinct_df = (
        hashed_df.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("claim"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    radius = math.sqrt(max(2 - 2 * min_cosine, 0) + _EPSILON)
    sorted_df = _sort_by_grid_order(materialize(distinct_df, "vectors"), axes, radius)
    sorted_df = sorted_df.withColumn("block", floor((col("node") - 1) / block_rows))
    sorted_df, block_table = write_partitioned_table(sorted_df, "block")

    pairs_df = materialize(
        _find_candidate_block_pairs(sorted_df, axes, radius), "pairs"
    )

    def join_block_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        read_block = lru_cache(_WIDEST_TILE + 2)(
            partial(block_table.read, columns=_STORED_COLUMNS)
        )
        for pair in batch.to_pylist():
            block_ids = sorted({*pair.values()})
            for block_id, tally in zip(
                block_ids, _join_blocks(min_cosine, radius, *map(read_block, block_ids))
            ):
                if tally.size:
                    yield [{"block": block_id, "tally": arrays.pack(tally)}]

    tallies_df = tasks.map_blocks(
        _partition_into_tiles(pairs_df), join_block_pairs, link_tallies.PACKED_SCHEMA
    )
    neighbours_df = materialize(
        link_tallies.aggregate_tallies(tallies_df), "neighbours"
    )

    degrees_df = neighbours_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = sorted_df.select("node", "digest", "claim", "copies").join(
        degrees_df, "node", "left"
    )
    components_df = with_component_leaders(
        nodes_df, neighbours_df.select("node", "root")
    )
    component_id = coalesce("leader", "vec_id")
    return join_many_to_one(
        hashed_df.drop("embedding"), components_df, "digest", "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalized."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    return when(is_valid, digest(vector))


def _sort_by_grid_order(vectors: DataFrame, axes: int, radius: float) -> DataFrame:
    """Add each vector's `coordinates` on the principal axes and its grid order rank as `node`."""
    basis = _compute_principal_axes(vectors, axes)

    def project(batch: pa.RecordBatch) -> Iterator[Columns]:
        coordinates = np.zeros((len(batch), axes))
        for row_indices, unit_vectors in _normalize_vectors(batch["embedding"]):
            # Dropping components never increases distances, so this is safe for any dimension.
            coordinates[row_indices] = (
                unit_vectors[:, : len(basis)] @ basis[: unit_vectors.shape[1]]
            )
        coordinate_lists = arrays.to_list_array(
            np.arange(len(batch) + 1) * axes, coordinates.ravel()
        )
        yield dict(zip(batch.schema.names, batch.columns)) | {
            "coordinates": coordinate_lists
        }

    schema = f"{vectors.schema.toDDL()}, coordinates array<double>"
    projected_df = tasks.map_blocks(vectors, project, schema)
    cells = [floor(col("coordinates")[axis] / radius) for axis in range(axes)]
    return number_rows(
        projected_df, [*cells, col("coordinates")[0], col("digest")], "node"
    )


def _compute_principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Run PCA on the vectors of the most common dimension and return the top axes as columns."""
    dim_col = size("embedding").alias("length")
    most_common = (
        vectors.groupBy(dim_col).count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return np.zeros((0, axes))
    dim, count = most_common

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        [(_, unit_vectors)] = _normalize_vectors(batch["embedding"])
        return np.append(unit_vectors.sum(axis=0), unit_vectors.T @ unit_vectors)

    means = (
        tasks.sum_block_vectors(
            vectors.where(dim_col == dim).select("embedding"), compute_moments
        )
        / count
    )
    covariance = means[dim:].reshape(dim, dim) - np.outer(means[:dim], means[:dim])
    top_axes = np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :axes]
    return np.pad(top_axes, [(0, 0), (0, axes - top_axes.shape[1])])


def _find_candidate_block_pairs(
    ordered: DataFrame, axes: int, radius: float
) -> DataFrame:
    """Return the block pairs, `left` <= `right`, whose bounding boxes are within `radius`."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("interval")).agg(
            array(*[F.min(col(low_col)[axis]) for axis in range(axes)]).alias("low"),
            array(*[F.max(col(high_col)[axis]) for axis in range(axes)]).alias("high"),
        )

    def compute_gap(axis: int) -> Column:
        forward_gap = col("right_low")[axis] - col("left_high")[axis]
        return greatest(
            forward_gap, col("left_low")[axis] - col("right_high")[axis], lit(0.0)
        )

    block_boxes_df = materialize(
        compute_bounding_boxes(ordered, col("block"), "coordinates", "coordinates"),
        "boxes",
    )
    num_blocks = block_boxes_df.count()
    interval_sizes = [1]
    while interval_sizes[0] * _FAN_OUT < num_blocks:
        interval_sizes.insert(0, interval_sizes[0] * _FAN_OUT)
    pairs_df = ordered.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for interval_size in interval_sizes:
        level_boxes_df = compute_bounding_boxes(
            block_boxes_df, floor(col("interval") / interval_size), "low", "high"
        )
        for side in ("left", "right"):
            child_ids = sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            side_boxes_df = level_boxes_df.toDF(side, f"{side}_low", f"{side}_high")
            pairs_df = pairs_df.withColumn(side, explode(child_ids)).join(
                side_boxes_df, side
            )
        is_within_radius = (
            reduce(add, (compute_gap(axis) ** 2 for axis in range(axes))) <= radius**2
        )
        pairs_df = pairs_df.where(
            (col("left") <= col("right")) & is_within_radius
        ).select("left", "right")
    return pairs_df


def _partition_into_tiles(pairs_df: DataFrame) -> DataFrame:
    """Repartition block pairs into small square tiles, so each block is read only once per tile.

    Pairs are small rows but expensive to process, so partitions are sized by row count, not bytes.
    """
    num_pairs = pairs_df.count()
    num_partitions = max(
        min(num_pairs, get_shuffle_partitions(pairs_df)),
        math.ceil(num_pairs / _PAIRS_PER_TASK),
        1,
    )
    tile_width = min(max(math.isqrt(num_pairs // num_partitions) // 2, 1), _WIDEST_TILE)
    tile_keys = [floor(col(side) / tile_width) for side in pairs_df.columns]
    return pairs_df.repartition(num_partitions, *tile_keys).sortWithinPartitions(
        *tile_keys, *pairs_df.columns
    )


def _join_blocks(
    min_cosine: float, radius: float, *blocks: pa.Table
) -> list[np.ndarray]:
    """Count the links within one block or between two, returning one tally per block."""
    batch = pa.concat_tables(blocks).sort_by("node").combine_chunks().to_batches()[0]
    counter = link_tallies.LinkCounter(
        batch["node"].to_numpy(), batch["copies"].to_numpy()
    )
    coordinates = batch["coordinates"].flatten().to_numpy().reshape(len(batch), -1)
    for row_indices, unit_vectors in _normalize_vectors(batch["embedding"]):
        left_range = range(np.searchsorted(row_indices, len(blocks[0])))
        right_range = (
            left_range if len(blocks) == 1 else range(len(left_range), len(row_indices))
        )
        for intervals in find_candidate_intervals(
            coordinates[row_indices], left_range, right_range, radius
        ):
            left_slice, right_slice = (
                slice(interval.start, interval.stop) for interval in intervals
            )
            is_linked = (
                unit_vectors[left_slice] @ unit_vectors[right_slice].T >= min_cosine
            )
            is_linked = (
                np.triu(is_linked, 1) if left_slice == right_slice else is_linked
            )
            counter.add(row_indices[left_slice], row_indices[right_slice], is_linked)
    block_bounds = pairwise(arrays.offsets([len(block) for block in blocks]))
    return [counter.tally(slice(*bounds)) for bounds in block_bounds]


def find_candidate_intervals(
    coordinates: np.ndarray, left: range, right: range, radius: float
) -> Iterator[tuple[range, range]]:
    """Return the pairs of leaf intervals that may contain points within `radius` of each other.

    `left` and `right` must be equal or disjoint.
    """

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        points = coordinates[interval.start : interval.stop]
        return points.min(axis=0), points.max(axis=0)

    def join_intervals(first: range, second: range) -> Iterator[tuple[range, range]]:
        if not first or not second or first.start >= second.stop:
            return
        (first_low, first_high), (second_low, second_high) = get_bounding_box(
            first
        ), get_bounding_box(second)
        gaps = np.maximum(
            np.maximum(second_low - first_high, first_low - second_high), 0
        )
        if gaps @ gaps > radius**2:
            return
        if max(len(first), len(second)) <= _LEAF_ROWS:
            yield first, second
            return
        for subintervals in product(_split_interval(first), _split_interval(second)):
            yield from join_intervals(*subintervals)

    return join_intervals(left, right)


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval]
        if len(interval) <= _LEAF_ROWS
        else [interval[:middle], interval[middle:]]
    )


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 unit vectors."""
    for dim, row_indices in arrays.group_indices(vectors.value_lengths().to_numpy()):
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

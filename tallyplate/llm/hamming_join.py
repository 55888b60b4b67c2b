"""Hamming distance self-join on 64-bit codes, using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to `max_distance - m + 1`. Any two codes within `max_distance` are then within the
threshold of at least one partition (Qin et al., ICDE 2018). Every such allocation gives exact
results, so each code uses the one with the fewest estimated candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from tallyplate.llm import arrays, tasks
from tallyplate.llm.hashing import avalanche
from tallyplate.llm.tasks import Columns, FrequentKeys

CODE_BITS = 64
_ALL_BITS = tuple(range(CODE_BITS))

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20

# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 20

BitPartition = tuple[int, ...]


def find_close_pairs(
    codes: DataFrame, max_distance: int, bucket_rows: int = 4096
) -> DataFrame:
    """Return pairs `low` < `high` of the distinct `code` values within Hamming `max_distance`.

    A pair may appear once per bit partition. Buckets with more than `bucket_rows` codes are split
    into slices that are probed in separate tasks. Pass a materialized DataFrame, since the input is
    scanned several times.
    """
    if not 0 <= max_distance < CODE_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {CODE_BITS // 4 - 1}")
    codes = codes.select("code")
    moments = tasks.sum_block_vectors(codes, _compute_bit_moments)
    if moments is None:
        return codes.select(col("code").alias("low"), col("code").alias("high"))
    num_codes = int(moments[0])
    cooccurrence = moments[1:].reshape(CODE_BITS, CODE_BITS)
    partitions = partition_bits(
        cooccurrence / num_codes, _partition_count(num_codes, max_distance)
    )
    histograms = tasks.sum_block_vectors(
        codes, lambda block: _compute_histograms(_extract_codes(block), partitions)
    )

    def compute_bucket_keys(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [_compute_bucket_key(_extract_codes(block), bits) for bits in partitions]
        )

    hot_buckets = tasks.find_frequent_keys(codes, compute_bucket_keys, bucket_rows)
    distribution = _compute_distance_distribution(histograms / num_codes, max_distance)
    plan = _JoinPlan(
        partitions, max_distance, num_codes, distribution, hot_buckets, bucket_rows
    )
    plan = codes.sparkSession.sparkContext.broadcast(plan)

    schema = "bucket bigint, slice bigint, code bigint"
    index_df = tasks.map_blocks(
        codes, lambda block: plan.value.entries(_extract_codes(block)), schema
    )
    probes_df = tasks.map_blocks(
        codes, lambda block: plan.value.probes(_extract_codes(block)), schema
    )
    low, high = col("low"), col("high")
    return (
        probes_df.withColumnRenamed("code", "low")
        .join(
            index_df.withColumnRenamed("code", "high").hint("merge"),
            ["bucket", "slice"],
        )
        .where((low < high) & (bit_count(low.bitwiseXOR(high)) <= max_distance))
        .select(low, high)
    )


def partition_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[BitPartition]:
    """Split the bits into equal-sized partitions by greedily grouping the most correlated bits.

    `cooccurrence[i, j]` is the fraction of codes with both bits i and j set. Grouping correlated
    bits confines their skew to one partition, to which a code can then assign a low threshold.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(_ALL_BITS), []
    for remaining in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(bits, unassigned)].sum(axis=0).argmax()
                )
            )
        partitions.append(tuple(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's minimum-cost thresholds and their total cost, using dynamic programming.

    `costs[p, t + 1]` is the per-code cost of threshold t in partition p, for t from -1 to the
    maximum distance.
    """
    num_partitions, num_levels, num_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    allocation = np.empty((num_partitions, num_codes), np.int64)
    remaining = np.full(num_codes, num_levels - 1)
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            remaining, np.arange(num_codes)
        ]
        remaining -= allocation[partition]
    allocation[0] = remaining
    return allocation - 1, min_costs[-1]


@dataclass(frozen=True)
class _JoinPlan:
    partitions: list[BitPartition]
    max_distance: int
    count: int
    shares: np.ndarray
    crowded: FrequentKeys
    bucket_rows: int

    def entries(self, codes: np.ndarray) -> Iterator[Columns]:
        """Yield index rows for each code: one per bit partition and one for the full code."""
        for bits in {*self.partitions, _ALL_BITS}:
            buckets = _compute_bucket_key(codes, bits)
            slice_ids = (avalanche(codes) >> 1).view(np.int64) % self._slices(buckets)
            yield {
                "bucket": buckets.view(np.int64),
                "slice": slice_ids,
                "code": codes.view(np.int64),
            }

    def probes(self, codes: np.ndarray) -> Iterator[Columns]:
        """Yield a probe row for every slice of every bucket within each code's thresholds.

        Codes in a dense cluster hit hot buckets in every partition. They probe each possible
        neighbour by its full code instead, so the work per code does not grow with cluster size.
        """
        thresholds, cost = allocate_thresholds(self._costs(codes))
        is_dense = cost > _PROBE_COST * _hamming_ball_size(CODE_BITS, self.max_distance)
        thresholds = [
            *np.where(is_dense, -1, thresholds),
            np.where(is_dense, self.max_distance, -1),
        ]
        for bits, code_thresholds in zip([*self.partitions, _ALL_BITS], thresholds):
            for threshold in np.unique(code_thresholds[code_thresholds >= 0]).tolist():
                query_codes = codes[code_thresholds == threshold]
                flip_masks = _build_flip_masks(bits, threshold)
                num_batches = math.ceil(
                    len(query_codes) * len(flip_masks) / _PROBES_PER_BATCH
                )
                for batch in np.array_split(query_codes, num_batches):
                    buckets = _compute_bucket_key(
                        (batch[:, None] ^ flip_masks).ravel(), bits
                    )
                    slice_counts = self._slices(buckets)
                    yield {
                        "bucket": np.repeat(buckets, slice_counts).view(np.int64),
                        "slice": arrays.concat_ranges(
                            np.zeros_like(slice_counts), slice_counts
                        ),
                        "code": np.repeat(
                            np.repeat(batch, len(flip_masks)), slice_counts
                        ).view(np.int64),
                    }

    def _slices(self, buckets: np.ndarray) -> np.ndarray:
        return self.crowded.counts_of(buckets) // self.bucket_rows + 1

    def _costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate costs, assuming a partition's bit chunks are independent."""
        num_levels = self.max_distance + 1
        distributions = iter(self.shares)
        costs = np.zeros((len(self.partitions), num_levels + 1, len(codes)))
        for cost, bits in zip(costs, self.partitions):
            pmf = np.eye(num_levels, 1)
            for chunk in _chunk_bits(bits):
                chunk_pmf = next(distributions)[:, _extract_bits(codes, chunk)]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * chunk_pmf[d::-1]).sum(axis=0)
                        for d in range(num_levels)
                    ]
                )
            bucket_sizes = self.crowded.counts_of(_compute_bucket_key(codes, bits))
            cost[1:] = np.maximum(self.count * np.cumsum(pmf, axis=0), bucket_sizes)
            cost[1:] += [
                [_PROBE_COST * _hamming_ball_size(len(bits), radius)]
                for radius in range(num_levels)
            ]
        return costs


def _partition_count(num_codes: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform codes; more codes favour fewer, wider ones."""

    def estimate_cost(num_partitions: int) -> float:
        width = CODE_BITS // num_partitions
        radii = ((max_distance - i) // num_partitions for i in range(num_partitions))
        num_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return (
            _PROBE_COST * (num_probes + num_partitions)
            + num_probes * num_codes / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _compute_bit_moments(block: pa.RecordBatch) -> np.ndarray:
    bits = (
        _extract_codes(block)[:, None] >> np.arange(CODE_BITS, dtype=np.uint64) & 1
    ).astype(np.float64)
    return np.append(len(bits), bits.T @ bits).astype(np.int64)


def _compute_histograms(
    codes: np.ndarray, partitions: list[BitPartition]
) -> np.ndarray:
    chunk_values = (
        _extract_bits(codes, chunk)
        for bits in partitions
        for chunk in _chunk_bits(bits)
    )
    return np.concatenate(
        [np.bincount(row, minlength=1 << _HISTOGRAM_BITS) for row in chunk_values]
    )


def _compute_distance_distribution(
    histograms: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the fraction of codes at each distance from a value, indexed [chunk, distance, value]."""
    values = np.arange(1 << _HISTOGRAM_BITS)
    distribution = np.zeros(
        (len(histograms) // len(values), max_distance + 1, len(values))
    )
    distribution[:, 0] = histograms.reshape(-1, len(values))
    for bit in range(_HISTOGRAM_BITS):
        distribution[:, 1:] += distribution[:, :-1, values ^ (1 << bit)]
    return distribution


def _extract_codes(block: pa.RecordBatch) -> np.ndarray:
    return block["code"].to_numpy().view(np.uint64)


def _chunk_bits(bits: BitPartition) -> list[BitPartition]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(codes: np.ndarray, bits: BitPartition) -> np.ndarray:
    return sum(
        (codes >> bit & 1) << position for position, bit in enumerate(bits)
    ).view(np.int64)


def _compute_bucket_key(codes: np.ndarray, bits: BitPartition) -> np.ndarray:
    mask = np.uint64(_build_bit_mask(bits))
    return avalanche(codes & mask) ^ mask


def _build_bit_mask(bits: BitPartition) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


@cache
def _build_flip_masks(bits: BitPartition, radius: int) -> np.ndarray:
    bit_subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.fromiter(map(_build_bit_mask, bit_subsets), np.uint64)

"""Summaries of a similarity join's edges: each node's degree and its union-find root.

A *tally* is an integer array with three rows: `node`, `root` and `links` (the degree). Tallies of
subgraphs merge in any order into the tally of the whole graph. Dense clusters therefore never
expand into pairs, and partial results for a block of nodes are aggregated before becoming rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyplate.llm import arrays, tasks
from tallyplate.llm.components import union_edges
from tallyplate.llm.tasks import Columns
from tallyplate.operators.planning import get_shuffle_partitions

PACKED_SCHEMA = "block bigint, tally binary"

_TALLY_FIELDS = ("node", "root", "links")

# Buffered tallies are merged once a task holds more than this many entries.
_HELD_ENTRIES = 1 << 18


class LinkCounter:
    """Accumulates degrees and connected components of `nodes`, weighted by their `copy_counts`."""

    def __init__(self, nodes: np.ndarray, copy_counts: np.ndarray):
        self._nodes = nodes
        self._copies = copy_counts.astype(np.float64)
        self._links = np.zeros(len(nodes))
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray, is_linked: np.ndarray) -> None:
        """Add the edges in a boolean adjacency matrix between two arrays of node indices."""
        if not is_linked.any():
            return
        row_mask = is_linked.any(axis=1)
        column_mask = is_linked.any(axis=0)
        left, right = left[row_mask], right[column_mask]
        is_linked = is_linked[row_mask].compress(column_mask, axis=1)
        weights = is_linked.astype(np.float64)
        self._links[left] += weights @ self._copies[right]
        self._links[right] += self._copies[left] @ weights

        # Unioning one neighbour per node connects most of a dense cluster, leaving few edges to check.
        roots = self._roots
        union_edges(roots, left, right[is_linked.argmax(axis=1)])
        union_edges(roots, left[is_linked.argmax(axis=0)], right)
        remaining_edges = np.flatnonzero(
            is_linked & (roots[left][:, None] != roots[right])
        )
        union_edges(
            roots,
            left[remaining_edges // len(right)],
            right[remaining_edges % len(right)],
        )

    def tally(self, positions: slice = slice(None)) -> np.ndarray:
        """Return the tally of the nodes at `positions` that have at least one edge."""
        roots = self._nodes[self._roots]
        degrees = self._links.astype(np.int64)
        entries = np.stack([self._nodes, roots, degrees])[:, positions]
        return entries[:, degrees[positions] > 0]


def aggregate_tallies(packed_df: DataFrame) -> DataFrame:
    """Aggregate per-block tallies in `PACKED_SCHEMA` into rows of `node`, `root` and `links`.

    Most nodes get a single row, but some get several, so callers must still sum `links` per node.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        tallies = (arrays.unpack(value.as_py()) for value in batch["tally"])
        return (dict(zip(_TALLY_FIELDS, total)) for total in iter_partial_sums(tallies))

    # Packed tallies are small but costly to process, so the partition count must not depend on size.
    partitioned_df = packed_df.repartition(
        get_shuffle_partitions(packed_df), "block"
    ).sortWithinPartitions("block")
    return tasks.map_blocks(
        partitioned_df,
        aggregate_batch,
        ", ".join(f"{name} bigint" for name in _TALLY_FIELDS),
    )


def iter_partial_sums(tallies: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge tallies in bounded memory, yielding a few partial aggregates with the same total."""
    buffer, num_entries = [], 0
    for tally in tallies:
        buffer.append(tally)
        num_entries += tally.shape[1]
        if num_entries > _HELD_ENTRIES:
            buffer = [_merge_tallies(buffer)]
            num_entries = buffer[0].shape[1]
            if num_entries > _HELD_ENTRIES // 2:
                yield buffer.pop()
                num_entries = 0
    if buffer:
        yield _merge_tallies(buffer)


def _merge_tallies(tallies: list[np.ndarray]) -> np.ndarray:
    """Merge into one entry per node or root. An id that appears only as a root gets degree zero."""
    entries = np.hstack(tallies)
    nodes, node_indices = arrays.distinct(entries[:2])
    roots = np.arange(len(nodes))
    union_edges(roots, *node_indices)
    return np.stack(
        [
            nodes,
            nodes[roots],
            arrays.sum_by_label(node_indices[0], entries[2], len(nodes)),
        ]
    )

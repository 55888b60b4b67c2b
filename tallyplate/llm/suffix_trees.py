"""Find duplicate windows of words with a sparse suffix tree.

Only suffixes that start at an *anchor* are indexed. A window's anchor is the start of its n-gram
of `depth` words with the lowest hash (a minimizer; Grabowski and Raniszewski, 2015). Equal windows
have their anchors at the same offset, so their suffixes share an ancestor at least `depth` deep.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyplate.llm import arrays
from tallyplate.llm.hashing import iter_ngram_hashes
from tallyplate.llm.words import Words

_POSITION_MASK = np.uint64((1 << 32) - 1)


class Anchors(NamedTuple):
    """Anchor word positions, the extent of their windows on each side, and their prefix hashes."""

    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray
    prefixes: list[np.ndarray]


def find_anchors(words: Words, window: int, depth: int) -> Anchors:
    """Find the anchors of all windows in all texts. Adjacent windows usually share an anchor."""
    prefix_hashes = list(iter_ngram_hashes(words.hashes(), depth))
    minimizers = prefix_hashes[-1] & ~_POSITION_MASK | np.arange(
        len(prefix_hashes[-1]), dtype=np.uint64
    )
    covered, ngrams_per_window = 1, window - depth + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    is_new_anchor = np.diff(anchors, prepend=-1) != 0
    positions = anchors[is_new_anchor]
    first_starts = starts[is_new_anchor]
    last_starts = starts[np.roll(is_new_anchor, -1)]
    extents = (positions - first_starts, last_starts + window - positions)
    return Anchors(positions, *extents, [hashes[positions] for hashes in prefix_hashes])


class CompactTrie:
    """A compacted trie, stored as its sorted leaves and their longest common prefix (LCP) array.

    Each leaf represents `lengths` symbols from its start position, read forwards or backwards.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        depths = np.arange(lengths.max(initial=0) + 1, dtype=np.int32)
        paths = symbols.take(starts[:, None] + step * depths, mode="clip") + 1
        paths[depths >= lengths[:, None]] = 0
        self._leaves = np.argsort(
            paths.view(f"S{paths.itemsize * len(depths)}").ravel()
        )
        paths = paths[self._leaves]
        self._forks = np.zeros(len(paths) + 1, np.int64)
        self._forks[1:-1] = ((paths[1:] != paths[:-1]) | (paths[1:] == 0)).argmax(
            axis=1
        )

    def parent_depths(self) -> np.ndarray:
        """Return the depth of each leaf's parent node."""
        return self._by_leaf(np.maximum(self._forks[:-1], self._forks[1:]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return an id for the shallowest node at least `depth` deep on the path to each leaf."""
        return self._by_leaf(np.cumsum(self._forks[:-1] < depth))

    def _by_leaf(self, sorted_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(sorted_values)
        values[self._leaves] = sorted_values
        return values


def group_equal_windows(
    symbols: np.ndarray,
    positions: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    is_required: np.ndarray,
    window: int,
    depth: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group equal windows into equivalence classes, for each offset of the anchor within a window.

    Yields the offset, the leaves that have a window at that offset, and each one's class id. Leaves
    below an internal node at least `depth` deep share a right-maximal repeat. A second trie, built
    on the preceding words in reverse, gives the repeat's extent to the left. Leaves with no such
    ancestor have no repeats and are skipped unless flagged in `is_required`.
    """
    suffix_trie = CompactTrie(symbols, positions, after, step=1)
    candidates = np.flatnonzero((suffix_trie.parent_depths() >= depth) | is_required)
    before = before[candidates]
    after = after[candidates]
    context_trie = CompactTrie(symbols, positions[candidates] - 1, before, step=-1)
    for offset in range(window - depth + 1):
        in_bounds = np.flatnonzero((before >= offset) & (after >= window - offset))
        right_nodes = suffix_trie.nodes_at(window - offset)[candidates[in_bounds]]
        left_nodes = context_trie.nodes_at(offset)[in_bounds]
        yield offset, candidates[in_bounds], np.unique(
            right_nodes * (len(candidates) + 1) + left_nodes, return_inverse=True
        )[1]

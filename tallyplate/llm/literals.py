"""Vectorized longest-prefix matching of literal strings at every offset in a block of texts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


class LiteralTrie:
    """A trie of byte strings. Edge i packs (node, byte) into one integer and leads to node i + 1."""

    def __init__(self, strings: Sequence[bytes]):
        edges, terminal_nodes = {}, []
        for string in strings:
            node = 0
            for byte in string:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._opens = np.array([byte in edges for byte in range(256)])
        self._numbers = np.full(len(edges) + 1, -1)
        self._numbers[terminal_nodes] = range(len(strings))

    def longest(
        self, data: np.ndarray, start_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the longest match at each matching offset as three rows: start, end, string id.

        `data` must end with a sentinel byte that occurs in none of the strings.
        """
        if self._edges.empty:
            return np.zeros((3, 0), np.int64)
        starts = np.flatnonzero(self._opens[data] & start_mask)
        ends = starts.copy()
        string_ids = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes << 8 | data[starts[active] + depth]) + 1
            )
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
            depth = depth + 1
            is_terminal = self._numbers[nodes] >= 0
            ends[active[is_terminal]] = starts[active[is_terminal]] + depth
            string_ids[active[is_terminal]] = self._numbers[nodes[is_terminal]]
        return np.stack([starts, ends, string_ids])[:, ends > starts]


def select_leftmost_matches(matches: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right. Input must be sorted by start."""
    starts, ends = matches[:2]
    is_selected = np.ones(len(starts), bool)
    next_indices = np.searchsorted(starts, ends)
    for index in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[index]:
            is_selected[index + 1 : next_indices[index]] = False
    return matches[:, is_selected]

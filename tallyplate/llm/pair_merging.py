"""Vectorized byte-pair encoding (BPE) of large batches of short words.

Words of equal length form a matrix. Each step applies the best merge to every word, which moves it
to the matrix for the next shorter length. Processing longest to shortest visits each matrix once.
"""

import heapq
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyplate.llm import arrays

# A candidate merge packs its rank, position and result into one integer, so the minimum is the best.
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_RESULT_MASK = (1 << _PLACE_SHIFT) - 1
_PLACE_MASK = 0xFF
_NO_MERGE = 1 << 62

# Longer words are too rare to benefit from batching, so they are merged individually.
_MAX_MATRIX_WORD_LENGTH = 96


class PairMerger:
    """Applies (left id, right id, rank, result id) merge rules, lowest rank first, then leftmost."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, ranks, results = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << _PLACE_SHIFT | right)
        self._merges = np.append(ranks << _RANK_SHIFT | results, _NO_MERGE)

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        to_symbols: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token list of each word, given a byte buffer and the words' start offsets.

        Words are deduplicated before merging. `to_symbols` maps each to its initial symbol list.
        """
        words = arrays.to_binary_array(
            np.append(starts, len(data)), data
        ).dictionary_encode()
        return self.merged(to_symbols(words.dictionary)).take(words.indices)

    def merged(self, words: pa.Array) -> pa.Array:
        """Merge each list of symbols until no rule applies."""
        symbols = words.flatten().to_numpy().copy()
        lengths = words.value_lengths().to_numpy().copy()
        starts = arrays.offsets(lengths)[:-1]
        ids_by_length = dict(
            arrays.group_indices(np.minimum(lengths, _MAX_MATRIX_WORD_LENGTH + 1))
        )
        for word_id in ids_by_length.pop(_MAX_MATRIX_WORD_LENGTH + 1, []):
            tokens = self._merge_one(
                symbols[starts[word_id] :][: lengths[word_id]].tolist()
            )
            symbols[starts[word_id] :][: len(tokens)], lengths[word_id] = tokens, len(
                tokens
            )

        pending = []
        for length in range(max(ids_by_length, default=0), 0, -1):
            positions = np.arange(length)[:, None]
            if length in ids_by_length:
                tokens = symbols[starts[ids_by_length[length]] + positions]
                pending.append(
                    (
                        ids_by_length[length],
                        tokens,
                        self._look_up(tokens[:-1], tokens[1:]),
                    )
                )
            if not pending:
                continue
            word_ids, tokens, merges = (
                np.concatenate(part, axis=-1) for part in zip(*pending)
            )
            best_merges = (merges | positions[:-1] << _PLACE_SHIFT).min(
                axis=0, initial=_NO_MERGE
            )
            done, active = np.flatnonzero(best_merges == _NO_MERGE), np.flatnonzero(
                best_merges < _NO_MERGE
            )
            symbols[starts[word_ids[done]] + positions], lengths[word_ids[done]] = (
                tokens[:, done],
                length,
            )
            active_state = (
                part.take(active, axis=-1) for part in (tokens, merges, best_merges)
            )
            pending = (
                [(word_ids[active], *self._step(*active_state))] if len(active) else []
            )
        return arrays.to_list_array(
            arrays.offsets(lengths), symbols[arrays.concat_ranges(starts, lengths)]
        )

    def _step(
        self, tokens: np.ndarray, merges: np.ndarray, best_merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per column. Only the two adjacent pairs are looked up again."""
        positions = best_merges >> _PLACE_SHIFT & _PLACE_MASK
        is_before = np.arange(len(merges))[:, None] < positions
        tokens = np.where(is_before, tokens[:-1], tokens[1:])
        merges = np.where(is_before[:-1], merges[:-1], merges[1:])
        width = len(positions)
        flat_tokens = tokens.ravel()
        merged_indices = positions * width + np.arange(width)
        flat_tokens[merged_indices] = best_merges & _RESULT_MASK
        pair_indices = np.append(
            merged_indices[positions > 0] - width,
            merged_indices[positions < len(merges)],
        )
        merges.ravel()[pair_indices] = self._look_up(
            flat_tokens[pair_indices], flat_tokens[pair_indices + width]
        )
        return tokens, merges

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << _PLACE_SHIFT | right
        return self._merges[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one word using a linked list and a heap of pairs. Removed tokens are set to -1."""
        tokens, heap = [*symbols, -1], []
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(tokens) + 1))

        def push_candidate(left: int, right: int) -> None:
            if merge := self._by_pair.get(pair := (tokens[left], tokens[right])):
                heapq.heappush(heap, (merge[0], left, pair, merge[1]))

        for position in range(len(symbols)):
            push_candidate(position, position + 1)
        while heap:
            _, left, pair, result = heapq.heappop(heap)
            if pair == (tokens[left], tokens[right := next_index[left]]):
                tokens[left], tokens[right] = result, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [token for token in tokens if token >= 0]

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            divmod(pair, 1 << _PLACE_SHIFT): divmod(merge, 1 << _RANK_SHIFT)
            for pair, merge in zip(self._pairs.tolist(), self._merges.tolist())
        }

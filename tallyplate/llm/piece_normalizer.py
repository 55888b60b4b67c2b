"""SentencePiece normalisation that tracks the source offset of every output byte.

A model's rules are compiled into a double-array trie. At each position the longest matching rule
is applied, and all its output is aligned to the first byte it consumed. User-defined pieces take
precedence over every rule and are left unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplate.llm import arrays, utf8
from tallyplate.llm.literals import LiteralTrie, select_leftmost_matches
from tallyplate.llm.words import SPACE

# Terminates each text in a block. It is never valid UTF-8, so no rule or piece can match across it.
END_MARKER = 0xFF

# SentencePiece's whitespace symbol. The same character in the input is treated as a space.
SPACE_MARK = "▁".encode()


class Normalized(NamedTuple):
    """Concatenated texts, each terminated by `END_MARKER`, and each byte's source text offset."""

    data: np.ndarray
    origins: np.ndarray

    def without(self, indices: np.ndarray) -> "Normalized":
        """Return the texts with the bytes at `indices` removed."""
        return (
            Normalized(*(np.delete(array, indices) for array in self))
            if len(indices)
            else self
        )


class CharacterMap:
    """Precompiled rules, laid out as the trie size, the trie, and null-terminated replacements.

    Each `protected` string maps to itself.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Decode each unit's bit fields according to the Darts-clone layout.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        pool = [
            compiled[trie_end:],
            *(text + b"\0" for text in ("�".encode(), *protected)),
        ]
        pool_offsets = arrays.offsets([len(part) for part in pool])
        self.for_malformed = int(pool_offsets[1])
        self._for_protected = pool_offsets[2:]
        self._protected = LiteralTrie(protected)
        self.replacements = np.frombuffer(b"".join(pool), np.uint8)
        self._zeros = np.flatnonzero(self.replacements == 0)

    def matches(self, data: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return leftmost non-overlapping matches as three rows: start, end, replacement offset."""
        protected_matches = self._protected.longest(data, start_mask)
        protected_matches[2] = self._for_protected[protected_matches[2]]
        candidates = np.hstack(
            [protected_matches, self._longest_rules(data, start_mask)]
        )
        return select_leftmost_matches(
            candidates[:, np.unique(candidates[0], return_index=True)[1]]
        )

    def sizes_of(self, replacement_offsets: np.ndarray) -> np.ndarray:
        """Return the byte length of the replacement at each offset."""
        return (
            self._zeros[np.searchsorted(self._zeros, replacement_offsets)]
            - replacement_offsets
        )

    def _longest_rules(self, data: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        if not len(self._labels):
            return np.zeros((3, 0), np.int64)
        starts = np.flatnonzero(start_mask)
        ends = starts.copy()
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active):
            next_bytes = data[starts[active] + depth]
            nodes = self._children[nodes] ^ next_bytes
            depth = depth + 1
            has_transition = (self._labels[nodes] == next_bytes) & (
                next_bytes != END_MARKER
            )
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            ends[active[is_terminal]] = starts[active[is_terminal]] + depth
            values[active[is_terminal]] = self._values[
                self._children[nodes[is_terminal]]
            ]
        return np.stack([starts, ends, values])[:, ends > starts]


@dataclass(frozen=True)
class Normalizer:
    """Applies a character map, optionally adding a prefix space and removing extra whitespace."""

    character_map: CharacterMap
    adds_space: bool
    trims_spaces: bool

    def normalize(self, texts: pa.Array) -> Normalized:
        """Normalise a block. Nulls are treated as empty, and each malformed byte becomes U+FFFD."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        has_prefix = (pc.binary_length(texts).to_numpy() > 0) & self.adds_space
        framed = pc.binary_join_element_wise(
            pc.if_else(has_prefix, b" ", b""), texts, bytes([END_MARKER]), b""
        )
        data, offsets = arrays.get_bytes_and_offsets(framed)
        text_starts = offsets[:-1] + has_prefix
        prefix_spaces = offsets[:-1][has_prefix]
        text_indices, byte_offsets = utf8.find_malformed_bytes(texts)
        malformed = text_starts[text_indices] + byte_offsets

        is_start = utf8.is_char_start(data)
        is_start[malformed] = True
        origins = np.maximum.accumulate(np.arange(len(data), dtype=np.int32) * is_start)
        origins -= np.repeat(text_starts.astype(np.int32), np.diff(offsets))
        origins[prefix_spaces], is_start[prefix_spaces], is_start[malformed] = (
            0,
            False,
            False,
        )

        char_map = self.character_map
        malformed_edits = (
            malformed,
            malformed + 1,
            np.full_like(malformed, char_map.for_malformed),
        )
        edits = np.hstack([char_map.matches(data, is_start), malformed_edits])
        text = Normalized(data, origins)
        if edits.size or self.trims_spaces:
            text = self._edited(text, prefix_spaces, *edits)
        if not self.trims_spaces:
            return _replace_marks_with_spaces(text)
        return _strip_trailing_spaces(_replace_marks_with_spaces(self._squeezed(text)))

    def _edited(
        self,
        text: Normalized,
        prefix_spaces: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        replacement_offsets: np.ndarray,
    ) -> Normalized:
        pool = np.append(text.data, self.character_map.replacements)
        source_offsets = np.arange(len(text.data))
        sizes = np.ones(len(text.data), np.int64)
        consumed = arrays.concat_ranges(starts + 1, ends - starts - 1)
        sizes[starts], sizes[consumed] = (
            self.character_map.sizes_of(replacement_offsets),
            0,
        )
        source_offsets[starts] = len(text.data) + replacement_offsets
        if self.trims_spaces:
            # Align the prefix space to the end of its text's leading whitespace.
            is_non_space = (sizes != 1) | (pool[source_offsets] != SPACE)
            is_non_space[consumed] = False
            non_spaces = np.flatnonzero(is_non_space)
            text.origins[prefix_spaces] = text.origins[
                non_spaces[np.searchsorted(non_spaces, prefix_spaces)]
            ]
        return Normalized(
            pool[arrays.concat_ranges(source_offsets, sizes)],
            np.repeat(text.origins, sizes),
        )

    def _squeezed(self, text: Normalized) -> Normalized:
        """Collapse each run of spaces to its first rule's output, or to the prefix space if leading."""
        starts, ends = _find_space_runs(text.data)
        spaces = arrays.concat_ranges(starts, ends - starts)
        run_start = np.repeat(starts, ends - starts)
        is_leading = text.data[run_start - 1] == END_MARKER
        is_prefix = (spaces == run_start) & self.adds_space
        keep_mask = np.where(
            is_leading, is_prefix, text.origins[spaces] == text.origins[run_start]
        )
        return text.without(spaces[~keep_mask])


def _replace_marks_with_spaces(text: Normalized) -> Normalized:
    mark_offsets = utf8.find_byte_sequence(text.data, SPACE_MARK)
    data = text.data.copy()
    data[mark_offsets] = SPACE
    return Normalized(data, text.origins).without(
        np.append(mark_offsets + 1, mark_offsets + 2)
    )


def _strip_trailing_spaces(text: Normalized) -> Normalized:
    runs = _find_space_runs(text.data)
    starts, ends = runs[:, text.data[runs[1]] == END_MARKER]
    text.origins[ends] = text.origins[starts]
    return text.without(arrays.concat_ranges(starts, ends - starts))


def _find_space_runs(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(data == SPACE, prepend=False)).reshape(-1, 2).T

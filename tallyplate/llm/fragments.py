"""Alignment of two tokenizations over a byte range, represented as a monoid element.

A range contains the tokens that end within it. A *shared boundary* is an offset at which a token
ends in both tokenizations. Tokens up to the first shared boundary form an open prefix, since their
group may have started in an earlier range. Closed groups follow, and tokens after the last shared
boundary form an open suffix. Merging adjacent fragments combines the left suffix and the right
prefix into one group, so the merge is associative.
"""

from typing import NamedTuple

import numpy as np

from tallyplate.llm import arrays


class Tokens(NamedTuple):
    """Consecutive token ids from one tokenization, with their end byte offsets."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def laid_out(cls, ids: np.ndarray, token_sizes: np.ndarray) -> "Tokens":
        """Build a contiguous token sequence starting at offset 0."""
        return cls(ids, np.cumsum(token_sizes[ids], dtype=np.int64))

    def ending_in(self, start: int, end: int) -> "Tokens":
        """Return the tokens whose last byte lies in the half-open range [start, end)."""
        selection = slice(*np.searchsorted(self.ends, [start, end], side="right"))
        return Tokens(self.ids[selection], self.ends[selection])


class Fragment(NamedTuple):
    """Token ids of both tokenizations, split into segments at their shared boundaries.

    `sizes` has one row per tokenization, holding the token count of each segment. The first segment
    is the open prefix, the last is the open suffix, and those in between are the closed groups.
    A range with no shared boundary has a single segment, which is open at both ends.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> "Fragment":
        """Build a fragment from the tokens that end within a range."""
        end_flags = _mark_token_ends(a, b)
        boundaries = (
            np.flatnonzero(end_flags[tokens.ends] == _BOTH) + 1 for tokens in (a, b)
        )
        sizes = [
            np.diff(indices, prepend=0, append=len(tokens.ids))
            for indices, tokens in zip(boundaries, (a, b))
        ]
        return cls(a.ids, b.ids, np.array(sizes, np.int32))

    def then(self, other: "Fragment") -> "Fragment":
        """Merge this fragment with the fragment of the next range."""
        suffix = self.sizes[:, -1:]
        prefix = other.sizes[:, :1]
        sizes = np.hstack([self.sizes[:, :-1], suffix + prefix, other.sizes[:, 1:]])
        a_ids = np.append(self.a_ids, other.a_ids)
        b_ids = np.append(self.b_ids, other.b_ids)
        return Fragment(a_ids, b_ids, sizes)

    @property
    def group_sizes(self) -> np.ndarray:
        """Group sizes for a complete text, whose prefix is closed and whose suffix is empty."""
        return self.sizes[:, :-1]

    def packed(self) -> bytes:
        """Serialize the fragment to the compressed format used for shuffles and storage."""
        values = np.concatenate(
            [self.sizes.shape[1:], self.sizes.ravel(), self.a_ids, self.b_ids]
        )
        return arrays.pack(values.astype(np.min_scalar_type(values.max())))

    @classmethod
    def unpacked(cls, payload: bytes) -> "Fragment":
        """Deserialize a fragment from the output of `packed`."""
        values = arrays.unpack(payload).astype(np.int32)
        ids_start = 1 + 2 * int(values[0])
        sizes = values[1:ids_start].reshape(2, -1)
        ids = values[ids_start:]
        a_count = sizes[0].sum()
        return cls(ids[:a_count], ids[a_count:], sizes)


# The fragment of an empty range, which is the identity element for merging.
EMPTY_FRAGMENT = Fragment(
    np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros((2, 1), np.int32)
)

_A, _B, _BOTH = 1, 2, 3


def find_overlapping_tokens(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all overlapping token pairs in two tokenizations of the same bytes.

    Each span between consecutive token ends, from either tokenization, belongs to exactly one pair.
    """
    end_flags = _mark_token_ends(a, b)
    end_flags = end_flags.take(np.flatnonzero(end_flags > 0))
    return arrays.offsets(end_flags != _B)[:-1], arrays.offsets(end_flags != _A)[:-1]


def _mark_token_ends(a: Tokens, b: Tokens) -> np.ndarray:
    end_flags = np.zeros(max([0, *a.ends[-1:], *b.ends[-1:]]) + 1, np.uint8)
    end_flags[a.ends] = _A
    end_flags[b.ends] |= _B
    return end_flags

"""Word tokenization for a batch of texts, backed by arrays rather than Python strings."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplate.llm.hashing import xxh64

SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one UTF-8 buffer, each followed by a single space.

    Word `i` starts at byte `edges[i]`, and text `j` at word `bounds[j]`. Both offset arrays have
    an extra final entry that marks the end.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace without normalizing. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        raw_bytes = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        keep_mask = is_word_byte(raw_bytes)
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        delimited = raw_bytes.copy()
        delimited[word_ends] = SPACE
        return cls.of_spaced(delimited[keep_mask], np.searchsorted(word_ends, offsets))

    @classmethod
    def folded(cls, texts: pa.Array, categories: str = "LMN") -> "Words":
        """Split into lowercased, NFC-normalized runs of characters in the Unicode `categories`."""
        table = _build_normalization_table(categories)
        return cls.split(
            pa.array(
                [_normalize_text(text, table) for text in to_python_strings(texts)],
                pa.string(),
            )
        )

    @classmethod
    def of_spaced(cls, data: np.ndarray, bounds: np.ndarray) -> "Words":
        """Build from a buffer in which each word is already followed by a single space."""
        return cls(data, np.append(0, np.flatnonzero(data == SPACE) + 1), bounds)

    def __len__(self) -> int:
        return len(self.edges) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return xxh64(self.data, self.edges[:-1], self.edges[1:] - 1)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning indices and unique words with trailing spaces."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or U+0009 to U+000D)."""
    return (data != SPACE) & (data - np.uint8(9) > 4)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _normalize_text(text: str, table: np.ndarray) -> str:
    code_points = np.frombuffer(
        unicodedata.normalize("NFC", text).encode("utf-32-le"), np.uint32
    )
    return table.take(code_points).tobytes().decode("utf-32-le")


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    """Map each code point to its lowercase form if it is in `categories`, otherwise to a space."""
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(normalized, np.uint32)

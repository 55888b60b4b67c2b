"""Vectorized 64-bit hashing of byte ranges and word sequences."""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, xxhash64

SEED = 42

# The five XXH64 prime constants.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 processes inputs of at least this length in stripes. They are rare, so are hashed one by one.
_STRIPE_BYTES = 32

_WORDS_PER_SALT = 1024


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash string to use as a join key for a long value. Null has its own digest."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), value)) for seed in range(2)))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range, bit-identical to Spark's `xxhash64`."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    length_order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(
        np.split(length_order, np.cumsum(np.bincount(lengths))[:-1])
    ):
        if length == _STRIPE_BYTES:
            view, ranges = memoryview(data), zip(
                starts[indices].tolist(), ends[indices].tolist()
            )
            hashes[indices] = [
                xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in ranges
            ]
        elif len(indices):
            hashes[indices] = _hash_short(data, starts[indices], length)
    return hashes


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the item appended to that sequence."""
    return _rotate_left(hashes * _P1, 31) + next_hashes


def iter_ngram_hashes(hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every start position, for each n from 1 to `max_length`."""
    ngram_hashes = hashes
    yield ngram_hashes
    for length in range(1, max_length):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], hashes[length:])
        yield ngram_hashes


def avalanche(values: np.ndarray) -> np.ndarray:
    """Mix each 64-bit integer so that every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def compute_salt(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a deterministic salt for splitting hot keys, which also varies within a long text."""
    return avalanche(
        avalanche(doc_ids) + (positions // _WORDS_PER_SALT).astype(np.uint64)
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard by splitting the hash space into `num_shards` equal ranges."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _hash_short(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    state = np.full(len(starts), _P5 + np.uint64(SEED + length))
    for offset in range(0, length - 7, 8):
        lane = (
            _rotate_left(_read_little_endian(data, starts, offset, 8) * _P2, 31) * _P1
        )
        state = _rotate_left(state ^ lane, 27) * _P1 + _P4
    if length & 4:
        state = (
            _rotate_left(
                state ^ _read_little_endian(data, starts, length & ~7, 4) * _P1, 23
            )
            * _P2
            + _P3
        )
    for offset in range(length & ~3, length):
        state = (
            _rotate_left(state ^ _read_little_endian(data, starts, offset, 1) * _P5, 11)
            * _P1
        )
    return avalanche(state)


def _read_little_endian(
    data: np.ndarray, starts: np.ndarray, offset: int, width: int
) -> np.ndarray:
    """Read a little-endian integer of `width` bytes at `offset` from each start position."""
    strided_view = np.ndarray(
        len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
    )
    return strided_view[starts].astype(np.uint64, copy=False)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))

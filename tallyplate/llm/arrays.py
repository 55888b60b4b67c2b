"""NumPy and Arrow helpers shared by several operators' executor-side code."""

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()

# Packed array header: dtype, delta-encoding flag and row count (0 for a 1-D array).
_HEADER = struct.Struct("<3s?H")


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    output_offsets = offsets(sizes)
    return np.arange(output_offsets[-1]) + np.repeat(
        starts - output_offsets[:-1], sizes
    )


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative integer label with its indices, in their original order."""
    downcast_labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast_labels, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(downcast_labels[order])) + 1):
        if len(indices):
            yield int(downcast_labels[indices[0]]), indices


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit integers in ascending order.

    When a value and its index fit in one 64-bit key, sorting the keys is faster than `np.argsort`.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    sort_keys = values << index_bits | np.arange(len(values))
    sort_keys.sort()
    return sort_keys & (1 << index_bits) - 1


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each non-negative integer, and a representative index per rank."""
    value_range = int(values.max(initial=-1)) + 1
    if value_range <= 2 * len(values):
        index_by_value = np.full(value_range, -1)
        index_by_value[values] = np.arange(len(values))
        return (np.cumsum(index_by_value >= 0) - 1)[values], index_by_value[
            index_by_value >= 0
        ]
    order = stable_argsort(values)
    ranks = np.empty(len(values), np.int64)
    is_first = np.diff(values[order], prepend=-1) != 0
    ranks[order] = np.cumsum(is_first) - 1
    return ranks, order[is_first]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, deduplicating before the sort."""
    codes, uniques = pd.factorize(values.ravel())
    order = np.argsort(uniques)
    ranks = np.empty(len(uniques), np.int64)
    ranks[order] = np.arange(len(order))
    return uniques[order], ranks[codes].reshape(values.shape)


def sum_by_label(labels: np.ndarray, values: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the values for each label below `num_labels`, row by row for 2-D input."""
    if values.ndim > 1:
        return np.array(
            [sum_by_label(labels, row, num_labels) for row in values]
        ).reshape(len(values), num_labels)
    totals = np.bincount(labels, values, num_labels)
    return totals.astype(
        np.float64 if values.dtype.kind == "f" else np.int64, copy=False
    )


def merge_spans(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per label, sorted by label and start."""
    order = np.lexsort((starts, labels))
    labels = labels[order]
    starts = starts[order]
    ends = ends[order]
    # Shift each label's spans past the previous label's, so one running maximum covers all labels.
    shift = np.cumsum(np.diff(labels, prepend=labels[:1]) != 0) * (
        ends.max(initial=0) + 1
    )
    max_end = np.maximum.accumulate(ends + shift)
    is_new_span = starts + shift > np.append(-1, max_end)[:-1]
    return (
        labels[is_new_span],
        starts[is_new_span],
        (max_end - shift)[np.roll(is_new_span, -1)],
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from row offsets and a byte buffer."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of an Arrow string or binary array that has no nulls."""
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(values: np.ndarray) -> bytes:
    """Serialize a 1-D or 2-D numeric array to compressed bytes.

    Bytes are grouped by significance (byte shuffling), so unused high bytes compress away.
    Arrays of 64-bit integers that rarely decrease are delta-encoded.
    """
    num_rows = len(values) if values.ndim > 1 else 0
    values = values.flatten()
    is_64bit_int = values.dtype in (np.int64, np.uint64)
    is_delta_encoded = (
        is_64bit_int and np.count_nonzero(values[1:] < values[:-1]) <= len(values) // 64
    )
    if is_delta_encoded:
        values[1:] -= values[:-1]
    if values.dtype.kind == "i":
        signed_bound = min(~values.max(initial=0), values.min(initial=0))
        values = values.astype(np.min_scalar_type(signed_bound))
    byte_planes = values.reshape(-1, 1).view(np.uint8).T.ravel()
    return _HEADER.pack(
        values.dtype.str.encode(), is_delta_encoded, num_rows
    ) + _COMPRESSOR.compress(byte_planes)


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize an array written by `pack`, widening signed integers to 64 bits."""
    dtype, is_delta_encoded, num_rows = _HEADER.unpack_from(packed)
    dtype = np.dtype(dtype.decode())
    byte_planes = np.frombuffer(
        _DECOMPRESSOR.decompress(packed[_HEADER.size :]), np.uint8
    )
    values = (
        np.stack(byte_planes.reshape(dtype.itemsize, -1), axis=1).view(dtype).ravel()
    )
    values = values.astype(np.int64) if dtype.kind == "i" else values
    values = np.cumsum(values) if is_delta_encoded else values
    return values.reshape(num_rows, -1) if num_rows else values

"""Utilities for UTF-8 byte arrays. Spark strings are not guaranteed to be valid UTF-8."""

import numpy as np
import pyarrow as pa

# `surrogateescape` decodes each malformed byte to one of these, which valid UTF-8 never encodes.
_SURROGATE_ESCAPES = range(0xDC80, 0xDD00)
_SURROGATE_TO_REPLACEMENT = dict.fromkeys(_SURROGATE_ESCAPES, "�")


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not UTF-8 continuation bytes."""
    return data & 0xC0 != 0x80


def decode_code_points(data: np.ndarray | bytes) -> np.ndarray:
    """Decode UTF-8 to code points, mapping each malformed byte to a surrogate."""
    text = bytes(data).decode(errors="surrogateescape")
    return np.frombuffer(text.encode("utf-32-le", errors="surrogatepass"), np.int32)


def find_byte_sequence(
    data: np.ndarray, pattern: bytes, candidates: np.ndarray | None = None
) -> np.ndarray:
    """Return the positions where `pattern` starts, checking only `candidates` if given."""
    positions = np.flatnonzero(data == pattern[0]) if candidates is None else candidates
    positions = positions[positions + len(pattern) <= len(data)]
    for offset, byte in enumerate(pattern):
        positions = positions[data[positions + offset] == byte]
    return positions


def find_malformed_bytes(texts: pa.Array) -> np.ndarray:
    """Return a two-row array with each malformed byte's text index and offset within that text."""
    locations = [np.zeros((2, 0), np.int64)]
    for text_index, text in enumerate(
        [] if _is_valid_utf8(texts) else texts.to_pylist()
    ):
        code_points = decode_code_points(text or b"")
        is_malformed = (code_points >= _SURROGATE_ESCAPES.start) & (
            code_points < _SURROGATE_ESCAPES.stop
        )
        byte_widths = np.where(
            is_malformed, 1, np.digitize(code_points, [0, 0x80, 0x800, 0x10000])
        )
        offsets = np.cumsum(byte_widths)[is_malformed] - 1
        locations.append(np.stack([np.full_like(offsets, text_index), offsets]))
    return np.hstack(locations)


def replace_malformed_bytes(texts: pa.Array) -> pa.Array:
    """Convert binary values to strings, replacing each malformed byte with U+FFFD."""
    if _is_valid_utf8(texts):
        return texts.view(pa.string())
    decoded = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
    return pa.array(
        [text.translate(_SURROGATE_TO_REPLACEMENT) for text in decoded], pa.string()
    )


def _is_valid_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True

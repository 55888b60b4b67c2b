"""SentencePiece encoding with byte offsets into the original text for each piece.

Normalisation records the source offset of every byte. The pieces cover the normalised text without
gaps or overlaps, so looking up their boundaries in that mapping gives their original spans.
"""

import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyplate.llm import arrays, tasks, utf8
from tallyplate.llm.literals import LiteralTrie, select_leftmost_matches
from tallyplate.llm.pair_merging import PairMerger
from tallyplate.llm.piece_normalizer import (
    END_MARKER,
    SPACE_MARK,
    CharacterMap,
    Normalizer,
)
from tallyplate.llm.tasks import Columns
from tallyplate.llm.words import SPACE

# Protobuf field numbers of the model, piece, trainer spec and normaliser spec messages, in order.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_NAME, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_MARKS_SPACES = 5

# Protobuf enum values for the model type and piece types.
_BPE_MODEL_TYPE = 2
_PIECE_TYPES = _NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


class PieceModel:
    """A SentencePiece BPE model loaded from a file. Other model types are rejected.

    User-defined pieces, such as chat turn markers, are never normalised, split or merged.
    Out-of-vocabulary characters use byte fallback if the model has byte pieces. Otherwise, each
    run of them becomes a single unknown piece.

    `token_bytes` holds each id's surface form, with spaces unescaped, and `token_sizes` its length.
    """

    def __init__(self, path: str):
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        piece_types = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        self._whole_ids = np.flatnonzero(piece_types == _USER_DEFINED).astype(np.int32)
        user_defined_pieces = [pieces[token][_NAME] for token in self._whole_ids]
        requirements = {
            "be of the BPE kind": trainer_spec.get(_ALGORITHM) == _BPE_MODEL_TYPE,
            "mark its spaces": normalizer_spec.get(_MARKS_SPACES, True),
            "mark them in user-defined pieces too": not any(
                b" " in name for name in user_defined_pieces
            ),
            "put spaces before words": not trainer_spec.get(_SPACE_AS_SUFFIX),
            "have no rules for decoding": not denormalizer_spec.get(_CHARACTER_MAP),
            "have no unused pieces": {*piece_types} <= {*_PIECE_TYPES},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} must {' and '.join(unmet)}")

        flags = (
            bool(normalizer_spec.get(flag, True))
            for flag in (_ADDS_SPACE, _TRIMS_SPACES)
        )
        character_map = CharacterMap(
            normalizer_spec.get(_CHARACTER_MAP, b""), user_defined_pieces
        )
        self.normalizer = Normalizer(character_map, *flags)
        unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _get_surface_form(piece[_NAME], piece_type, unknown_surface)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.token_bytes = pa.array(surfaces, pa.binary())
        self.token_sizes = pc.binary_length(self.token_bytes).to_numpy()
        is_text = np.isin(piece_types, [_NORMAL, _USER_DEFINED])
        self._opens_word = is_text & [surface[:1] == b" " for surface in surfaces]
        self._wholes = LiteralTrie([surfaces[token] for token in self._whole_ids])
        self._may_join = _build_byte_adjacency(
            [surfaces[token] for token in np.flatnonzero(is_text)]
        )

        # Without byte pieces, bytes get temporary ids beyond the vocabulary until merging is done.
        byte_piece_ids = sorted(
            np.flatnonzero(piece_types == _BYTE), key=surfaces.__getitem__
        )
        self._byte_ids = np.array(
            byte_piece_ids or range(len(pieces), len(pieces) + 256)
        )
        self._symbol_sizes = np.append(self.token_sizes, np.ones(256, np.int32))
        self._unknown_id = (
            None if byte_piece_ids else int(np.argmax(piece_types == _UNKNOWN))
        )

        piece_to_id = {
            surfaces[token].decode(): token
            for token in np.flatnonzero(piece_types == _NORMAL)
        }
        if not {*"".join(piece_to_id)} <= {
            surfaces[token].decode() for token in np.flatnonzero(is_text)
        }:
            raise ValueError(
                f"{path} has pieces with characters that are no pieces themselves"
            )
        code_point_to_id = {
            ord(name): token for name, token in piece_to_id.items() if len(name) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        ranks = np.unique(
            [-piece.get(_SCORE, 0.0) for piece in pieces], return_inverse=True
        )[1]
        self._merger = PairMerger(
            (piece_to_id[name[:split]], piece_to_id[name[split:]], ranks[token], token)
            for name, token in piece_to_id.items()
            for split in range(1, len(name))
            if name[:split] in piece_to_id and name[split:] in piece_to_id
        )

    @property
    def restarts_at_words(self) -> bool:
        """Whether splitting a text at a space between two words leaves its encoding unchanged."""
        can_precede_space = self._may_join.reshape(256, 256)[:, SPACE]
        return (
            self.normalizer.adds_space and not np.delete(can_precede_space, SPACE).any()
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Encode each text into lists of piece `ids` and their `starts` and `ends` byte offsets."""
        data, source_offsets = self.normalizer.normalize(texts)
        merged = self._merger.encode(data, self._stretches(data), self._first_symbols)
        tokens = merged.flatten().to_numpy()
        starts = source_offsets[arrays.offsets(self._symbol_sizes[tokens])[:-1]]
        if self._unknown_id is not None:
            is_unknown = (tokens >= len(self.token_sizes)) & (
                tokens != self._byte_ids[END_MARKER]
            )
            keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
            tokens = np.where(is_unknown, self._unknown_id, tokens)[keep_mask]
            starts = starts[keep_mask]
        is_piece = tokens != self._byte_ids[END_MARKER]
        list_offsets = np.append(0, np.flatnonzero(~is_piece) - np.arange(len(texts)))
        columns = {"ids": tokens, "starts": starts, "ends": np.roll(starts, -1)}
        return {
            name: arrays.to_list_array(list_offsets, values[is_piece])
            for name, values in columns.items()
        }

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, removing the prefix space added by encoding."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        has_output = (tokens >= 0) & (tokens < len(self.token_sizes))
        has_output &= self.token_sizes.take(tokens, mode="clip") > 0
        input_offsets = arrays.offsets(ids.value_lengths().fill_null(0).to_numpy())
        skipped = np.flatnonzero(~has_output)
        tokens = tokens[has_output]
        list_offsets = input_offsets - np.searchsorted(skipped, input_offsets)
        data, byte_offsets = arrays.get_bytes_and_offsets(self.token_bytes.take(tokens))
        # Bytes on either side of a skipped id must not combine into one character.
        breaks = np.union1d(list_offsets, skipped - np.arange(len(skipped)))
        data, byte_offsets = arrays.get_bytes_and_offsets(
            utf8.replace_malformed_bytes(
                arrays.to_binary_array(byte_offsets[breaks], data)
            )
        )
        byte_offsets = byte_offsets[np.searchsorted(breaks, list_offsets)]
        leading_spaces = self._opening_spaces(tokens, list_offsets)
        data = np.delete(data, arrays.concat_ranges(byte_offsets[:-1], leading_spaces))
        return arrays.to_binary_array(
            byte_offsets - arrays.offsets(leading_spaces), data
        ).view(pa.string())

    def _stretches(self, data: np.ndarray) -> np.ndarray:
        """Return the starts of independently merged segments. Each user-defined piece is a segment."""
        # No merge can span two bytes that are never adjacent within a piece.
        is_start = ~self._may_join[_pack_byte_pairs(np.roll(data, 1), data)]
        starts, ends, _ = select_leftmost_matches(self._wholes.longest(data))
        is_start[arrays.concat_ranges(starts, ends - starts)] = False
        is_start[starts] = is_start[ends] = True
        return np.flatnonzero(is_start)

    def _first_symbols(self, segments: pa.Array) -> pa.Array:
        """Return each segment's matching user-defined piece, or else its character symbols."""
        match_indices = pc.index_in(segments, self.token_bytes.take(self._whole_ids))
        user_defined_symbols = arrays.to_list_array(
            np.arange(len(self._whole_ids) + 1), self._whole_ids
        )
        symbols = self._character_symbols(segments)
        has_no_matches = match_indices.null_count == len(match_indices)
        return (
            symbols
            if has_no_matches
            else pc.coalesce(user_defined_symbols.take(match_indices), symbols)
        )

    def _character_symbols(self, segments: pa.Array) -> pa.Array:
        """Map each character to its piece id, falling back to byte ids if it has none."""
        data, byte_offsets = arrays.get_bytes_and_offsets(segments)
        starts = np.flatnonzero(utf8.is_char_start(data))
        code_points = utf8.decode_code_points(
            np.where(data == END_MARKER, np.uint8(0), data)
        )
        char_ids = np.where(
            data[starts] == END_MARKER,
            -1,
            self._character_ids.take(code_points, mode="clip"),
        )
        is_symbol = np.repeat(char_ids < 0, np.diff(starts, append=len(data)))
        symbols = self._byte_ids.astype(np.int32)[data]
        known_starts = starts[char_ids >= 0]
        symbols[known_starts], is_symbol[known_starts] = char_ids[char_ids >= 0], True
        return arrays.to_list_array(
            arrays.offsets(is_symbol)[byte_offsets], symbols[is_symbol]
        )

    def _opening_spaces(
        self, tokens: np.ndarray, list_offsets: np.ndarray
    ) -> np.ndarray:
        """Count the leading spaces to strip from each text.

        This is at most one, unless the model trims spaces. In that case, one is stripped from each
        leading piece until a piece produces output.
        """
        counts = np.zeros(len(list_offsets) - 1, np.int64)
        adds_space = self.normalizer.adds_space
        trims_spaces = self.normalizer.trims_spaces
        pending = np.arange(len(counts) if adds_space or trims_spaces else 0)
        while len(
            pending := pending[
                list_offsets[pending] + counts[pending] < list_offsets[pending + 1]
            ]
        ):
            next_tokens = tokens[list_offsets[pending] + counts[pending]]
            counts[pending] += self._opens_word[next_tokens]
            pending = pending[
                self._opens_word[next_tokens]
                & (self.token_sizes[next_tokens] == 1)
                & trims_spaces
            ]
        return counts


def encode(
    documents: DataFrame, model: PieceModel, decode_again: bool = False
) -> DataFrame:
    """Encode each text into piece `ids` and byte spans, optionally adding the `decoded` text.

    The ids match those of the `sentencepiece` library, without BOS and EOS tokens. Piece i covers
    the UTF-8 byte range [`starts[i]`, `ends[i]`) of the original text. When one character becomes
    several pieces, the last gets its span and the others get empty spans, as does the prefix space.
    Null or empty texts have no pieces, and malformed bytes are encoded as U+FFFD. Texts are never
    truncated, duplicate rows are each encoded, and empty input returns no rows. No shuffle is
    required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> Columns:
        encoded = broadcast_model.value.encode(texts)
        return encoded | {
            "decoded": (
                broadcast_model.value.decode(encoded["ids"]) if decode_again else None
            )
        }

    schema = f"{_ENCODED_SCHEMA}, decoded string" if decode_again else _ENCODED_SCHEMA
    return tasks.map_documents(documents, encode_batch, schema)


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` as the `sentencepiece` library would, returning `doc_id` and `decoded`.

    A null list is treated as empty. Null and out-of-range ids are skipped, as are BOS and EOS
    tokens. Each byte piece that is not part of a valid character becomes U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": broadcast_model.value.decode(ids)}

    decoded = tasks.make_text_udf(
        encoded_df.sparkSession, decode_batch, "decoded string"
    )(col("ids"))
    return encoded_df.select("doc_id", decoded["decoded"].alias("decoded"))


def _get_surface_form(name: bytes, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(name.strip(b"<>"), 16)])
    return {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(
        piece_type, name.replace(SPACE_MARK, b" ")
    )


def _build_byte_adjacency(pieces: list[bytes]) -> np.ndarray:
    """Flag the byte pairs that can occur in a character or piece, indexed by `_pack_byte_pairs`."""
    adjacent = np.tile(~utf8.is_char_start(np.arange(256)), 256)
    data = np.frombuffer(bytes([END_MARKER]).join(pieces), np.uint8)
    adjacent[
        _pack_byte_pairs(data[:-1], data[1:])[
            (data[:-1] != END_MARKER) & (data[1:] != END_MARKER)
        ]
    ] = True
    return adjacent


def _pack_byte_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint16) << 8 | second


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        elif tag & 7 == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif tag & 7 == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("the file is not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, offset = message[start] & 0x7F, start
    while message[offset] & 0x80:
        offset += 1
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
    return value, offset + 1

"""Encode text to token IDs and decode it back, using a word-level BPE vocabulary."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyplate.llm import arrays, tasks
from tallyplate.llm.bpe_trie import TrieEncoder
from tallyplate.llm.tasks import Columns
from tallyplate.llm.words import Words, to_python_strings

# Normalizers that a vocabulary file must declare, in addition to its own word pattern.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# These characters are stable across Unicode versions: none is whitespace or changes under NFC.
_PLAIN_WORD_PATTERN = "^[!-~¡-ɏ]+ $"

# Never occurs inside a word, so it can terminate a segment's words and prefix special tokens.
_SEPARATOR = " "

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHED_WORDS = 600_000


class Vocabulary:
    """A lowercasing byte-level BPE vocabulary with end-of-word suffixes, from a `tokenizers` file.

    The tokenizer drops whitespace, so each whitespace-delimited segment can be encoded separately.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix")
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if not suffix or config["decoder"] or normalizers != _NORMALIZERS:
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_gap = regex.compile(f"{_SEPARATOR}|{word_pattern}")
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '$.'})"
        )
        initial_cache = {_SEPARATOR: []} | {
            _SEPARATOR + token: [token_id] for token, token_id in self._specials.items()
        }
        self._known_words = pa.array([*initial_cache])
        self._known_ids = pa.array([*initial_cache.values()], _TOKEN_IDS_TYPE)
        base_tokens = [
            char + ending for ending in ("", suffix) for char in build_byte_alphabet()
        ]
        alphabet = {
            chr(symbol): vocab[token] for symbol, token in enumerate(base_tokens)
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._encoder = TrieEncoder(
            alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        segments = Words.split(texts)
        segment_indices, unique_segments = segments.distinct()
        words, order = self._words(unique_segments)
        ids = self._ids_of(words.dictionary).take(words.indices)
        separator_indices = np.flatnonzero(
            words.indices.to_numpy() == words.dictionary.index(_SEPARATOR).as_py()
        )
        ids_by_segment = _concat_lists(ids, np.append(0, separator_indices + 1))
        return _concat_lists(
            ids_by_segment.take(np.argsort(order)[segment_indices]), segments.bounds
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to space-separated token strings, skipping unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._names)))
        )
        list_offsets = arrays.offsets(ids.value_lengths().fill_null(0).to_numpy())
        bounds = arrays.offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets
        ]
        return pc.binary_join(arrays.to_list_array(bounds, tokens.drop_null()), " ")

    def _words(self, segments: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the segments' words, with a separator after each segment, and the segment order."""
        text = segments.view(pa.large_string())
        has_special = pc.match_substring_regex(text, self._special.pattern)
        is_plain = pc.and_not(
            pc.match_substring_regex(text, _PLAIN_WORD_PATTERN), has_special
        )
        words = self._word_or_gap.findall(
            "".join(text.filter(is_plain).to_pylist()).lower()
        )
        for segment in to_python_strings(segments.filter(pc.invert(is_plain))):
            for part in self._special.split(segment):
                words += (
                    [_SEPARATOR + part]
                    if part in self._specials
                    else self._unusual_words(part)
                )
            words.append(_SEPARATOR)
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.array(words, pa.string()).dictionary_encode(), order

    def _unusual_words(self, text: str) -> list[str]:
        """Normalize and split with `tokenizers`, since the file relies on its exact Unicode tables."""
        normalized = self._normalizer.normalize_str(text)
        return [
            normalized[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token IDs, encoding only the words missing from this worker's cache."""
        cache_indices = (
            pc.index_in(unique_words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        symbol_strings = list(map(_word_to_symbols, uncached_words.to_pylist()))
        encoded = self._encoder.encode_all(symbol_strings)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(map(encoded.get, symbol_strings), _TOKEN_IDS_TYPE),
            ]
        )
        if len(ids) <= _MAX_CACHED_WORDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Encode each document as token `ids`, also returning `decoded` if `decode_again` is set.

    The IDs match those of the `tokenizers` library with `add_special_tokens=False`, so a special
    token's string within a text is encoded as that token. Null and empty texts produce no IDs.
    Every row is encoded in full, including duplicates, and empty input returns no rows.
    """
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = vocabulary_bc.value.encode(texts)
        return {
            "ids": ids,
            "decoded": vocabulary_bc.value.decode(ids) if decode_again else None,
        }

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return tasks.map_documents(documents, encode_batch, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column as the `tokenizers` library would, returning `doc_id` and `decoded`.

    Special tokens and end-of-word suffixes are preserved. Null is treated as an empty list.
    """
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> list[Columns]:
        return [
            {
                "doc_id": batch["doc_id"],
                "decoded": vocabulary_bc.value.decode(batch["ids"]),
            }
        ]

    ids_df = encoded_df.select(col("doc_id").cast("bigint"), "ids")
    return tasks.map_blocks(ids_df, decode_batch, "doc_id bigint, decoded string")


def _word_to_symbols(word: str) -> str:
    """Map each byte of a word to a character, adding 256 to the last to mark the end of the word."""
    word_bytes = word.encode()
    return word_bytes[:-1].decode("latin-1") + chr(256 + word_bytes[-1])


def _concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    return arrays.to_list_array(lists.offsets.to_numpy()[bounds], lists.values)


def build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    byte_chars = (chr(byte) for byte in range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    ]

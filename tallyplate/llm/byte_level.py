"""Byte-level BPE tokenization that preserves every byte of the text, including whitespace."""

import json
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyplate.llm import arrays, utf8
from tallyplate.llm.bpe import build_byte_alphabet
from tallyplate.llm.pair_merging import PairMerger
from tallyplate.llm.words import SPACE

# A word is a run of one character class with an optional leading space, or one of these contractions.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_UNSEEN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}

_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteVocabulary:
    """A plain byte-level BPE vocabulary, loaded from a `tokenizers` file.

    `token_sizes` holds the byte length of each token, indexed by ID.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not config["normalizer"] and not any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        )
        if not is_plain or not _PRE_TOKENIZER_CONFIG.items() <= pre_tokenizer.items():
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = (
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(merges)
        )
        self._merger = PairMerger(merge_rules)
        self._byte_ids = np.array(
            [vocab[token] for token in build_byte_alphabet()], np.int32
        )
        self.token_sizes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.token_sizes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs, treating special token strings as plain text."""
        data, bounds = arrays.get_bytes_and_offsets(
            utf8.replace_malformed_bytes(texts.cast(pa.binary()).fill_null(b""))
        )
        word_starts = _find_word_starts(data, bounds)
        ids_by_word = self._merger.encode(data, word_starts, self._first_symbols)
        return arrays.to_list_array(
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_starts, bounds)],
            ids_by_word.values,
        )

    def _first_symbols(self, words: pa.Array) -> pa.Array:
        data, bounds = arrays.get_bytes_and_offsets(words)
        return arrays.to_list_array(bounds, self._byte_ids[data])


def _find_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in a buffer of concatenated texts."""
    char_offsets = np.flatnonzero(utf8.is_char_start(data))
    code_points = utf8.decode_code_points(data)
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, bounds)] = True
    is_whitespace = char_classes == _WHITE
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != SPACE
    )
    # Split off the last whitespace character before a word. If it is a space, it joins that word.
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    text_ends = bounds[np.searchsorted(bounds, char_offsets[apostrophes], side="right")]
    for contraction in _CONTRACTIONS:
        candidates = apostrophes[
            char_offsets[apostrophes] + len(contraction) <= text_ends
        ]
        matches = utf8.find_byte_sequence(code_points, contraction, candidates)
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return char_offsets[is_word_start[:-1]]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Only `tokenizers` has the exact Unicode tables, so probe it for each new character and cache
    the result.
    """
    class_cache = _get_char_class_cache()
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[class_cache[code_points] == _UNSEEN]):
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matches, _WHITE)
    return class_cache[code_points]


@cache
def _get_char_class_cache() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

"""Test trie-based BPE encoding against naive pairwise merging and the `tokenizers` library."""

import os
import random
import sys
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyplate.llm import bpe, queries
from tallyplate.llm.bpe_trie import TrieEncoder
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "</w>",
    " ",
    " ",
    "́",
]
TEXT_FRAGMENTS += ["the", "ing", "İ", "Σ", "ß", "1", "!", "aaa", "\n", "\x1f", "🌶"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def apply_merges_in_order(word, merges):
    tokens = ["ab".index(symbol) for symbol in word]
    for left, right, token in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [token]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_sequential_merges_for_all_short_words(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 12:
        merges.setdefault(
            tuple(rng.choices(range(2 + len(merges)), k=2)), 2 + len(merges)
        )
    merges = [(*pair, token) for pair, token in merges.items()]
    words = [
        "".join(word) for size in range(1, 9) for word in product("ab", repeat=size)
    ]
    rng.shuffle(words)
    encoded = TrieEncoder({"a": 0, "b": 1}, merges).encode_all(words)
    assert encoded == {word: apply_merges_in_order(word, merges) for word in words}


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_library(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    decoded = [
        library.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
    ]
    assert vocabulary.decode(ids).to_pylist() == decoded


def test_encoding_matches_library_across_unicode_range(vocabulary, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    texts = [
        f"A{chr(code_point)}b {chr(code_point)}! 1{chr(code_point) * 2}'s"
        for code_point in code_points
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_document_digests_match_library(spark, small_dir, library):
    expected = []
    for doc_id, text in brute_force.read_documents(small_dir):
        [ids] = encode_with_library(library, [text])
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(collect_rows(queries.token_digests(spark, small_dir)), expected)


def test_edge_case_rows_are_fully_encoded(spark, vocabulary, library):
    documents = samples.make_edge_case_documents_df(spark)
    texts, ids = zip(
        *collect_rows(bpe.encode(documents, vocabulary).select("document.text", "ids"))
    )
    assert (
        list(ids) == encode_with_library(library, texts)
        and len(ids) == documents.count()
    )
    assert bpe.encode(documents.limit(0), vocabulary).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, [320, -1, None, 10**6, 49407]), (2, []), (None, None)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), vocabulary
    )
    assert collect_rows(decoded) == [(1, "a</w> <|endoftext|>"), (2, ""), (None, "")]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

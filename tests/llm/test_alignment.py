"""Test token alignment and link counts against both tokenizer libraries and a Python reference."""

import os
import random
from collections import Counter
from functools import cache, reduce
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tallyplate.llm import queries
from tallyplate.llm.alignment import (
    align_tokens,
    split_into_chunks,
    unpack_token_groups,
)
from tallyplate.llm.byte_level import ByteVocabulary
from tallyplate.llm.fragments import EMPTY_FRAGMENT, Fragment, Tokens
from tallyplate.llm.token_links import count_links, summarize_alignments
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, drop_all_shuffle_output, collect_rows

TEXT_FRAGMENTS = [
    *"ast'1²!é漢🌶 \n\t\x1c\x85\xa0　",
    "  ",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
    "<s>",
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir, queries.BYTE_VOCABULARY_FILE)
    )
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_dir, queries.PIECE_MODEL_FILE)
    )


def reference_alignment(text):
    """Return a text's aligned groups as pairs of token id lists, and its links as id pairs."""
    a, b = libraries()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [], []
    sizes = [len(a.id_to_token(token)) for token in a_ids], list(map(len, pieces))
    a_index_by_byte, b_index_by_byte = (
        [n for n, size in enumerate(side) for _ in range(size)] for side in sizes
    )
    shared_boundaries = sorted(
        set(accumulate(sizes[0], initial=0)) & set(accumulate(sizes[1], initial=0))
    )
    groups = [
        (
            a_ids[a_index_by_byte[start] : a_index_by_byte[end - 1] + 1],
            b_ids[b_index_by_byte[start] : b_index_by_byte[end - 1] + 1],
        )
        for start, end in pairwise(shared_boundaries)
    ]
    return groups, [
        (a_ids[i], b_ids[j]) for i, j in set(zip(a_index_by_byte, b_index_by_byte))
    ]


def reference_summaries(rows):
    aligned = [reference_alignment(text) for _, text in rows]
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (groups, links) in zip(rows, aligned):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            serialized and sha256(serialized.encode()).hexdigest(),
        )


def as_lists(fragment):
    return [part.tolist() for part in fragment]


@pytest.fixture(scope="module")
def tokenizers():
    return queries.load_default_tokenizer_pair()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.none() | edge_case_texts, max_size=4))
def test_byte_level_ids_match_library(tokenizers, texts):
    expected = [
        libraries()[0].encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert tokenizers.a.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_rejects_vocabulary_that_normalizes_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteVocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        )


@settings(deadline=None)
@given(*[st.sets(st.integers(1, 19))] * 2, st.tuples(*[st.integers(0, 20)] * 2))
def test_fragments_form_a_monoid(a_ends, b_ends, split_points):
    a, b = (Tokens(*[np.array(sorted({*ends, 20}))] * 2) for ends in (a_ends, b_ends))
    ranges = pairwise([0, *sorted(split_points), 20])
    x, y, z = (Fragment.of(a.ending_in(*span), b.ending_in(*span)) for span in ranges)
    expected = as_lists(Fragment.of(a, b))
    assert as_lists(x.then(y).then(z)) == as_lists(x.then(y.then(z))) == expected
    assert (
        as_lists(EMPTY_FRAGMENT.then(y))
        == as_lists(y.then(EMPTY_FRAGMENT))
        == as_lists(y)
    )
    assert as_lists(Fragment.unpacked(y.packed())) == as_lists(y)


@settings(deadline=None)
@given(st.lists(edge_case_texts, min_size=2).map("x y".join), st.integers(1, 12))
def test_chunk_boundaries_can_fall_inside_any_token(tokenizers, text, chunk_bytes):
    def build_fragment(chunk_text, start, end):
        a, b = tokenizers.laid_out(*tokenizers.encode(pa.array([chunk_text])))
        return Fragment.of(a.ending_in(start, end), b.ending_in(start, end))

    text = text.replace("▁", "").encode()
    chunks = list(split_into_chunks(text, chunk_bytes))
    composed = reduce(Fragment.then, (build_fragment(*chunk) for chunk in chunks))
    assert as_lists(composed) == as_lists(build_fragment(text, 0, len(text) + 1))
    assert sum(len(chunk_text) for chunk_text, _, _ in chunks) <= 2 * len(text)


@pytest.mark.parametrize(
    ("chunk_bytes", "broadcast_pairs"), [(1 << 16, 10**6), (11, 5)]
)
def test_edge_case_rows_match_reference_on_all_code_paths(
    spark, tokenizers, large_facts, chunk_bytes, broadcast_pairs
):
    prose = samples.random_text(random.Random(0), 300)
    texts = [
        prose,
        f"{prose} a▁b {prose}",
        "▁",
        "<|endoftext|> <s>",
        *["a repeated row"] * 150,
    ]
    extra_documents = samples.make_documents_df(
        spark, texts, [None, 1, 2, 3, *[4] * 150]
    )
    documents = samples.make_edge_case_documents_df(spark).union(extra_documents)
    aligned = align_tokens(documents, tokenizers, chunk_bytes, fan_in=12)
    counts = count_links(aligned, tokenizers)
    assert_same_rows(
        collect_rows(
            summarize_alignments(aligned, counts, tokenizers, broadcast_pairs)
        ),
        reference_summaries(collect_rows(documents.select("doc_id", "text"))),
    )


def test_groups_are_correct_after_shuffle_output_loss(spark, tokenizers):
    texts = [samples.random_text(random.Random(n), 40 * n) for n in range(1, 5)]
    aligned = align_tokens(
        samples.make_documents_df(spark, texts), tokenizers, chunk_bytes=300, fan_in=2
    )
    drop_all_shuffle_output(spark)
    unpacked_rows = sorted(collect_rows(unpack_token_groups(aligned)))
    for text, (_, a_ids, b_ids, *sizes) in zip(texts, unpacked_rows, strict=True):
        bounds = (pairwise(accumulate(side, initial=0)) for side in sizes)
        groups = [
            (a_ids[slice(*a_span)], b_ids[slice(*b_span)])
            for a_span, b_span in zip(*bounds)
        ]
        assert groups == reference_alignment(text)[0]


@pytest.mark.parametrize("chunk_bytes", [2, 100])
def test_invalid_utf8_produces_no_tokens(spark, tokenizers, chunk_bytes):
    # Deliberately malformed: the byte 0xFF never occurs in valid UTF-8.
    text = lit(b"a b \xff c d").cast("string").alias("text")
    documents = spark.range(1).select(col("id").alias("doc_id"), text)
    groups = unpack_token_groups(align_tokens(documents, tokenizers, chunk_bytes))
    assert collect_rows(groups) == [(0, [], [], [], [])]


def test_empty_input_produces_no_summaries(spark, tokenizers):
    aligned = align_tokens(samples.make_documents_df(spark, []), tokenizers)
    assert summarize_alignments(
        aligned, count_links(aligned, tokenizers), tokenizers
    ).isEmpty()


def test_document_summaries_match_reference(spark, small_dir):
    expected = reference_summaries(brute_force.read_documents(small_dir))
    assert_same_rows(collect_rows(queries.token_alignments(spark, small_dir)), expected)

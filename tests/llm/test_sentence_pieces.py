"""Test token IDs, byte spans and decoding against the `sentencepiece` library."""

import os
import random
import re
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from tallyplate.llm import queries, sentence_pieces
from tallyplate.llm.sentence_pieces import PieceModel
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows, get_plan_operators

# Inputs that normalization expands, shortens, composes, removes or maps to whitespace.
EDGE_CASE_CHARS = [*"aAe t▁\t\n\r\x00\x01\xa0　​�ﬁ㍿½¨ẹ́́ｶﾞ한한漢🌶"]
EDGE_CASE_CHARS += ["   ", " the", "ing", "<s>", "<0x41>"]

# Synthetic pieces that overlap, share a prefix, contain spaces, or would be changed by normalization.
USER_DEFINED_PIECES = [
    "<turn>",
    "<turn>user",
    ">u",
    "\n",
    "\n\n",
    "▁<b▁",
    "½A",
    "<fi>",
    "🌶🌶",
]
EDGE_CASE_CHARS += [*USER_DEFINED_PIECES, " <b ", "<tur", "<TURN>", "<ﬁ>", "user"]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=12
).map("".join)

# Each entry is (rule_name, add_dummy_prefix, remove_extra_whitespaces).
NORMALIZERS = [
    ("identity", True, False),
    ("identity", False, False),
    ("nmt_nfkc", True, True),
    ("nmt_nfkc_cf", True, False),
    ("nfkc", False, True),
]


def get_model_path():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


def encode_protobuf_field(field_number, message):
    """Encode a serialized message as a length-delimited protobuf field."""
    size = len(message)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + message
    )


def as_given(model):
    return model


def with_user_defined_pieces(model):
    type_field = bytes([3 << 3, 4])
    return model + b"".join(
        encode_protobuf_field(1, encode_protobuf_field(1, piece.encode()) + type_field)
        for piece in USER_DEFINED_PIECES
    )


def without_byte_fallback(model):
    """Convert byte pieces to control pieces and clear the trainer spec's `byte_fallback` flag."""
    patched_model, count = re.subn(rb"(?s)(<0x..>\x15....\x18)\x06", b"\\1\x03", model)
    assert count == 256
    return patched_model + encode_protobuf_field(2, b"\x98\x02\x00")


def copy_model_with_settings(
    output_dir, field_number, settings_message, transform=as_given
):
    """Copy the model, append a message that overrides its settings, and return the new path."""
    patched_model = transform(get_model_path().read_bytes()) + encode_protobuf_field(
        field_number, settings_message
    )
    (output_dir / "changed.model").write_bytes(patched_model)
    return str(output_dir / "changed.model")


MODEL_VARIANTS = [
    *product(NORMALIZERS, [as_given]),
    *product(NORMALIZERS[::2], [with_user_defined_pieces, without_byte_fallback]),
]


@pytest.fixture(
    scope="module",
    params=MODEL_VARIANTS,
    ids=lambda model: f"{model[0]}-{model[1].__name__}",
)
def both(request, tmp_path_factory):
    (rule_name, add_dummy_prefix, remove_extra_whitespaces), transform = request.param
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=add_dummy_prefix,
        remove_extra_whitespaces=remove_extra_whitespaces,
        escape_whitespaces=True,
    )
    model_dir = tmp_path_factory.mktemp("model")
    path = copy_model_with_settings(
        model_dir, 3, normalizer.serialized_normalizer_spec(), transform
    )
    return PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(get_model_path()))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | edge_case_texts, max_size=5))
def test_ids_and_byte_spans_match_library(both, texts):
    model, library = both
    encoded = pa.table(
        model.encode(pa.array(["left out", *texts], pa.string())[1:])
    ).to_pylist()
    for text, row in zip(texts, encoded, strict=True):
        expected = library.encode(text or "", out_type="offset_mapping")
        byte_spans = [
            tuple(len(text[:offset].encode()) for offset in span)
            for span in expected["offsets"]
        ]
        assert row["ids"] == expected["ids"]
        assert list(zip(row["starts"], row["ends"])) == byte_spans


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 28705, 31999]), max_size=8)
    )
)
def test_decoding_arbitrary_ids_matches_library(both, id_lists):
    model, library = both
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_encoding_and_decoding_edge_case_pairs_match_library(both):
    model, library = both
    texts = [left + right for left, right in product(EDGE_CASE_CHARS, repeat=2)]
    ids = model.encode(pa.array(texts))["ids"]
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@settings(deadline=None)
@given(st.lists(st.binary(max_size=6), max_size=4))
def test_encoding_malformed_utf8_matches_library(both, texts):
    model, library = both
    encoded = model.encode(pa.array(texts, pa.binary()).view(pa.string()))
    assert encoded["ids"].to_pylist() == [library.encode(text) for text in texts]


def test_bpe_merges_match_library_across_word_lengths(model, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aeinst", k=length)) for length in (*range(1, 130), 20_000)
    ]
    texts += [char * length for char in " =a" for length in (*range(1, 130, 7), 5000)]
    assert model.encode(pa.array(texts))["ids"].to_pylist() == library.encode(texts)


def test_edge_case_rows_have_contiguous_spans_and_round_trip(spark, model):
    documents_df = samples.make_edge_case_documents_df(spark)
    encoded_df = sentence_pieces.encode(documents_df, model)
    assert_same_rows(
        collect_rows(encoded_df.select("document.*")), collect_rows(documents_df)
    )
    for text, starts, ends in collect_rows(
        encoded_df.select("document.text", "starts", "ends")
    ):
        assert [0, *ends] == [*starts, len((text or "").encode())]
    decoded_df = sentence_pieces.decode(encoded_df, model)
    assert "Exchange" not in get_plan_operators(decoded_df)
    expected_df = documents_df.select("doc_id", coalesce("text", lit("")))
    assert_same_rows(collect_rows(decoded_df), collect_rows(expected_df))
    assert sentence_pieces.encode(documents_df.limit(0), model).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark, model):
    rows = [(1, None), (2, [None, -1, 264, 32_000, 264])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert_same_rows(
        collect_rows(sentence_pieces.decode(encoded_df, model)), [(1, ""), (2, "a a")]
    )


def test_rejects_non_bpe_model(tmp_path):
    unigram_spec = bytes([3 << 3, 1])
    with pytest.raises(ValueError, match="must be of the BPE kind"):
        PieceModel(copy_model_with_settings(tmp_path, 2, unigram_spec))


def test_document_digests_match_library(spark, medium_dir, library):
    expected = []
    for doc_id, text in brute_force.read_documents(medium_dir):
        ids = library.encode(text or "")
        digest_inputs = ",".join(map(str, ids)), library.decode(ids) if ids else ""
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in digest_inputs))
        )
    assert_same_rows(collect_rows(queries.piece_digests(spark, medium_dir)), expected)

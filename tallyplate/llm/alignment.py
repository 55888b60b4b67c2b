"""Align two tokenizations of the same text, so labels or logits can be transferred between them.

Each byte range of a text produces a `Fragment`. A short text is a single range and is aligned
without a shuffle. A long text is split into chunks that are distributed across tasks, and the
resulting fragments are merged with a tree reduction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    zeroifnull,
)

from tallyplate.llm import arrays, tasks, utf8
from tallyplate.llm.byte_level import ByteVocabulary
from tallyplate.llm.fragments import EMPTY_FRAGMENT, Fragment, Tokens
from tallyplate.llm.hashing import digest
from tallyplate.llm.sentence_pieces import PieceModel
from tallyplate.llm.tasks import Columns
from tallyplate.llm.words import SPACE
from tallyplate.operators import repeat_rows
from tallyplate.sources import materialize

_GROUPS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
)

# Columns shared by all chunks of a long document: its key, duplicate count and chunk count.
_SHARED_COLUMNS = ["doc_id", "digest", "copies", "ranges"]
_RANGE_SCHEMA = "doc_id bigint, digest string, ranges int, place int"
_CHUNKS_SCHEMA = f"{_RANGE_SCHEMA}, text string, start int, end int"
_FRAGMENTS_SCHEMA = f"{_RANGE_SCHEMA}, copies bigint, alignment binary"
_COPIES_PER_TASK = 64


@dataclass(frozen=True)
class TokenizerPair:
    """The two tokenizers to align. A's input is prefixed with a space; B adds that space itself."""

    a: ByteVocabulary
    b: PieceModel

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return both tokenizers' IDs; empty unless both round-trip to the space-prefixed text."""
        prefixed = pc.binary_join_element_wise(
            b" ", texts.cast(pa.binary()).fill_null(b""), b""
        )
        b_ids = self.b.encode(texts)["ids"]
        data, byte_offsets = arrays.get_bytes_and_offsets(
            self.b.token_bytes.take(b_ids.values)
        )
        is_lossless = pc.equal(
            arrays.to_binary_array(byte_offsets[b_ids.offsets.to_numpy()], data),
            prefixed,
        )
        if is_lossless.false_count:
            b_ids = pc.if_else(is_lossless, b_ids, pa.scalar([], b_ids.type))
        return self.a.encode(pc.if_else(is_lossless, prefixed, b"")), b_ids

    def laid_out(self, a_ids: pa.Array, b_ids: pa.Array) -> tuple[Tokens, Tokens]:
        """Return each tokenizer's tokens, positioned as if the texts were concatenated."""
        return (
            Tokens.laid_out(a_ids.flatten().to_numpy(), self.a.token_sizes),
            Tokens.laid_out(b_ids.flatten().to_numpy(), self.b.token_sizes),
        )


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    chunk_bytes: int = 1 << 16,
    fan_in: int = 16,
) -> DataFrame:
    """Return each row's `doc_id` and `alignment`, which holds both tokenizers' IDs and groups.

    An alignment is a serialized `Fragment`; read it with `unpack_token_groups`. It has no tokens if
    the text is null, empty or does not round-trip through both tokenizers, for example because it
    contains U+2581 or malformed bytes. Document IDs may be null or duplicated, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.

    Texts longer than `chunk_bytes` are split across tasks, and their fragments are merged `fan_in`
    at a time. Neither setting affects the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be at least 1, and fan_in at least 2")
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(tokenizers)
    df = documents.select(col("doc_id").cast("bigint"), "text")
    is_long = zeroifnull(octet_length("text")) > chunk_bytes

    def align_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        a_ids, b_ids = tokenizers_bc.value.encode(batch["text"])
        a, b, sizes = Fragment.of(*tokenizers_bc.value.laid_out(a_ids, b_ids))
        bounds = [ids.offsets.to_numpy() for ids in (a_ids, b_ids)]
        # Every text ends on a group boundary, so split the batch's fragment with an empty suffix per text.
        group_bounds = np.searchsorted(arrays.offsets(sizes[0]), bounds[0])
        sizes, group_bounds = np.insert(
            sizes, group_bounds[1:-1], 0, axis=1
        ), group_bounds + np.arange(len(group_bounds))
        parts = (
            np.split(values, splits[1:-1], -1)
            for values, splits in zip((a, b, sizes), (*bounds, group_bounds))
        )
        packed = [fragment.packed() for fragment in map(Fragment, *parts)]
        yield {"doc_id": batch["doc_id"], "alignment": packed}

    short_df = tasks.map_blocks(
        df.where(~is_long), align_batch, "doc_id bigint, alignment binary"
    )
    long_df = _tree_reduce_fragments(
        _align_chunks(df.where(is_long), tokenizers_bc, chunk_bytes), fan_in
    )
    long_df = repeat_rows(
        long_df, "copies", _COPIES_PER_TASK, col("copies") > _COPIES_PER_TASK
    )
    return short_df.union(
        long_df.select("doc_id", coalesce("alignment", lit(EMPTY_FRAGMENT.packed())))
    )


def unpack_token_groups(alignments: DataFrame) -> DataFrame:
    """Deserialize the output of `align_tokens` into `doc_id` and four array columns.

    A group is a minimal span of `a_ids` and of `b_ids` that decode to the same bytes. `a_sizes` and
    `b_sizes` hold the number of IDs from each tokenizer in each successive group.
    """

    def unpack(packed: pa.Array) -> Columns:
        fragments = map(Fragment.unpacked, packed.to_pylist())
        columns = zip(
            *(
                (fragment.a_ids, fragment.b_ids, *fragment.group_sizes)
                for fragment in fragments
            )
        )
        return dict(zip(("a_ids", "b_ids", "a_sizes", "b_sizes"), columns))

    groups = tasks.make_text_udf(alignments.sparkSession, unpack, _GROUPS_SCHEMA)(
        "alignment"
    ).alias("groups")
    return alignments.select("doc_id", groups).select("doc_id", "groups.*")


def split_into_chunks(
    text: bytes, chunk_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Split the space-prefixed text into byte ranges, yielding each with the words it overlaps.

    Both tokenizers restart at a space between two alphanumeric characters, so these whole words
    encode the same as in the full text. Offsets are relative to the space preceding them. If
    several chunk boundaries fall in one word, only the first is used, so no byte is encoded more
    than twice.
    """
    prefixed = b" " + text
    word_bounds = np.concatenate(
        [[0], _find_word_boundaries(prefixed), [len(prefixed)]]
    )
    chunk_starts = np.arange(0, len(prefixed), chunk_bytes)
    first_per_word = np.unique(
        np.searchsorted(word_bounds, chunk_starts, side="right"), return_index=True
    )[1]
    for start, end in pairwise([*chunk_starts[first_per_word].tolist(), len(prefixed)]):
        word_start = int(
            word_bounds[np.searchsorted(word_bounds, start, side="right") - 1]
        )
        yield prefixed[
            word_start + 1 : word_bounds[np.searchsorted(word_bounds, end)]
        ], start - word_start, end - word_start


def _find_word_boundaries(text: bytes) -> np.ndarray:
    if utf8.find_malformed_bytes(pa.array([text])).size:
        return np.zeros(0, np.int64)
    code_points = utf8.decode_code_points(text)
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    char_offsets = np.flatnonzero(utf8.is_char_start(np.frombuffer(text, np.uint8)))
    return char_offsets[1:-1][
        is_alnum[:-2] & (code_points[1:-1] == SPACE) & is_alnum[2:]
    ]


def _align_chunks(
    df: DataFrame, tokenizers_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Align each chunk of each distinct row. `alignment` is null if a chunk does not round-trip."""
    is_splittable = tokenizers_bc.value.b.restarts_at_words

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            chunks, starts, ends = zip(
                *split_into_chunks(
                    text, chunk_bytes if is_splittable else len(text) + 1
                )
            )
            yield {
                **{
                    name: pa.repeat(batch[name][i], len(chunks))
                    for name in ("doc_id", "digest")
                },
                "ranges": [len(chunks)] * len(chunks),
                "place": range(len(chunks)),
                "text": pa.array(chunks, pa.binary()).view(pa.string()),
                "start": starts,
                "end": ends,
            }

    def align_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        (a_ids, b_ids), alignments = tokenizers_bc.value.encode(batch["text"]), []
        for i, span in enumerate(
            zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        ):
            a, b = tokenizers_bc.value.laid_out(a_ids[i : i + 1], b_ids[i : i + 1])
            fragment = Fragment.of(a.ending_in(*span), b.ending_in(*span))
            alignments.append(fragment.packed() if len(a.ids) else None)
        yield {name: batch[name] for name in (*_SHARED_COLUMNS, "place")} | {
            "alignment": alignments
        }

    chunks_df = tasks.map_blocks(
        df.withColumn("digest", digest("text")), split_batch, _CHUNKS_SCHEMA
    )
    deduplicated_df = chunks_df.groupBy(chunks_df.columns).agg(
        count("*").alias("copies")
    )
    return tasks.map_blocks(deduplicated_df, align_batch, _FRAGMENTS_SCHEMA)


def _tree_reduce_fragments(fragments_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge adjacent fragments level by level, until each document has a single fragment."""

    def merge_fragments(group: pa.Table) -> Columns:
        [row] = group.select([*_SHARED_COLUMNS, "run"])[:1].to_pylist()
        alignments = group.sort_by("place")["alignment"].to_pylist()
        merged = (
            None
            if None in alignments
            else reduce(Fragment.then, map(Fragment.unpacked, alignments))
        )
        parent_fields = {
            "ranges": math.ceil(row["ranges"] / fan_in),
            "place": row["run"],
        }
        return [row | parent_fields | {"alignment": merged and merged.packed()}]

    completed_dfs = []
    while not completed_dfs or not fragments_df.isEmpty():
        keyed_df = fragments_df.withColumn("run", floor(col("place") / fan_in))
        merged_df = tasks.map_groups(
            keyed_df, ["doc_id", "digest", "run"], merge_fragments, _FRAGMENTS_SCHEMA
        )
        merged_df = materialize(merged_df, "fragments")
        completed_dfs.append(merged_df.where(col("ranges") == 1))
        fragments_df = merged_df.where(col("ranges") > 1)
    return reduce(DataFrame.unionByName, completed_dfs)

"""Token co-occurrence counts between two vocabularies, and per-document alignment statistics.

A *link* is a pair of tokens, one from each tokenizer, that overlap by at least one byte of a text.
Aggregated over a corpus, link counts give a mapping from one vocabulary to the other.
"""

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    shiftleft,
    zeroifnull,
)

from tallyplate.llm import arrays, tasks
from tallyplate.llm.alignment import TokenizerPair
from tallyplate.llm.fragments import Fragment, Tokens, find_overlapping_tokens
from tallyplate.llm.learning import select_top_within_budget
from tallyplate.llm.tasks import Columns
from tallyplate.operators import join_many_to_one
from tallyplate.sources import materialize

# Bits per token id when a pair of ids is packed into a single integer.
_ID_BITS = 20

_SEPARATORS = ",|;"
_SUMMARY_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string, rare_pairs array<bigint>"
)


def count_links(alignments: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the `documents` in which each linked (`a_id`, `b_id`) pair occurs.

    `is_best` flags the pair with the highest count for each `a_id`, including ties. Every row of
    `align_tokens` counts as a document; duplicate rows are counted separately.
    """
    token_sizes = _get_token_sizes(tokenizers)

    def count_block_links(block: pa.RecordBatch) -> Iterator[Columns]:
        pairs, link_offsets = _AlignmentBlock(block).links(token_sizes)
        pair_row_keys = np.sort(
            pairs * len(block) + np.repeat(np.arange(len(block)), np.diff(link_offsets))
        )
        deduped_pairs = pair_row_keys[np.diff(pair_row_keys, prepend=-1) > 0] // len(
            block
        )
        run_starts = np.flatnonzero(np.diff(deduped_pairs, prepend=-1))
        a_ids, b_ids = np.divmod(deduped_pairs[run_starts], 1 << _ID_BITS)
        yield {
            "a_id": a_ids,
            "b_id": b_ids,
            "documents": np.diff(run_starts, append=len(deduped_pairs)),
        }

    schema = "a_id int, b_id int, documents bigint"
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        tasks.map_blocks(
            alignments.select("alignment"),
            count_block_links,
            schema,
            sized_by="alignment",
        )
        .groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", col("documents") == max_count)
    )


def summarize_alignments(
    alignments: DataFrame,
    link_counts: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast_pairs: int = 1_000_000,
) -> DataFrame:
    """Summarize each `align_tokens` row using `count_links` output from this or another corpus.

    Returns `doc_id`, the token, group and link counts, `n_best` (the number of links whose pair
    `is_best`) and `count_sum` (the sum of `documents` over all links). Pairs missing from
    `link_counts` contribute zero. `groups_sha256` is the hash of the groups serialized as
    `a1,a2|b1;a3|b2,b3`. A row without tokens gets zeros and an empty digest.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast, and the remaining links
    are looked up with a join. This limit does not affect the result.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), _ID_BITS) + col("b_id")
    pair_counts = link_counts.select(
        pair_key.alias("pair"), "documents", col("is_best").cast("bigint")
    )
    pair_counts = materialize(pair_counts, "links")
    top_pairs, is_complete = select_top_within_budget(
        pair_counts, "documents", "pair", max_broadcast_pairs
    )
    top_pairs = top_pairs.toArrow()
    pair_stats = {
        name: np.append(top_pairs[name].to_numpy(), 0)
        for name in ("documents", "is_best")
    }
    pair_index = pd.Index(top_pairs["pair"].to_numpy())
    token_sizes = _get_token_sizes(tokenizers)
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        (pair_index, pair_stats)
    )

    def summarize_block(block: pa.RecordBatch) -> Iterator[Columns]:
        alignment_block, (known_pairs, stats) = (
            _AlignmentBlock(block),
            broadcast_lookup.value,
        )
        pairs, link_offsets = alignment_block.links(token_sizes)
        lookup_indices = known_pairs.get_indexer(pairs)
        rare_indices = np.flatnonzero(lookup_indices < 0)
        yield {
            "doc_id": block["doc_id"],
            "n_a": alignment_block.a_counts,
            "n_b": alignment_block.b_counts,
            "n_groups": alignment_block.group_counts,
            "n_links": np.diff(link_offsets),
            "n_best": _segment_sums(link_offsets, stats["is_best"][lookup_indices]),
            "count_sum": _segment_sums(
                link_offsets, stats["documents"][lookup_indices]
            ),
            "groups_sha256": alignment_block.group_digests(max(map(len, token_sizes))),
            "rare_pairs": arrays.to_list_array(
                np.searchsorted(rare_indices, link_offsets), pairs[rare_indices]
            ),
        }

    summaries = tasks.map_blocks(
        alignments, summarize_block, _SUMMARY_SCHEMA, sized_by="alignment"
    )
    return (
        summaries if is_complete else _add_rare_pair_counts(summaries, pair_counts)
    ).drop("rare_pairs")


def _add_rare_pair_counts(summaries: DataFrame, pair_counts: DataFrame) -> DataFrame:
    with_row_ids = materialize(
        summaries.withColumn("row", monotonically_increasing_id()), "summaries"
    )
    rare_pairs = with_row_ids.select("row", explode("rare_pairs").alias("pair"))
    rare_counts = (
        join_many_to_one(rare_pairs, pair_counts, "pair")
        .groupBy("row")
        .agg(
            F.sum("is_best").alias("more_n_best"),
            F.sum("documents").alias("more_count_sum"),
        )
    )
    totals = {
        name: col(name) + zeroifnull(f"more_{name}") for name in ("n_best", "count_sum")
    }
    return (
        with_row_ids.join(rare_counts, "row", "left")
        .withColumns(totals)
        .select(summaries.columns)
    )


def _get_token_sizes(tokenizers: TokenizerPair) -> tuple[np.ndarray, np.ndarray]:
    sizes = tokenizers.a.token_sizes, tokenizers.b.token_sizes
    if max(map(len, sizes)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << _ID_BITS} ids at most")
    return sizes


class _AlignmentBlock:
    """Concatenated token ids and group sizes for a block of alignments, with per-text counts."""

    def __init__(self, block: pa.RecordBatch):
        fragments = map(Fragment.unpacked, block["alignment"].to_pylist())
        columns = list(
            zip(*((frag.a_ids, frag.b_ids, frag.group_sizes.T) for frag in fragments))
        )
        self._a_ids, self._b_ids, self._sizes = map(np.concatenate, columns)
        self.a_counts, self.b_counts, self.group_counts = (
            [*map(len, column)] for column in columns
        )

    def links(
        self, token_sizes: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed id pair of every link, and the offsets of each text's links."""
        a, b = map(Tokens.laid_out, (self._a_ids, self._b_ids), token_sizes)
        a_indices, b_indices = find_overlapping_tokens(a, b)
        link_offsets = np.searchsorted(a_indices, arrays.offsets(self.a_counts))
        return (
            a.ids[a_indices].astype(np.int64) << _ID_BITS | b.ids[b_indices],
            link_offsets,
        )

    def group_digests(self, id_count: int) -> list[str]:
        """Return the SHA-256 digest of each text's serialized groups."""
        run_lengths = self._sizes.ravel()
        is_b = np.repeat(np.tile([False, True], len(self._sizes)), run_lengths)
        string_indices = np.empty(len(is_b), np.int32)
        run_offsets = arrays.offsets(run_lengths)
        string_indices[np.flatnonzero(~is_b)], string_indices[np.flatnonzero(is_b)] = (
            self._a_ids,
            self._b_ids,
        )
        string_indices[run_offsets[1::2] - 1] += id_count * _SEPARATORS.index("|")
        string_indices[run_offsets[2::2] - 1] += id_count * _SEPARATORS.index(";")
        data, byte_offsets = arrays.get_bytes_and_offsets(
            _build_id_strings(id_count).take(string_indices)
        )
        spans = pairwise(
            byte_offsets[run_offsets[2 * arrays.offsets(self.group_counts)]].tolist()
        )
        return [
            hashlib.sha256(data[start : end - 1]).hexdigest() if start < end else ""
            for start, end in spans
        ]


def _segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


@cache
def _build_id_strings(id_count: int) -> pa.Array:
    """Build a lookup table of every token id as a decimal string, once per trailing separator."""
    return pa.array(
        [f"{token_id}{sep}" for sep in _SEPARATORS for token_id in range(id_count)]
    )

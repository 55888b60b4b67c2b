"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one
segment unchanged. Exact segment hits identify candidate regions, and Myers' bit-parallel algorithm
(1999) computes the true edit distance within them. Matching is at the word level and ignores case,
punctuation and whitespace.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyplate.llm import arrays
from tallyplate.llm.hashing import digest, iter_ngram_hashes
from tallyplate.llm.tasks import Columns, map_documents, make_text_udf
from tallyplate.llm.words import Words
from tallyplate.operators import join_few
from tallyplate.sources import materialize

_MATCHES_SCHEMA = (
    "matches array<struct<distance: int, item_id: bigint, end_word: bigint>>, "
    "passages array<struct<start: bigint, end: bigint>>"
)
_ARRAY_COLUMNS = ("matches", "passages")

# Longer segments are looked up by their prefix, which takes fewer passes with no loss of recall.
_MAX_PROBE_WORDS = 8


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """List each document's `matches` with `benchmark` (`item_id`, `text`), closest first.

    An item of m words matches if a passage is within floor(m * `error_rate`) word insertions,
    deletions or substitutions of it. Each match has the minimum `distance` in the document, the
    `item_id` (used to break ties), and `end_word`, the exclusive end offset of the first passage
    at that distance. A document with any match is `contaminated`, and `passages` holds the
    half-open word range of every occurrence. Texts are never truncated, and null texts and those
    without words match nothing. Duplicate items count once, duplicate documents are all returned,
    and empty input returns no rows.

    The items are broadcast. A benchmark larger than `max_broadcast_bytes` is split into slices of
    that size, each of which takes its own pass over the documents and is freed before the next.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    if (num_slices := math.ceil(total_bytes / max_broadcast_bytes)) == 1:
        matches_df = _search(documents, _broadcast_index(items, error_rate))
    else:
        matches_df = _search_in_slices(documents, items, error_rate, num_slices)
    contaminated = (size("matches") > 0).alias("contaminated")
    sorted_arrays = [
        sort_array(array_distinct(name)).alias(name) for name in _ARRAY_COLUMNS
    ]
    return matches_df.select("doc_id", contaminated, *sorted_arrays, "document")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    **search_options,
) -> DataFrame:
    """Drop documents flagged by `find_benchmark_items`, which is called with `search_options`.

    Remaining rows are returned unchanged. Removing words from a text can fragment a benchmark item
    so that it no longer matches. Pass the unedited `originals` to also drop documents that retain
    any word of a passage matched in their original. Documents whose matched passages were fully
    removed are kept. Originals are joined null-safely on `doc_id`; if an id has several distinct
    contaminated originals, it is ambiguous and only the document's current text is checked.
    """
    if originals is not None:
        contaminated_originals_df = find_benchmark_items(
            originals, benchmark, **search_options
        ).where("contaminated")
        documents = _drop_partial_copies(documents, contaminated_originals_df)
    matches_df = find_benchmark_items(documents, benchmark, **search_options)
    return matches_df.where(~col("contaminated")).select("document.*")


def find_closest_passage(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of `text` closest to `pattern`."""
    return min(
        (distance, end)
        for end, distance in enumerate(_iter_edit_distances(pattern, text))
    )


def _iter_edit_distances(pattern: Sequence[int], text: Iterable[int]) -> Iterator[int]:
    """For each end offset from 0, yield the minimum edit distance to a passage ending there.

    The current column of the dynamic programming matrix is encoded as two bit vectors, marking its
    positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    yield distance
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_neg = (horiz_pos << 1) & diag_zero & all_rows_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & all_rows_mask
        yield distance


def _copies(
    pattern: list[int], text: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, start, end) for each local minimum of edit distance within `max_edits`."""
    distances = [*_iter_edit_distances(pattern, text), math.inf]
    for end, distance in enumerate(distances):
        if distance <= max_edits and distance <= min(
            distances[end - 1], distances[end + 1]
        ):
            reversed_window = reversed(
                text[max(end - len(pattern) - distance, 0) : end]
            )
            length = (
                find_closest_passage(pattern[::-1], reversed_window)[1]
                if distance
                else len(pattern)
            )
            yield distance, end - length, end


class _BenchmarkIndex:
    """Word hashes of benchmark items, with their segments indexed by length and hash."""

    def __init__(self, items: pa.Table, error_rate: float):
        words = Words.folded(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.sizes = words.counts
        self.budgets = np.floor(self.sizes * error_rate + 1e-9).astype(np.int64)
        segment_counts = np.minimum(self.budgets + 1, self.sizes)
        self.piece_items = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_numbers = arrays.concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        item_sizes = self.sizes[self.piece_items]
        segment_counts = segment_counts[self.piece_items]
        self.piece_offsets = segment_numbers * item_sizes // segment_counts
        lengths = np.minimum(
            (segment_numbers + 1) * item_sizes // segment_counts - self.piece_offsets,
            _MAX_PROBE_WORDS,
        )
        starts = self.bounds[self.piece_items] + self.piece_offsets
        self.by_length = {}
        for length, ngram_hashes in enumerate(
            iter_ngram_hashes(self.hashes, lengths.max(initial=1)), 1
        ):
            segments = np.flatnonzero(lengths == length)
            segments = segments[np.argsort(ngram_hashes[starts[segments]])]
            if len(segments):
                keys, counts = np.unique(
                    ngram_hashes[starts[segments]], return_counts=True
                )
                self.by_length[length] = (
                    pd.Index(keys),
                    arrays.offsets(counts),
                    segments,
                )

    def finds(self, texts: pa.Array) -> Columns:
        """For each text, return the best match per item and the word ranges of all occurrences."""
        words = Words.folded(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        passages = [[] for _ in range(len(texts))]
        for text_idx, item_idx, region_start, region_end in self._regions(
            words, hashes
        ):
            pattern = self.hashes[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            region = hashes[region_start:region_end].tolist()
            offset = region_start - words.bounds[text_idx]
            for distance, start, end in _copies(
                pattern, region, int(self.budgets[item_idx])
            ):
                passages[text_idx].append((offset + start, offset + end))
                if distance < best_matches[text_idx].get(item_idx, [math.inf])[0]:
                    best_matches[text_idx][item_idx] = (
                        distance,
                        self.item_ids[item_idx],
                        offset + end,
                    )
        return {
            "matches": [list(matches.values()) for matches in best_matches],
            "passages": passages,
        }

    def _regions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate regions as (text index, item index, start, end), merging overlaps."""
        positions, segments = self._hits(hashes)
        text_indices = words.owners[positions]
        item_indices = self.piece_items[segments]
        aligned_starts = positions - self.piece_offsets[segments]
        max_edits = self.budgets[item_indices]
        starts = np.maximum(aligned_starts - max_edits, words.bounds[text_indices])
        ends = np.minimum(
            aligned_starts + self.sizes[item_indices] + max_edits,
            words.bounds[text_indices + 1],
        )
        pair_keys, starts, ends = arrays.merge_spans(
            text_indices * len(self.sizes) + item_indices, starts, ends
        )
        return zip(
            *(
                column.tolist()
                for column in (*divmod(pair_keys, len(self.sizes)), starts, ends)
            )
        )

    def _hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a two-row array with the word position and segment index of every exact hit."""
        hits = [np.zeros((2, 0), np.int64)]
        for length, ngram_hashes in enumerate(
            iter_ngram_hashes(hashes, max(self.by_length, default=1)), 1
        ):
            if length in self.by_length:
                keys, bounds, segments = self.by_length[length]
                key_indices = keys.get_indexer(ngram_hashes)
                positions = np.flatnonzero(key_indices >= 0)
                starts = bounds[key_indices[positions]]
                counts = np.diff(bounds)[key_indices[positions]]
                hits.append(
                    [
                        np.repeat(positions, counts),
                        segments[arrays.concat_ranges(starts, counts)],
                    ]
                )
        return np.concatenate(hits, axis=1)


def _broadcast_index(items: DataFrame, error_rate: float) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), error_rate)
    )


def _search(documents: DataFrame, index: Broadcast) -> DataFrame:
    return map_documents(
        documents, lambda texts: index.value.finds(texts), _MATCHES_SCHEMA
    )


def _search_in_slices(
    documents: DataFrame, items: DataFrame, error_rate: float, num_slices: int
) -> DataFrame:
    """Materialize the matches for each benchmark slice, then merge them by text digest."""
    items, slice_dfs = materialize(items, "items"), []
    slice_col = pmod(xxhash64("item_id", "text"), lit(num_slices))
    text_digest = digest("document.text")
    for slice_id in range(num_slices):
        index = _broadcast_index(items.where(slice_col == slice_id), error_rate)
        matches_df = _search(documents, index).where(size("matches") > 0)
        slice_dfs.append(
            materialize(
                matches_df.select(
                    text_digest.alias("digest"), *_ARRAY_COLUMNS
                ).distinct(),
                "finds",
            )
        )
        index.destroy()
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in _ARRAY_COLUMNS]
    matches_df = (
        reduce(DataFrame.unionByName, slice_dfs).groupBy("digest").agg(*agg_exprs)
    )
    keyed_df = documents.select("doc_id", struct("*").alias("document")).withColumn(
        "digest", text_digest
    )
    joined_df = join_few(keyed_df, materialize(matches_df, "finds"), "digest")
    return joined_df.withColumns(
        {name: coalesce(name, array()) for name in _ARRAY_COLUMNS}
    )


def _drop_partial_copies(
    documents: DataFrame, contaminated_originals_df: DataFrame
) -> DataFrame:
    join_key = coalesce(col("doc_id").cast("string"), lit("")).alias("key")
    source = struct(col("document.text").alias("original"), "passages")
    unambiguous_df = (
        contaminated_originals_df.groupBy(join_key)
        .agg(F.min(source).alias("source"), F.max(source).alias("other"))
        .where(col("source") == col("other"))
    )
    sources_df = materialize(unambiguous_df.select("key", "source.*"), "originals")
    keyed_df = documents.select(join_key, struct("*").alias("document"))
    keyed_df = keyed_df.withColumn(
        "row", concat_ws(" ", "key", digest("document.text"))
    )
    detect_udf = make_text_udf(
        documents.sparkSession, _detect_partial_copies, "has_remnant boolean"
    )
    has_partial_copy = detect_udf("original", "passages", "document.text")[
        "has_remnant"
    ]
    # Materializing the flagged keys also keeps the next search from needing a second Python worker.
    flagged_df = (
        join_few(keyed_df, sources_df, "key", "inner")
        .where(has_partial_copy)
        .select("row")
        .distinct()
    )
    return join_few(
        keyed_df, materialize(flagged_df, "tainted"), "row", "left_anti"
    ).select("document.*")


def _detect_partial_copies(
    originals: pa.Array, passages: pa.Array, texts: pa.Array
) -> Columns:
    """Flag texts that are a subsequence of their original, but not once `passages` are removed."""
    tokenized = Words.folded(originals), Words.folded(texts)
    original_hashes, text_hashes = (
        np.split(words.hashes(), words.bounds[1:-1]) for words in tokenized
    )
    has_partial_copy = np.zeros(len(texts), bool)
    for row, spans in enumerate(passages.to_pylist()):
        if spans and _is_subsequence(text_hashes[row], original_hashes[row]):
            matched_positions = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            has_partial_copy[row] = not _is_subsequence(
                text_hashes[row], np.delete(original_hashes[row], matched_positions)
            )
    return {"has_remnant": has_partial_copy}


def _is_subsequence(candidate: np.ndarray, sequence: np.ndarray) -> bool:
    remaining = iter(sequence.tolist())
    return all(word in remaining for word in candidate.tolist())

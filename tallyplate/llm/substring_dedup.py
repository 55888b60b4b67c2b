"""Exact substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

A first pass counts the prefixes of the suffixes. Each suffix, along with the words its windows
cover, is then partitioned by its shortest infrequent prefix, and each task builds the subtree for
a few such prefixes. Words are compared exactly.

A prefix that is still frequent at full length is a hot key, flagged as `crowded`. Its suffixes are
salted across several subtrees, whose distinct windows are then compared again by 128-bit digest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyplate.llm import arrays, parcels, tasks
from tallyplate.llm.hashing import compute_salt, avalanche, assign_shards
from tallyplate.llm.parcels import Records, Route
from tallyplate.llm.suffix_trees import Anchors, group_equal_windows, find_anchors
from tallyplate.llm.tasks import LARGE_BLOCK_BYTES, Columns
from tallyplate.llm.words import Words, is_word_byte
from tallyplate.operators import join_few
from tallyplate.session import configured
from tallyplate.sources import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PREFIX_LENGTH = 8

# Finding anchors needs one hash per word and prefix length, about 25 times the text's memory.
_HASHED_BYTES = 1 << 20

# A prefix counts as frequent when its suffixes would fill this fraction of a subtree.
_HOT_KEY_FRACTION = 1 / 8

_DOCUMENT_KEYS = ["id", "text_hash"]
_OCCURRENCE_KEYS = [*_DOCUMENT_KEYS, "position"]
_LEAF_COLUMNS = ["before", "after", "crowded"]
_MATCH_SCHEMA = "id bigint, text_hash bigint, start bigint, end bigint, digest binary"
_DEDUP_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 35, subtree_leaves: int = 40_000
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document or in duplicate rows. Returns
    the remaining `text` with its whitespace preserved, the original word count `n_words`,
    `n_removed`, and the `removed` spans as half-open word ranges. Texts with nothing to remove,
    such as null or short ones, are returned unchanged and mostly without a shuffle. Long texts are
    not truncated, and empty input returns no rows. Each task holds about `subtree_leaves` suffixes,
    at roughly 3 KB each.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    keyed_df = documents.select(
        struct(*_document_key_columns()).alias("key"), struct("*").alias("document")
    )
    spans_df = (
        _find_duplicate_spans(
            documents.select(*_document_key_columns(), "text"), window, subtree_leaves
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select(struct(*_DOCUMENT_KEYS).alias("key"), "spans")
    )
    joined_df = join_few(keyed_df, materialize(spans_df, "spans"), "key", hot=[])
    result = tasks.make_text_udf(
        documents.sparkSession, _remove_spans, _DEDUP_RESULT_SCHEMA
    )("document.text", "spans").alias("cut")
    return joined_df.select(result, "document").select(
        "document.doc_id", "cut.*", "document"
    )


def _document_key_columns() -> list[Column]:
    """Return the document key columns. Rows with equal keys are duplicates and get the same spans."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(0))
    return [doc_id.alias("id"), xxhash64("text").alias("text_hash")]


def _find_duplicate_spans(
    texts: DataFrame, window: int, subtree_leaves: int
) -> DataFrame:
    """Return possibly overlapping word ranges that together cover every duplicate window."""
    depth = min(_MAX_PREFIX_LENGTH, math.ceil(window / 2))

    def hash_prefixes(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            find_anchors(Words.split(block["text"]), window, depth).prefixes
        )

    threshold = math.ceil(subtree_leaves * _HOT_KEY_FRACTION)
    frequent_prefixes = tasks.find_frequent_keys(
        texts.select("text"), hash_prefixes, threshold
    )
    num_subtrees = max(math.ceil(frequent_prefixes.total / depth / subtree_leaves), 1)
    prefixes_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_prefixes)
    route = Route.to(num_subtrees, _deduplicate_leaves, _expand_leaves)
    job = _Job(window, depth, num_subtrees, route, threshold, prefixes_broadcast)

    leaves_df = route.deliver(
        tasks.map_blocks(texts, job.deal, parcels.MESSAGE_SCHEMA, LARGE_BLOCK_BYTES)
    )
    # The shuffled leaves are larger than the corpus, and by default Spark does not free them promptly.
    with configured(texts.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        matches_df = materialize(
            tasks.map_groups(leaves_df, ["shard"], job.search, _MATCH_SCHEMA), "repeats"
        )
    cross_subtree_df = (
        matches_df.where(isnotnull("digest"))
        .withColumn("subtrees", count("*").over(Window.partitionBy("digest")))
        .where(col("subtrees") > 1)
    )
    return matches_df.where(isnull("digest")).unionByName(
        cross_subtree_df.drop("subtrees")
    )


@dataclass(frozen=True)
class _Job:
    window: int
    depth: int
    subtrees: int
    route: Route
    threshold: int
    frequent: Broadcast

    def deal(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Partition a block's suffixes by subtree, each with the words its windows cover."""
        suffixes = parcels.concat_records(
            list(map(self._suffixes, tasks.pieces(block, _HASHED_BYTES)))
        )
        yield self.route.parcels(suffixes.pop("subtree"), suffixes)

    def _suffixes(self, block: pa.RecordBatch) -> Records:
        words = Words.split(block["text"])
        anchors = find_anchors(words, self.window, self.depth)
        text_indices = (
            np.searchsorted(words.bounds, anchors.positions, side="right") - 1
        )
        ids, text_hashes = (
            block[name].to_numpy()[text_indices] for name in _DOCUMENT_KEYS
        )
        positions = anchors.positions - words.bounds[text_indices]
        subtree_ids, is_hot = self._assign(
            anchors, compute_salt(ids ^ text_hashes, positions)
        )
        starts = words.edges[anchors.positions - anchors.before].tolist()
        ends = words.edges[anchors.positions + anchors.after].tolist()
        # Intern equal substrings, since highly repetitive text produces one for every word.
        data, interned = words.data.tobytes(), {}
        substrings = (
            interned.setdefault(substring := data[a:b], substring)
            for a, b in zip(starts, ends)
        )
        return {
            "subtree": subtree_ids,
            "id": ids,
            "text_hash": text_hashes,
            "position": positions,
            "words": np.fromiter(substrings, object),
            "before": anchors.before,
            "after": anchors.after,
            "crowded": is_hot,
        }

    def search(self, messages: pa.Table) -> Columns:
        """Return a subtree's duplicate spans, plus a digest per distinct window of a hot prefix."""
        records = parcels.concat_records(
            parcels.unpack_parcels(messages), leaf="before"
        )
        data, before, after, is_hot = (
            records[name] for name in ("words", *_LEAF_COLUMNS)
        )
        leaf_ids, ids, text_hashes, positions = (
            records[name] for name in ("leaf", *_OCCURRENCE_KEYS)
        )
        _, first_occurrences, occurrence_counts = np.unique(
            leaf_ids, return_index=True, return_counts=True
        )
        words = Words.of_spaced(data, arrays.offsets(before + after))
        anchors = words.bounds[:-1] + before
        is_required = is_hot | (occurrence_counts > 1)

        # Every window of a leaf contains its anchor, so the duplicate ones form a contiguous span.
        min_offsets = np.full(len(occurrence_counts), self.window)
        max_offsets = np.full(len(occurrence_counts), -1)
        candidates = []
        candidate_offsets = []
        digests = []
        for offset, members, classes in group_equal_windows(
            words.distinct()[0],
            anchors,
            before,
            after,
            is_required,
            self.window,
            self.depth,
        ):
            duplicates = members[
                arrays.sum_by_label(classes, occurrence_counts[members], 0)[classes] > 1
            ]
            min_offsets[duplicates], max_offsets[duplicates] = (
                np.minimum(min_offsets[duplicates], offset),
                offset,
            )
            representatives = members[np.unique(classes, return_index=True)[1]]
            representatives = representatives[is_hot[representatives]]
            byte_ranges = words.edges[
                anchors[representatives, None] - offset + [0, self.window]
            ].tolist()
            digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in byte_ranges]
            candidates.append(first_occurrences[representatives])
            candidate_offsets.append(np.full(len(representatives), offset))

        matches = np.flatnonzero(max_offsets[leaf_ids] >= 0)
        document_keys = np.stack([ids[matches], text_hashes[matches]])
        document_keys, labels = np.unique(document_keys, axis=1, return_inverse=True)
        labels, starts, ends = arrays.merge_spans(
            labels.ravel(),
            positions[matches] - max_offsets[leaf_ids[matches]],
            positions[matches] - min_offsets[leaf_ids[matches]] + self.window,
        )
        candidates = np.concatenate(candidates)
        window_starts = positions[candidates] - np.concatenate(candidate_offsets)
        return {
            "id": np.append(document_keys[0, labels], ids[candidates]),
            "text_hash": np.append(document_keys[1, labels], text_hashes[candidates]),
            "start": np.append(starts, window_starts),
            "end": np.append(ends, window_starts + self.window),
            "digest": [None] * len(starts) + digests,
        }

    def _assign(
        self, anchors: Anchors, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's subtree and whether its prefix is a hot key."""
        prefix = anchors.prefixes[0]
        counts = np.ones(len(salts), np.int64)
        for longer_prefix in anchors.prefixes:
            prefix = np.where(counts > 0, longer_prefix, prefix)
            counts = self.frequent.value.counts_of(prefix)
        salt = salts % (counts // self.threshold + 1).view(np.uint64)
        return assign_shards(avalanche(prefix + salt), self.subtrees), counts > 0


def _deduplicate_leaves(suffixes: Records) -> Records:
    """Dictionary-encode equal suffixes as one leaf, and concatenate the words of all leaves."""
    leaf_id_by_substring: dict[bytes, int] = {}
    leaf_ids = np.array(
        [
            leaf_id_by_substring.setdefault(substring, len(leaf_id_by_substring))
            for substring in suffixes["words"]
        ]
    )
    first_occurrences = np.unique(leaf_ids, return_index=True)[1]
    encoded = {
        "leaf": leaf_ids,
        "words": np.frombuffer(b"".join(leaf_id_by_substring), np.uint8),
    }
    return (
        suffixes
        | encoded
        | {name: suffixes[name][first_occurrences] for name in _LEAF_COLUMNS}
    )


def _expand_leaves(shared: Records) -> Records:
    words = Words.of_spaced(
        shared["words"], arrays.offsets(shared["before"] + shared["after"])
    )
    substrings = (
        words.data[a:b].tobytes()
        for a, b in pairwise(words.edges[words.bounds].tolist())
    )
    leaf_columns = {name: shared[name] for name in _LEAF_COLUMNS} | {
        "words": np.fromiter(substrings, object)
    }
    leaf_ids = shared.pop("leaf")
    return shared | {name: values[leaf_ids] for name, values in leaf_columns.items()}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    starts, ends = (bounds.to_numpy() for bounds in spans.flatten().flatten())
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    text_indices, starts, ends = arrays.merge_spans(text_indices, starts, ends)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    for text_index, span_indices in arrays.group_indices(text_indices):
        cleaned_texts[text_index] = _remove_word_ranges(
            cleaned_texts[text_index], starts[span_indices], ends[span_indices]
        )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": Words.split(texts).counts,
        "n_removed": arrays.sum_by_label(text_indices, ends - starts, len(texts)),
        "removed": arrays.to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), removed_spans
        ),
    }


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word ranges with their trailing whitespace, and also the leading if one ends the text."""
    in_word = is_word_byte(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
    retained_ranges = zip(
        [0, *word_offsets[ends].tolist()], [*word_offsets[starts].tolist(), len(text)]
    )
    cleaned_text = b"".join(text[a:b] for a, b in retained_ranges)
    return (
        cleaned_text.rstrip() if word_offsets[ends[-1]] == len(text) else cleaned_text
    )

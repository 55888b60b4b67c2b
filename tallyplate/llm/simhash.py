"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnull, struct, xxhash64

from tallyplate.llm import arrays
from tallyplate.llm.components import with_component_leaders
from tallyplate.llm.hamming_join import find_close_pairs
from tallyplate.llm.hashing import xxh64
from tallyplate.llm.tasks import Columns, make_text_udf
from tallyplate.llm.words import Words
from tallyplate.operators import join_many_to_one, sift
from tallyplate.sources import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints within Hamming distance `max_distance` are connected. Each connected component is
    identified by its smallest id, or by null if all its ids are null. Null texts and texts without
    words get fingerprint 0 and are matched like any other. Fingerprints are deduplicated before the
    search, so exact copies add no search cost. Long texts are not truncated, duplicate rows are
    preserved, and empty input returns no rows.
    """
    fingerprints_df, components_df = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    return join_many_to_one(
        fingerprints_df, components_df.select("node", "leader"), "node"
    ).select(
        "claim.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per component: the one with the smallest id, or any one on a tie.

    Text is mostly shuffled only for rows that are dropped or have exact duplicates.
    """
    fingerprints_df, components_df = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    # Cast the key to string so its type matches on both sides and the window and join share a shuffle.
    duplicate_keys_df = (
        join_many_to_one(
            fingerprints_df, components_df.select("node", "leader"), "node"
        )
        .groupBy(col("claim").cast("string").alias("key"))
        .agg(
            every(col("claim") != col("leader")).alias("goes"),
            count("*").alias("copies"),
        )
        .where(col("goes") | (col("copies") > 1))
    )
    duplicate_keys_df = materialize(duplicate_keys_df, "contested")
    keyed_df = documents.select(
        _dedup_priority().cast("string").alias("key"), struct("*").alias("document")
    )
    candidates_df, unmatched_df = sift(keyed_df, duplicate_keys_df, "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduped_df = (
        candidates_df.withColumn("copy", row_number)
        .where(col("copy") == 1)
        .drop("copy")
    )
    return (
        deduped_df.join(duplicate_keys_df.where("goes"), "key", "left_anti")
        .union(unmatched_df)
        .select("document.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash as the bitwise strict majority of its XXH64 shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text
    with fewer than `shingle_words` words forms a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    hashes = xxh64(words.data, words.edges[starts], words.edges[ends] - 1)
    byte_histograms = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = [
        histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in byte_histograms
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and find the connected components of similar fingerprints.

    The first DataFrame has each row's dedup priority (`claim`) and fingerprint (`node`). The second
    has each distinct fingerprint with its minimum `claim` and its component's `leader`.
    """

    def fingerprint_block(texts: pa.Array) -> Columns:
        return {"node": compute_fingerprints(texts, shingle_words)}

    fingerprint = make_text_udf(
        documents.sparkSession, fingerprint_block, "node bigint"
    )("text")["node"]
    fingerprints_df = materialize(
        documents.select(_dedup_priority(), fingerprint.alias("node")), "fingerprints"
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("claim").alias("claim")), "codes"
    )
    edges_df = find_close_pairs(
        nodes_df.select(col("node").alias("code")), max_distance
    )
    return fingerprints_df, with_component_leaders(nodes_df, edges_df)


def _dedup_priority() -> Column:
    """Build the sort key that picks which row to keep. The text hash breaks ties between equal ids."""
    sort_keys = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*sort_keys).alias("claim")

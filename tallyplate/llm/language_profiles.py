"""Per-language word and character n-gram frequencies, learned from labelled examples.

A feature unseen in a language is smoothed to half an occurrence in the largest language. That floor
is shared by all languages, so only the *gain* in log frequency over it is stored, and only for the
languages that contain the feature. Gains are fixed-point integers, so sums are order-independent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, log, struct, when

from tallyplate.llm import arrays, utf8
from tallyplate.llm.hashing import avalanche, xxh64
from tallyplate.llm.tasks import LARGE_BLOCK_BYTES, Columns, map_blocks
from tallyplate.llm.words import SPACE, Words
from tallyplate.operators import join_catalogue
from tallyplate.sources import materialize, staged

# Sentinel n-gram length for whole-word features.
WHOLE_WORD = 0

GAIN_PER_NAT = 1 << 20

_WORD_COUNTS_SCHEMA = "lang string, text binary, hits bigint"
_FEATURE_COUNTS_SCHEMA = "lang string, length int, feature bigint, hits bigint"


@dataclass(frozen=True)
class LanguageProfiles:
    """The `languages`, most frequent first, and a materialized `table` keyed by hashed `feature`.

    Each row holds the feature's n-gram `length`, its total count in `hits`, and `cells`, an array
    of (language index, gain) structs.
    """

    languages: list[str]
    table: DataFrame
    longest_gram: int

    @property
    def backoff(self) -> list[int]:
        """The n-gram lengths to back off to for an out-of-vocabulary word, longest first."""
        return list(range(self.longest_gram, 0, -1))


def train_profiles(examples: DataFrame, longest_gram: int = 5) -> LanguageProfiles:
    """Count the words and n-grams in `text` per `lang`, with no minimum frequency.

    Rows with a null text or language are dropped, and duplicate rows are all counted. A language
    whose texts contain no letters gets no profile.
    """
    labelled_df = examples.select(col("lang").cast("string"), "text").dropna()
    word_counts_df = (
        map_blocks(labelled_df, _count_words, _WORD_COUNTS_SCHEMA, LARGE_BLOCK_BYTES)
        .groupBy("lang", "text")
        .agg(F.sum("hits").alias("hits"))
    )
    feature_counts_df = (
        map_blocks(
            word_counts_df,
            partial(_count_features, longest_gram),
            _FEATURE_COUNTS_SCHEMA,
        )
        .groupBy("lang", "length", "feature")
        .agg(F.sum("hits").alias("hits"))
    )
    with staged(feature_counts_df, "features") as staged_df:
        hits_by_length = array(
            *[_sum_hits_for_length(length) for length in range(longest_gram + 1)]
        )
        totals = staged_df.groupBy("lang").agg(hits_by_length.alias("totals")).collect()
        totals.sort(key=lambda row: (-row.totals[WHOLE_WORD], row.lang))
        gain = F.round(GAIN_PER_NAT * log(col("hits") * col("scales")[col("length")]))
        language_gain = struct("language", gain.cast("bigint").alias("gain"))
        profiles_df = (
            join_catalogue(
                staged_df,
                examples.sparkSession.createDataFrame(_compute_language_scales(totals)),
                "lang",
            )
            .repartition("feature")
            .groupBy("feature")
            .agg(F.min("length"), F.sum("hits"), collect_list(language_gain))
            .toDF("feature", "length", "hits", "cells")
        )
        languages = [row.lang for row in totals]
        return LanguageProfiles(
            languages, materialize(profiles_df, "profiles"), longest_gram
        )


def extract_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    return Words.folded(texts, "LM")


def extract_features(
    words: Words, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of one length, and each one's source position in `word_indices`.

    N-grams of two or more characters include the spaces around the word.
    """
    starts = words.edges[word_indices]
    ends = words.edges[word_indices + 1]
    if length == WHOLE_WORD:
        return avalanche(xxh64(words.data, starts, ends - 1)).view(np.int64), np.arange(
            len(word_indices)
        )
    data = np.append(np.uint8(SPACE), words.data)
    char_offsets = np.append(np.flatnonzero(utf8.is_char_start(data)), len(data))
    margin = int(length == 1)
    first_chars = np.searchsorted(char_offsets, starts) + margin
    ngram_counts = np.maximum(
        np.searchsorted(char_offsets, ends) - margin - first_chars + 2 - length, 0
    )
    ngram_starts = arrays.concat_ranges(first_chars, ngram_counts)
    hashes = xxh64(
        data, char_offsets[ngram_starts], char_offsets[ngram_starts + length]
    )
    return hashes.view(np.int64), np.repeat(np.arange(len(word_indices)), ngram_counts)


def _compute_language_scales(totals: list) -> pa.Table:
    """Return each language's index and, per length, one hit's frequency relative to the floor."""
    max_totals = np.max([row.totals for row in totals] or [0], axis=0)
    scales = [2 * max_totals / np.maximum(row.totals, 1) for row in totals]
    column_types = {
        "lang": pa.string(),
        "language": pa.int32(),
        "scales": pa.list_(pa.float64()),
    }
    columns = [[row.lang for row in totals], list(range(len(totals))), scales]
    return pa.table(columns, schema=pa.schema(column_types))


def _count_words(block: pa.RecordBatch) -> Iterator[Columns]:
    for language, rows in _group_by_language(block):
        word_ids, words = extract_letter_words(rows["text"]).distinct()
        yield {
            "lang": pa.repeat(language, len(words)),
            "text": words,
            "hits": np.bincount(word_ids),
        }


def _count_features(longest_gram: int, block: pa.RecordBatch) -> Iterator[Columns]:
    for language, rows in _group_by_language(block):
        words = Words.split(rows["text"])
        for length in range(longest_gram + 1):
            hashes, word_indices = extract_features(
                words, np.arange(len(words)), length
            )
            feature_ids, unique_hashes = pd.factorize(hashes)
            yield {
                "lang": pa.repeat(language, len(unique_hashes)),
                "length": np.full(len(unique_hashes), length),
                "feature": unique_hashes,
                "hits": arrays.sum_by_label(
                    feature_ids,
                    rows["hits"].to_numpy()[word_indices],
                    len(unique_hashes),
                ),
            }


def _group_by_language(
    block: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in block["lang"].unique():
        yield language, block.filter(pc.equal(block["lang"], language))


def _sum_hits_for_length(length: int) -> Column:
    return F.sum(when(col("length") == length, col("hits")).otherwise(0))

"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word found in the profiles is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its known character n-grams, at the longest length with a match.

The profiles grow with the corpus, so only the most frequent features are broadcast. Words missing
from the broadcast are marked as *pending* and resolved by a join with the full profile table.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    desc,
    exp,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    rank,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyplate.llm import arrays
from tallyplate.llm.hashing import digest
from tallyplate.llm.language_profiles import (
    GAIN_PER_NAT,
    WHOLE_WORD,
    LanguageProfiles,
    extract_features,
    extract_letter_words,
)
from tallyplate.llm.learning import select_top_within_budget
from tallyplate.llm.tasks import Columns, map_blocks, make_text_udf
from tallyplate.llm.words import Words
from tallyplate.operators import join_few, join_many_to_one
from tallyplate.sources import materialize

UNDETERMINED = "und"

_PARTIAL_SCORES_SCHEMA = (
    "n_words bigint, gains array<bigint>, votes array<bigint>, "
    "pending array<struct<feature: bigint, text: binary, hits: bigint>>"
)

# Each word expands into many n-grams, so words use a smaller block size than texts.
_WORD_BLOCK_BYTES = 1 << 18


def predict_languages(
    documents: DataFrame, profiles: LanguageProfiles, broadcast_weights: int = 1_000_000
) -> DataFrame:
    """Return each row's `doc_id`, text `digest` and the language predicted from its full text.

    `lang_pred` is the most likely language and `score` is its probability, which approaches 1 for
    almost any long text. `agreement`, the fraction of words that score highest in that language,
    does not saturate in this way.

    Null texts and texts without letters get `und` with zero scores, as do all texts if the profiles
    contain no languages. Ties resolve to the most common language, so a text in an unknown script
    gets that language, with a score of one over the number of languages and zero agreement.
    Duplicate rows each get a prediction, and an empty input returns no rows. At most
    `broadcast_weights` profile cells are broadcast to executors; this does not affect the result.
    """
    spark = documents.sparkSession
    top_profiles = _HeldProfiles.of(profiles, broadcast_weights)
    profiles_bc = spark.sparkContext.broadcast(top_profiles)
    partial_scores = make_text_udf(
        spark, lambda texts: profiles_bc.value.tally(texts), _PARTIAL_SCORES_SCHEMA
    )("text").alias("tally")
    scores_df = documents.select(
        "doc_id", digest("text").alias("digest"), partial_scores
    )
    scores_df = scores_df.select("doc_id", "digest", "tally.*")
    if not top_profiles.is_complete:
        scores_df = _add_pending_word_scores(scores_df, profiles, profiles_bc)

    max_gain = array_max("gains")
    has_words = col("n_words") > 0
    best_index = array_position("gains", max_gain).cast("int") - 1
    odds = transform("gains", lambda gain: exp((gain - max_gain) / GAIN_PER_NAT))
    score = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    language = get(lit(profiles.languages).cast("array<string>"), best_index)
    return scores_df.select(
        "doc_id",
        "digest",
        when(has_words, language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_words, score).otherwise(0.0).alias("score"),
        zeroifnull(try_divide(get("votes", best_index), "n_words")).alias("agreement"),
    )


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, broadcast_weights: int = 1_000_000
) -> DataFrame:
    """Like `predict_languages`, with each input row as a `document` struct. May shuffle the texts."""
    predictions_df = _deduplicate_by_digest(
        predict_languages(documents, profiles, broadcast_weights)
    )
    joined_df = join_many_to_one(_with_digests(documents), predictions_df, "digest")
    return joined_df.select(
        "document.doc_id", "lang_pred", "score", "agreement", "document"
    )


def drop_unknown_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_agreement: float
) -> DataFrame:
    """Keep rows with a positive `agreement` of at least `min_agreement`, filling in a null `lang`.

    Only texts that are dropped or filled in are shuffled. If the profiles contain no languages,
    nothing can be classified, so this warns and returns every row containing a letter unchanged.
    """
    if not profiles.languages:
        with_letters_df = documents.where(col("text").rlike(r"\p{L}"))
        if not with_letters_df.isEmpty():
            warnings.warn(
                "no language was learned, so no text is dropped for its language"
            )
        return with_letters_df
    predictions_df = _deduplicate_by_digest(predict_languages(documents, profiles))
    keyed_df = _with_digests(documents)
    is_known = (col("agreement") > 0) & (col("agreement") >= min_agreement)
    rejected_df = materialize(
        predictions_df.where(~is_known).select("digest"), "rejected"
    )
    labelled_df = join_few(
        keyed_df.where(isnotnull("document.lang")), rejected_df, "digest", "left_anti"
    )
    unlabelled_df = keyed_df.where(isnull("document.lang"))
    filled_df = join_many_to_one(
        unlabelled_df, predictions_df.where(is_known), "digest"
    ).select(col("document").withField("lang", col("lang_pred")).alias("document"))
    return labelled_df.select("document").union(filled_df).select("document.*")


@dataclass(frozen=True)
class _HeldProfiles:
    """The profile features broadcast to executors. The cells of feature i start at `bounds[i]`."""

    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    language_count: int
    backoff: list[int]
    is_complete: bool

    @classmethod
    def of(cls, profiles: LanguageProfiles, max_cells: int) -> "_HeldProfiles":
        num_cells = size("cells")
        top_rows, is_complete = select_top_within_budget(
            profiles.table, "hits", "feature", max_cells, num_cells
        )
        top_rows = top_rows.select("feature", "cells").toArrow()
        cells = top_rows["cells"].combine_chunks()
        offsets = arrays.offsets(cells.value_lengths().to_numpy())
        columns = (
            np.asarray(column, np.int32)
            for column in (offsets, *cells.flatten().flatten())
        )
        features = pd.Index(top_rows["feature"].to_numpy())
        return cls(
            features, *columns, len(profiles.languages), profiles.backoff, is_complete
        )

    def tally(self, texts: pa.Array) -> Columns:
        """Sum each text's word gains and votes per language, excluding pending words."""
        words = extract_letter_words(texts)
        num_languages = self.language_count
        word_ids, word_strings = words.distinct()
        vocabulary = Words.split(word_strings)
        word_gains, unresolved = self._word_gains(vocabulary)
        gains = [
            arrays.sum_by_label(words.owners, row[word_ids], len(texts))
            for row in word_gains
        ]
        # A word with no gain maps to the placeholder first row, so it votes for no language.
        best_languages = np.vstack(
            [np.zeros(len(vocabulary), np.int32), word_gains]
        ).argmax(axis=0)
        vote_keys = words.owners * (num_languages + 1) + best_languages[word_ids]
        votes = np.bincount(
            vote_keys, minlength=len(texts) * (num_languages + 1)
        ).reshape(len(texts), -1)

        unresolved = unresolved[:0] if self.is_complete else unresolved
        pending_ids = np.full(len(vocabulary), -1)
        pending_ids[unresolved] = np.arange(len(unresolved))
        text_word_keys = (words.owners * len(unresolved) + pending_ids[word_ids])[
            pending_ids[word_ids] >= 0
        ]
        text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
        text_indices, word_indices = np.divmod(text_word_keys, len(unresolved))
        features = extract_features(vocabulary, unresolved, WHOLE_WORD)[0][word_indices]
        pending = (
            features,
            word_strings.take(unresolved[word_indices]).cast(pa.binary()),
            counts,
        )
        pending = pa.StructArray.from_arrays(pending, ["feature", "text", "hits"])

        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        text_offsets = np.arange(len(texts) + 1) * num_languages
        return {
            "n_words": pc.if_else(has_letter, words.counts * (num_languages > 0), 0),
            "gains": arrays.to_list_array(
                text_offsets, np.array(gains, np.int64).T.ravel()
            ),
            "votes": arrays.to_list_array(text_offsets, votes[:, 1:].ravel()),
            "pending": arrays.to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), pending
            ),
        }

    def needed_grams(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each unknown word's n-grams, down to the first length with a match in the broadcast."""
        words = Words.split(block["text"])
        unresolved = np.arange(len(block))
        for length in self.backoff:
            ngrams, word_indices = extract_features(words, unresolved, length)
            yield {
                "word": block["feature"].take(unresolved[word_indices]),
                "feature": ngrams,
            }
            unresolved = np.delete(
                unresolved, word_indices[self.features.get_indexer(ngrams) >= 0]
            )

    def _word_gains(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-word gain matrix and the indices of words with no matching feature."""
        gains = np.zeros((self.language_count, len(words)), np.int32)
        unresolved = np.arange(len(words))
        for length in [WHOLE_WORD, *self.backoff] if self.is_complete else [WHOLE_WORD]:
            hashes, word_indices = extract_features(words, unresolved, length)
            matches = self.features.get_indexer(hashes)
            matches, word_indices = matches[matches >= 0], word_indices[matches >= 0]
            cell_counts = self.bounds[matches + 1] - self.bounds[matches]
            cell_indices = arrays.concat_ranges(self.bounds[matches], cell_counts)
            match_counts = np.bincount(word_indices, minlength=len(unresolved))
            flat_indices = self.languages[cell_indices] * np.int64(
                len(unresolved)
            ) + np.repeat(word_indices, cell_counts)
            totals = arrays.sum_by_label(
                flat_indices, self.gains[cell_indices], len(gains) * len(unresolved)
            )
            gains[:, unresolved] = totals.reshape(
                len(gains), len(unresolved)
            ) // np.maximum(match_counts, 1)
            unresolved = unresolved[match_counts == 0]
        return gains, unresolved


def _add_pending_word_scores(
    scores_df: DataFrame, profiles: LanguageProfiles, profiles_bc: Broadcast
) -> DataFrame:
    """Add the contribution of the pending words to each row's `gains` and `votes`."""
    scores_df = materialize(
        scores_df.withColumn("row", monotonically_increasing_id()), "tallies"
    )
    words_df = profiles.table.where(col("length") == WHOLE_WORD).select(
        "feature", "cells"
    )
    pending_df = join_many_to_one(
        scores_df.select("row", inline("pending")), words_df, "feature", "left"
    )
    pending_df = materialize(
        pending_df.withColumn("text", when(isnull("cells"), col("text"))), "pending"
    )
    unknown_df = pending_df.where(isnotnull("text")).drop("cells")
    backoff_df = _compute_backoff_gains(
        unknown_df.select("feature", "text").distinct(), profiles, profiles_bc
    )
    known_df = pending_df.where(isnull("text"))
    resolved_df = known_df.unionByName(
        join_many_to_one(unknown_df, backoff_df, "feature")
    )

    max_gain = array_max("cells.gain")
    best_language = array_min(
        F.filter("cells", lambda cell: cell.gain == max_gain).language
    )
    votes = when(col("language") == col("choice"), col("hits"))
    increments_df = (
        resolved_df.select(
            "row", "hits", best_language.alias("choice"), inline("cells")
        )
        .groupBy("row", "language")
        .agg(
            F.sum(col("hits") * col("gain")).alias("gains"), F.sum(votes).alias("votes")
        )
        .groupBy("row")
        .agg(collect_list(struct("language", struct("gains", "votes"))).alias("added"))
        .withColumn("added", map_from_entries("added"))
    )

    def add_increments(name: str) -> Column:
        return transform(name, lambda x, i: x + zeroifnull(col("added")[i][name]))

    return scores_df.join(increments_df, "row", "left").withColumns(
        {n: add_increments(n) for n in ("gains", "votes")}
    )


def _compute_backoff_gains(
    words_df: DataFrame, profiles: LanguageProfiles, profiles_bc: Broadcast
) -> DataFrame:
    """Compute each unknown word's `cells` as the mean gains of its longest known n-grams."""

    def extract_ngrams(block: pa.RecordBatch) -> Iterator[Columns]:
        return profiles_bc.value.needed_grams(block)

    ngrams_df = map_blocks(
        words_df, extract_ngrams, "word bigint, feature bigint", _WORD_BLOCK_BYTES
    )
    matched_df = join_many_to_one(
        ngrams_df, profiles.table.where(col("length") != WHOLE_WORD), "feature"
    )
    longest_first = Window.partitionBy("word").orderBy(desc("length"))
    window_columns = {
        "rank": rank().over(longest_first),
        "grams": count("*").over(longest_first),
    }
    return (
        matched_df.withColumns(window_columns)
        .where(col("rank") == 1)
        .select("word", "grams", inline("cells"))
        .groupBy("word", "grams", "language")
        .agg(expr("sum(gain) DIV grams").alias("gain"))
        .groupBy(col("word").alias("feature"))
        .agg(collect_list(struct("language", "gain")).alias("cells"))
    )


def _deduplicate_by_digest(predictions_df: DataFrame) -> DataFrame:
    return materialize(predictions_df.drop("doc_id").distinct(), "languages")


def _with_digests(documents: DataFrame) -> DataFrame:
    return documents.select(
        digest("text").alias("digest"), struct("*").alias("document")
    )

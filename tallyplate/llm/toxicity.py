"""Toxicity grading by ordinal regression on word and stem densities.

Every term in the training examples is a candidate for a positive or negative weight, and elastic
net regularization selects among them. The density matrix is a DataFrame with one row per term.
Training uses an active-set method: executors compute the loss gradient for all terms, and only
terms whose gradient magnitude exceeds the L1 penalty are collected and fitted on the driver. Once
no such terms remain, the fit is optimal over the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from tallyplate.llm import ordinal
from tallyplate.llm.hashing import avalanche, xxh64
from tallyplate.llm.learning import sample_labelled_documents
from tallyplate.llm.ordinal import Features, ElasticNetPenalty
from tallyplate.llm.tasks import Columns, map_blocks, map_documents
from tallyplate.llm.words import Words
from tallyplate.sources import staged

# Longer words also emit a prefix of this many bytes as a stem, shared by their inflected forms.
_STEM_BYTES = 6

# Smoothing added to the word count, so that a single word cannot dominate a very short text.
_PRIOR_WORDS = 20

# Densities saturate toward this value, so that repetitive text cannot amplify a tiny weight.
_SATURATION = 10

# Each round adds at most this many terms, or the current active set size if that is larger.
_FIRST_ROUND_TERMS = 1024
_MAX_TOLERANCE = 1.0


@dataclass(frozen=True)
class SeverityModel:
    """Term hashes with their weights, and the thresholds between consecutive `grades`."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        words = Words.folded(texts)
        hashes, text_indices = _terms(words)
        features = _compute_term_densities(
            words, text_indices, self._index.get_indexer(hashes)
        )
        return ordinal.rank_probabilities(
            features.times(self.weights, len(texts)), self.thresholds
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    split_flags_into: int = 1,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> SeverityModel:
    """Train a model on `labels` (`doc_id`, `label`), where 0 is clean and higher is more toxic.

    Uses at most `max_rows` labelled documents, without truncating texts or pruning terms; see
    `sample_labelled_documents` for how null and duplicate ids are handled. For binary 0/1 labels,
    `split_flags_into` ranks the positive examples by an initial fit and splits them into that many
    quantile grades. Those grades reflect the density of abusive terms, not human judgement. With
    no training examples, the model assigns grade 0 to every text.
    """
    if min(penalty) <= 0:
        raise ValueError("both parts of the penalty must be above 0")
    with staged(
        sample_labelled_documents(documents, labels, max_rows), "examples"
    ) as examples:
        label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        targets = label_table["label"].to_numpy()
        if len(grades := np.unique(targets)) < 2:
            no_terms = np.zeros(0, np.uint64), np.zeros(0)
            return SeverityModel(*no_terms, np.zeros(0), np.append(grades, 0)[:1])
        with staged(
            _build_term_table(examples, label_table["doc_id"].to_numpy()), "terms"
        ) as table:
            fit_state = _FitState(table, penalty)
            model = fit_state.fit(targets)
            if split_flags_into > 1 and grades.tolist() == [0, 1]:
                severity = fit_state.severity(len(targets))
                cut_numbers = np.arange(1, split_flags_into)
                cut_points = np.quantile(
                    severity[targets == 1], cut_numbers / split_flags_into
                )
                model = fit_state.fit(
                    targets * (1 + np.searchsorted(cut_points, severity))
                )
            return model


def score_toxicity(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Predict the `expected_severity` and most likely `grade` of each text, without truncation.

    `score` is the probability of any grade above 0, and `toxic` is true if it is at least `cutoff`.
    Ties go to the lower grade. Null and empty texts score like any other text with no weighted
    terms. Duplicate rows are each scored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        probs = broadcast_model.value.grade_probabilities(texts)
        grades = broadcast_model.value.grades
        toxic_prob = np.minimum(probs[:, grades > 0].sum(axis=1), 1.0)
        return {
            "toxic": toxic_prob >= cutoff,
            "score": toxic_prob,
            "expected_severity": probs @ grades,
            "grade": grades[probs.argmax(axis=1)],
        }

    schema = "toxic boolean, score double, expected_severity double, grade int"
    return map_documents(documents, score_batch, schema)


class _FitState:
    """The active set of terms and their weights, used to warm-start the next fit."""

    def __init__(self, table: DataFrame, penalty: ElasticNetPenalty):
        self._table, self._penalty = table, penalty
        self._terms = np.zeros(0, np.int64)
        self._weights = np.zeros(0)
        self._features = Features(self._terms, self._terms, self._weights)

    def severity(self, text_count: int) -> np.ndarray:
        """Return the latent severity of each example."""
        return self._features.times(self._weights, text_count)

    def fit(self, labels: np.ndarray) -> SeverityModel:
        """Alternately fit and expand the active set until no other term would get a nonzero weight.

        The solver tolerance scales with how far the largest remaining gradient exceeds the L1
        penalty, which avoids wasting precision on early rounds.
        """
        grades, ranks = np.unique(labels, return_inverse=True)
        thresholds = ordinal.init_thresholds(ranks)
        tolerance = _MAX_TOLERANCE
        while True:
            self._weights, thresholds = ordinal.fit(
                self._features,
                ranks,
                self._weights,
                thresholds,
                self._penalty,
                tolerance,
            )
            gradients = ordinal.compute_loss(
                self.severity(len(ranks)), thresholds, ranks
            ).by_severity
            max_violation = self._fetch_steepest(gradients) - self._penalty.lasso
            if max_violation <= 0 and tolerance == ordinal.TOLERANCE:
                is_nonzero = self._weights != 0
                terms = self._terms[is_nonzero].view(np.uint64)
                return SeverityModel(
                    terms, self._weights[is_nonzero], thresholds, grades
                )
            tolerance = np.clip(max_violation / 10, ordinal.TOLERANCE, _MAX_TOLERANCE)

    def _fetch_steepest(self, severity_gradients: np.ndarray) -> float:
        """Add terms whose gradient magnitude exceeds the L1 penalty; return the largest, or 0."""
        active_terms = self._terms
        min_gradient = self._penalty.lasso + ordinal.TOLERANCE

        def select_candidates(block: pa.RecordBatch) -> Iterator[Columns]:
            term_matrix = _to_features(block["cells"]).transposed()
            abs_gradients = np.abs(term_matrix.times(severity_gradients, len(block)))
            selected = np.flatnonzero(abs_gradients > min_gradient)
            selected = selected[~np.isin(block["term"].take(selected), active_terms)]
            terms, cells = block.take(selected).columns
            yield {"term": terms, "cells": cells, "slope": abs_gradients[selected]}

        candidates = map_blocks(
            self._table,
            select_candidates,
            f"{self._table.schema.toDDL()}, slope double",
        )
        max_new_terms = max(len(active_terms), _FIRST_ROUND_TERMS)
        new_terms = (
            candidates.orderBy(desc("slope"), "term").limit(max_new_terms).toArrow()
        )
        rows, columns, values = _to_features(new_terms["cells"].combine_chunks())
        new_features = rows, columns + len(active_terms), values
        self._features = Features(*map(np.append, self._features, new_features))
        self._terms = np.append(active_terms, new_terms["term"].to_numpy())
        self._weights = np.append(self._weights, np.zeros(len(new_terms)))
        return new_terms["slope"].to_numpy().max(initial=0)


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, and the index of the text containing it."""
    long_words = np.flatnonzero(np.diff(words.edges) > _STEM_BYTES + 1)
    stem_hashes = avalanche(
        xxh64(
            words.data, words.edges[long_words], words.edges[long_words] + _STEM_BYTES
        )
    )
    return np.append(words.hashes(), stem_hashes), np.append(
        words.owners, words.owners[long_words]
    )


def _compute_term_densities(
    words: Words, text_indices: np.ndarray, term_ids: np.ndarray
) -> Features:
    """Build a sparse text-by-term matrix of occurrences per 100 words. Term id -1 is skipped."""
    cell_keys, counts = np.unique(
        (term_ids * len(words.counts) + text_indices)[term_ids >= 0], return_counts=True
    )
    term_ids, text_indices = np.divmod(cell_keys, len(words.counts))
    densities = 100 * counts / (words.counts[text_indices] + _PRIOR_WORDS)
    return Features(text_indices, term_ids, densities / (1 + densities / _SATURATION))


def _build_term_table(examples: DataFrame, ids: np.ndarray) -> DataFrame:
    """Build an inverted index from each `term` to its `cells`, at most one per example."""

    def extract_cells(block: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.folded(block["text"])
        hashes, text_indices = _terms(words)
        term_ids, unique_hashes = pd.factorize(hashes.view(np.int64))
        rows, columns, densities = _compute_term_densities(
            words, text_indices, term_ids
        )
        example_indices = np.searchsorted(ids, block["doc_id"].to_numpy())
        yield {
            "term": unique_hashes[columns],
            "place": example_indices[rows],
            "density": densities,
        }

    cells_df = map_blocks(
        examples, extract_cells, "term bigint, place int, density double"
    )
    sorted_cells = sort_array(collect_list(struct("place", "density")))
    return cells_df.repartition("term").groupBy("term").agg(sorted_cells.alias("cells"))


def _to_features(cells: pa.Array) -> Features:
    example_indices, densities = (
        column.to_numpy() for column in cells.flatten().flatten()
    )
    return Features(
        example_indices,
        np.repeat(np.arange(len(cells)), cells.value_lengths()),
        densities,
    )

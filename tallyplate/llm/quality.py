"""Text quality scoring with random-indexing word vectors and a small, calibrated neural network.

Every word has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours throughout the corpus (Kanerva, Kristofersson and Holst, 2000). Case and
punctuation are preserved because they are strong signals for separating junk from prose.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, xxhash64

from tallyplate.llm.hashing import avalanche
from tallyplate.llm.learning import (
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from tallyplate.llm.tasks import (
    LARGE_BLOCK_BYTES,
    Columns,
    map_documents,
    sum_block_vectors,
)
from tallyplate.llm.words import Words

_NONZEROS_PER_VECTOR = 4
_POOLING_BATCH_SIZE = 1024
_STEPS = 1500
_RATE = 0.01
_BATCH_ROWS = 256
_DECAY = 1e-3

# Every nth example is held out from training and used for temperature scaling.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 100, 301)


@dataclass(frozen=True)
class Network:
    """A two-layer network with standardised inputs and temperature-scaled logits."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return standardised inputs, hidden activations and raw logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.layers(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by hash bucket, and the network that classifies a text's pooled vectors."""

    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    buckets: int = 1 << 15,
    dimensions: int = 64,
    hidden_units: int = 32,
) -> QualityModel:
    """Learn word vectors from all texts, and train the network on `labels` (`doc_id`, `label`).

    Label 1 marks a good text. The network is trained on at most `max_rows` labelled documents,
    excluding those without words. Words are hashed into `buckets`, which fixes the model size.
    With no training examples, every text that contains words scores 0.5.
    """
    vectors = word_vectors(documents, buckets, dimensions)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> Columns:
        return {"features": list(pool_word_vectors(texts, broadcast_vectors.value))}

    sample_df = sample_labelled_documents(documents, labels, max_rows)
    examples = (
        map_documents(sample_df, extract_features, "features array<float>")
        .select(xxhash64("doc_id").alias("draw"), "features", "document.label")
        .where(array_max("features") > 0)
        .toArrow()
        .sort_by("draw")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    is_positive = examples["label"].to_numpy() > 0
    network = fit_network(
        features.reshape(-1, 2 * dimensions), is_positive, hidden_units
    )
    return QualityModel(vectors, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Compute each document's `score`, the probability that its text is of good quality.

    Null texts and texts without words score 0. Texts are never truncated, duplicate rows are each
    scored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        features = pool_word_vectors(texts, broadcast_model.value.word_vectors)
        return {
            "score": broadcast_model.value.network.probabilities(features)
            * features.any(axis=1)
        }

    return map_documents(documents, score_batch, "score double")


def word_vectors(documents: DataFrame, buckets: int, dimensions: int) -> np.ndarray:
    """Return the sum of each bucket's context vector and index vector, both scaled to unit length.

    The context vector captures co-occurrence. The index vector distinguishes words that occur in
    similar contexts.
    """

    def sum_context_vectors(block: pa.RecordBatch) -> np.ndarray:
        words = Words.split(block["text"])
        bucket_ids = _hash_to_buckets(words, buckets)
        is_same_document = np.diff(words.owners) == 0
        left = bucket_ids[:-1][is_same_document]
        right = bucket_ids[1:][is_same_document]
        total = np.zeros(buckets * dimensions, np.int64)
        for positions, signs in _generate_index_entries(buckets, dimensions):
            np.add.at(total, left * dimensions + positions[right], signs[right])
            np.add.at(total, right * dimensions + positions[left], signs[left])
        return total

    index_vectors = build_index_vectors(buckets, dimensions)
    total = sum_block_vectors(
        documents.select("text"), sum_context_vectors, LARGE_BLOCK_BYTES
    )
    context_vectors = (
        np.zeros_like(index_vectors)
        if total is None
        else total.reshape(index_vectors.shape)
    )
    return (_clip_row_norms(context_vectors) + _clip_row_norms(index_vectors)).astype(
        np.float32
    )


def build_index_vectors(buckets: int, dimensions: int) -> np.ndarray:
    """Build a deterministic, sparse vector of random signs for each bucket."""
    vectors = np.zeros((buckets, dimensions))
    for positions, signs in _generate_index_entries(buckets, dimensions):
        vectors[np.arange(buckets), positions] += signs
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector and mean absolute difference of consecutive vectors.

    The first difference is taken from the zero vector. Differences are small where a text repeats
    the same word consecutively.
    """
    words = Words.split(texts)
    totals = np.zeros((len(texts), 2, vectors.shape[1]))
    for total, bucket_ids in zip(
        totals, np.split(_hash_to_buckets(words, len(vectors)), words.bounds[1:-1])
    ):
        for start in range(0, len(bucket_ids), _POOLING_BATCH_SIZE):
            batch = vectors.take(
                bucket_ids[start : start + _POOLING_BATCH_SIZE], axis=0
            )
            diffs = np.empty_like(batch)
            ones = np.ones(len(batch), np.float32)
            diffs[0] = batch[0] - (vectors[bucket_ids[start - 1]] if start else 0)
            np.subtract(batch[1:], batch[:-1], out=diffs[1:])
            total += ones @ batch, ones @ np.abs(diffs, out=diffs)
    means = totals.reshape(len(texts), -1) / np.maximum(words.counts, 1)[:, None]
    return means.astype(np.float32)


def fit_network(
    features: np.ndarray, is_positive: np.ndarray, hidden_units: int
) -> Network:
    """Train with cross-entropy loss, then calibrate the temperature on held-out rows."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    is_held_out = (
        np.arange(len(features)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train_features = features[~is_held_out].astype(np.float64)
    targets = is_positive[~is_held_out]
    has_both_classes = 0 < targets.sum() < len(targets)
    network = Network(
        centre=(
            train_features.mean(axis=0) if has_both_classes else np.zeros(num_features)
        ),
        spread=(
            train_features.std(axis=0) + 1e-3
            if has_both_classes
            else np.ones(num_features)
        ),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(is_positive.sum() + 1) / ((~is_positive).sum() + 1)]),
    )
    if not has_both_classes:
        return network
    # Input noise regularises small training sets by favouring signals shared by many features.
    noise_std = network.spread * min(3 * np.sqrt(num_features / len(train_features)), 1)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(train_features), size=_BATCH_ROWS)
        noise = rng.normal(0, noise_std, (_BATCH_ROWS, num_features))
        inputs, hidden, logits = network.layers(train_features[batch_indices] + noise)
        output_grad = (sigmoid(logits) - targets[batch_indices]) / _BATCH_ROWS
        hidden_grad = np.outer(output_grad, network.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _DECAY * network.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _DECAY * network.output_weights,
            output_grad.sum(keepdims=True),
        ]

    hidden_params = [network.hidden_weights, network.hidden_bias]
    optimize_with_adam(
        [*hidden_params, network.output_weights, network.output_bias],
        compute_gradients,
        _STEPS,
        _RATE,
    )
    logits = network.layers(features[is_held_out])[-1]
    return replace(
        network, temperature=fit_temperature(logits, is_positive[is_held_out])
    )


def fit_temperature(logits: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 for empty input.

    Targets are smoothed as in Platt (1999) to avoid overconfidence on perfectly separated data.
    """
    if not len(logits):
        return 1.0
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _hash_to_buckets(words: Words, buckets: int) -> np.ndarray:
    return (words.hashes() % buckets).view(np.int64)


def _generate_index_entries(
    buckets: int, dimensions: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-bucket positions and signs for each non-zero entry of the index vectors."""
    hashes = (avalanche(np.arange(1, _NONZEROS_PER_VECTOR * buckets + 1)) >> 1).view(
        np.int64
    )
    return [
        ((row >> 1) % dimensions, 2 * (row & 1) - 1)
        for row in hashes.reshape(-1, buckets)
    ]


def _clip_row_norms(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

"""Test random-indexing word vectors, the neural classifier built on them, and its calibration."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, when

from tallyplate.llm import quality, queries
from tallyplate.llm.learning import sample_labelled_documents, sigmoid
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows


def test_word_vectors_sum_neighbour_index_vectors(spark):
    texts = [samples.random_text(random.Random(n), n, "ab", 4) for n in range(30)]
    bucket_ids = [
        [xxhash.xxh64_intdigest(w, 42) % 64 for w in brute_force.split_words(t)]
        for t in texts
    ]
    index_vectors = quality.build_index_vectors(64, 16)
    context_vectors = np.zeros_like(index_vectors)
    for left, right in (pair for ids in bucket_ids for pair in zip(ids, ids[1:])):
        context_vectors[left] += index_vectors[right]
        context_vectors[right] += index_vectors[left]
    expected = sum(
        v / np.linalg.norm(v, axis=1, keepdims=True).clip(1)
        for v in (index_vectors, context_vectors)
    )
    vectors = quality.word_vectors(samples.make_documents_df(spark, texts), 64, 16)
    assert np.allclose(vectors, expected, atol=1e-6)
    token_vectors = vectors[bucket_ids[-1] * 100]
    pooled = quality.pool_word_vectors(pa.array([None, f"{texts[-1]} " * 100]), vectors)
    assert not pooled[0].any()
    abs_diffs = np.abs(np.diff(token_vectors, axis=0, prepend=0))
    assert np.allclose(
        pooled[1],
        np.append(token_vectors.mean(axis=0), abs_diffs.mean(axis=0)),
        atol=1e-4,
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    network = quality.fit_network(points[:2000], labels[:2000], hidden_units=16)
    assert (
        (network.probabilities(points[2000:]) > 0.5) == labels[2000:]
    ).mean() >= 0.95


def test_network_matches_reference_forward_pass():
    points = np.random.default_rng(0).normal(size=(200, 3))
    network = quality.fit_network(
        points, points[:, 0] > points[:, 1] ** 2, hidden_units=4
    )
    for point, actual in zip(points.tolist(), network.probabilities(points)):
        inputs = [
            (x - mean) / scale
            for x, mean, scale in zip(point, network.centre, network.spread)
        ]
        log_odds = network.output_bias[0]
        for unit, bias in enumerate(network.hidden_bias):
            pre_activation = bias + sum(
                x * row[unit] for x, row in zip(inputs, network.hidden_weights)
            )
            log_odds += max(pre_activation, 0) * network.output_weights[unit]
        assert actual == pytest.approx(
            (1 + math.tanh(log_odds / network.temperature / 2)) / 2
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_quality = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_corpus_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, modified_df = (
        queries.quality_scores(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert_same_rows(collect_rows(modified_df), collect_rows(baseline_df))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 5000)
    labels = rng.random(5000) < sigmoid(log_odds)
    assert quality.fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = predictions_df.toPandas().groupby("quality").predicted.mean()
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.15


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = samples.make_documents_df(spark, ["a"] * 50)
    labels_df = samples.make_labels_df(spark, [1, None] * 40)
    sampled_rows = collect_rows(sample_labelled_documents(documents_df, labels_df, 10))
    resampled_df = sample_labelled_documents(
        documents_df.union(documents_df).repartition(5), labels_df.union(labels_df), 10
    )
    assert len(sampled_rows) == 10
    assert_same_rows(collect_rows(resampled_df), sampled_rows)


def test_edge_case_rows_are_scored_and_preserved(spark):
    documents_df = samples.make_edge_case_documents_df(spark)
    labels_df = samples.make_labels_df(spark, [0, 1, None] * 4)
    model = quality.train_quality_model(documents_df, labels_df, buckets=64)
    scored_df = quality.score_quality(documents_df, model).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        collect_rows(scored_df.select("document.*")), collect_rows(documents_df)
    )


def test_empty_training_set_gives_nonblank_texts_neutral_score(spark):
    empty_df = samples.make_documents_df(spark, [])
    model = quality.train_quality_model(
        empty_df, samples.make_labels_df(spark, []), buckets=64
    )
    assert quality.score_quality(empty_df, model).isEmpty()
    scored_df = quality.score_quality(
        samples.make_documents_df(spark, ["a b", " ", None]), model
    )
    assert collect_rows(scored_df.select("score")) == [(0.5,), (0,), (0,)]

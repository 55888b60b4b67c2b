"""Tests for ordinal regression of toxicity severity. All abusive words here are made up."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyplate.llm import ordinal, queries, toxicity
from tallyplate.llm.hashing import avalanche
from tallyplate.llm.toxicity import score_toxicity, train_severity_model
from tests.llm import samples
from tests.support import assert_same_rows, collect_rows

INSULTS = ["", "Blarg!", "vexxoth", "GRUBZUG"]


def make_graded_texts(seed, count):
    rng = random.Random(seed)
    grades = [rng.randrange(4) for _ in range(count)]
    return [
        f"{samples.random_text(rng, 30)} {INSULTS[grade]}" for grade in grades
    ], grades


def reference_term_densities(text):
    """Return the saturated density of each hashed word and stem in a plain alphabetic text."""
    words = text.lower().replace("!", "").encode().split()
    stems = [xxhash.xxh64_intdigest(word[:6], 42) for word in words if len(word) > 6]
    terms = [xxhash.xxh64_intdigest(word, 42) for word in words]
    terms += avalanche(np.array(stems, np.uint64)).tolist()
    raw_densities = {
        term: 100 * count / (len(words) + 20) for term, count in Counter(terms).items()
    }
    return {
        term: 10 * density / (10 + density) for term, density in raw_densities.items()
    }


def reference_grade_probabilities(severity, thresholds):
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - severity)) for threshold in thresholds),
        0,
    ]
    return [p_at_least - p_above for p_at_least, p_above in pairwise(tail_probs)]


def reference_severity(model, text):
    weights = dict(zip(model.terms.tolist(), model.weights))
    return sum(
        weights.get(term, 0) * density
        for term, density in reference_term_densities(text).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_graded_texts(0, 400)
    return train_severity_model(
        samples.make_documents_df(spark, texts), samples.make_labels_df(spark, grades)
    )


def test_model_has_ordered_thresholds_and_predicts_held_out_grades(spark, model):
    texts, grades = make_graded_texts(1, 200)
    scored_pdf = (
        score_toxicity(samples.make_documents_df(spark, texts), model)
        .drop("document")
        .toPandas()
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert (scored_pdf.grade == grades).mean() >= 0.97
    assert (scored_pdf.toxic == np.greater(grades, 0)).mean() >= 0.97
    assert np.allclose(
        scored_pdf.expected_severity.groupby(grades).mean(), range(4), atol=0.2
    )
    assert np.allclose(model.grade_probabilities(pa.array(texts)).sum(axis=1), 1)


def test_grades_and_expected_severity_match_reference(spark, model):
    texts, _ = make_graded_texts(3, 40)
    expected = []
    for text in texts:
        probs = reference_grade_probabilities(
            reference_severity(model, text), model.thresholds
        )
        severity = sum(grade * prob for grade, prob in enumerate(probs))
        expected.append((probs[0] <= 0.5, 1 - probs[0], severity, np.argmax(probs)))
    scored_df = score_toxicity(samples.make_documents_df(spark, texts), model).drop(
        "doc_id", "document"
    )
    assert_same_rows(collect_rows(scored_df), expected, ordered=True)


def test_loss_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 3, 0])
    point = np.append(
        np.random.default_rng(0).normal(0, 2, len(ranks)), [-1.0, 0.5, 0.8]
    )

    def reference_loss(params):
        return -sum(
            math.log(reference_grade_probabilities(s, params[-3:])[rank])
            for s, rank in zip(params, ranks)
        )

    actual = ordinal.compute_loss(point[:-3], point[-3:], ranks)
    finite_diffs = [
        (reference_loss(point + step) - reference_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]
    assert actual.loss == pytest.approx(reference_loss(point))
    assert [*actual.by_severity, *actual.by_threshold] == pytest.approx(
        finite_diffs, abs=1e-6
    )


def test_fit_satisfies_kkt_conditions_over_full_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FIRST_ROUND_TERMS", 8)
    texts, grades = make_graded_texts(4, 150)
    texts, grades = [*texts, *["vexxoth quoted"] * 5], [
        *grades[:130],
        *[1, 0] * 10,
        *[0] * 5,
    ]
    model = train_severity_model(
        samples.make_documents_df(spark, texts), samples.make_labels_df(spark, grades)
    )
    severity = np.array([reference_severity(model, text) for text in texts])
    text_gradients = ordinal.compute_loss(
        severity, model.thresholds, np.array(grades)
    ).by_severity
    term_gradients = Counter()
    weights = dict(zip(model.terms.tolist(), model.weights))
    for text, gradient in zip(texts, text_gradients):
        term_gradients.update(
            {
                term: gradient * density
                for term, density in reference_term_densities(text).items()
            }
        )
    lasso, ridge = ordinal.ElasticNetPenalty()
    for term, gradient in term_gradients.items():
        weight = weights.get(term, 0)
        kkt_violation = abs(
            gradient + ridge * weight + lasso * np.sign(weight)
        ) - lasso * (weight == 0)
        assert kkt_violation <= 2 * ordinal.TOLERANCE
    assert model.weights.min() < 0 and len(weights) < len(term_gradients) / 4


def test_learns_thousands_of_rare_abusive_words(spark):
    rng = random.Random(0)
    common_words = samples.random_text(rng, 300).split()
    abusive_words = ["".join(rng.choices("bgvxz", k=12)) for _ in range(3000)]

    def make_corpus(repeats):
        suffixes = [*abusive_words, *[""] * len(abusive_words)] * repeats
        texts = [
            " ".join([*rng.choices(common_words, k=30), suffix]) for suffix in suffixes
        ]
        return samples.make_documents_df(spark, texts), np.array(suffixes) != ""

    documents_df, is_toxic = make_corpus(3)
    model = train_severity_model(
        documents_df, samples.make_labels_df(spark, is_toxic.astype(np.int32))
    )
    documents_df, is_toxic = make_corpus(1)
    predictions = score_toxicity(documents_df, model).select("toxic").toPandas().toxic
    assert (
        predictions[is_toxic].mean() >= 0.95 and predictions[~is_toxic].mean() <= 0.01
    )


def test_long_text_is_not_truncated(model):
    clean_text = samples.random_text(random.Random(2), 20_000)
    probs = model.grade_probabilities(
        pa.array([clean_text, clean_text + " grubzug" * 500])
    )
    assert probs.argmax(axis=1).tolist() == [0, 3]


def test_splits_binary_labels_into_grades_and_detects_held_out_toxicity(
    spark, medium_dir
):
    documents_df = queries.read_corpus_table(spark, medium_dir, "documents")
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    binary_labels_df = labels_df.selectExpr("doc_id", "toxic AS label")
    model = train_severity_model(
        documents_df, binary_labels_df.where(~queries.held_out()), split_flags_into=3
    )
    scored_df = score_toxicity(documents_df.where(queries.held_out()), model).select(
        "doc_id", "toxic"
    )
    eval_pdf = scored_df.join(binary_labels_df, "doc_id").toPandas()
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert eval_pdf.toxic[eval_pdf.label == 1].mean() >= 0.7
    assert eval_pdf.toxic[eval_pdf.label == 0].mean() <= 0.03


def test_edge_case_documents_are_scored_non_toxic_and_preserved(spark, model):
    documents_df = samples.make_edge_case_documents_df(spark)
    scored_df = score_toxicity(documents_df, model).where(
        "NOT toxic AND score BETWEEN 0 AND 0.5"
    )
    assert_same_rows(
        collect_rows(scored_df.select("document.*")), collect_rows(documents_df)
    )


@pytest.mark.parametrize(("texts", "grades"), [([], []), (["a", None], [None, 0])])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, texts, grades):
    documents_df = samples.make_documents_df(spark, texts)
    model = train_severity_model(
        documents_df, samples.make_labels_df(spark, grades), split_flags_into=3
    )
    scored_df = score_toxicity(documents_df, model).drop("doc_id", "document")
    assert collect_rows(scored_df) == [(False, 0, 0, 0)] * len(texts)

"""Test word-to-n-gram backoff against a reference implementation, using synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyplate.llm import language_id, queries
from tallyplate.llm.language_id import identify_language, predict_languages
from tallyplate.llm.language_profiles import train_profiles
from tests.llm import samples
from tests.support import assert_same_rows, collect_rows

TRAINING_TEXTS = {
    "aa": samples.random_text(random.Random(0), 300, "abcé", 5),
    "bb": samples.random_text(random.Random(1), 200, "bcéж", 5),
}


def features(word, ngram_size):
    padded = word if ngram_size == 1 else f" {word} "
    ngrams = [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
    return ngrams if ngram_size else [word]


def plain_scores(text):
    counts_by_size = {
        ngram_size: [
            Counter(
                feature
                for word in training_text.split()
                for feature in features(word, ngram_size)
            )
            for training_text in TRAINING_TEXTS.values()
        ]
        for ngram_size in (0, 5, 4, 3, 2, 1)
    }
    scores = np.zeros(len(TRAINING_TEXTS))
    for word in text.split():
        for ngram_size, language_counts in counts_by_size.items():
            min_prob = 0.5 / max(counts.total() for counts in language_counts)
            log_probs = [
                [
                    math.log(counts[feature] / counts.total() or min_prob)
                    for counts in language_counts
                ]
                for feature in features(word, ngram_size)
                if any(feature in counts for counts in language_counts)
            ]
            if log_probs:
                scores += np.mean(log_probs, axis=0)
                break
    return scores


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*TRAINING_TEXTS.items(), (None, "abc"), ("cc", None), ("dd", "123")]
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def profiles(examples):
    return train_profiles(examples)


@pytest.mark.parametrize("budget", [10**6, 1500, 50, 0])
def test_backs_off_from_words_to_shorter_ngrams(spark, profiles, large_facts, budget):
    texts = [
        samples.random_text(random.Random(n), 1 + n % 3, "abcéжz", 7) for n in range(40)
    ]
    texts += [
        *TRAINING_TEXTS["aa"].split()[:20],
        *TRAINING_TEXTS["bb"].split()[:20],
        "zz zz zaz zaz жж",
    ]
    predictions_df = predict_languages(
        samples.make_documents_df(spark, texts), profiles, budget
    ).drop("digest")
    for text, (_, language, score, agreement) in zip(
        texts, sorted(collect_rows(predictions_df)), strict=True
    ):
        scores, scores_by_word = plain_scores(text), list(
            map(plain_scores, text.split())
        )
        assert language == [*TRAINING_TEXTS][scores.argmax()]
        assert score == pytest.approx(1 / np.exp(scores - scores.max()).sum(), abs=1e-5)
        votes = [
            word_scores.any() and word_scores.argmax() == scores.argmax()
            for word_scores in scores_by_word
        ]
        assert agreement == np.mean(votes)


def test_budget_does_not_affect_predictions_on_real_documents(spark, small_dir):
    documents_df = queries.read_corpus_table(spark, small_dir, "documents")
    profiles = train_profiles(documents_df.where(~queries.held_out()))
    broadcast_rows, joined_rows = (
        sorted(collect_rows(predict_languages(documents_df, profiles, n)))
        for n in (10**7, 999)
    )
    assert broadcast_rows == joined_rows


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    documents_df = queries.read_corpus_table(spark, small_dir, "documents")
    corrupted_lang = when(queries.held_out(), "zz").otherwise(col("lang"))
    documents_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_df, modified_df = (
        queries.document_languages(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert sorted(collect_rows(baseline_df)) == sorted(collect_rows(modified_df))


def test_identifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions_pdf = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() >= 0.98


def test_texts_without_letters_are_undetermined_and_unseen_scripts_tie(spark, profiles):
    result_df = identify_language(
        samples.make_documents_df(spark, [None, "", "4 + ́", "漢字"]), profiles
    )
    predictions_df = result_df.orderBy("doc_id").select(
        "lang_pred", "score", "agreement"
    )
    assert collect_rows(predictions_df) == [("und", 0, 0)] * 3 + [("aa", 0.5, 0)]


@pytest.mark.parametrize("budget", [10**6, 50])
def test_edge_case_rows_are_scored_and_preserved(spark, profiles, budget):
    documents_df = samples.make_edge_case_documents_df(spark)
    scored_df = identify_language(documents_df, profiles, budget).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        collect_rows(scored_df.select("document.*")), collect_rows(documents_df)
    )


def test_executor_profiles_stay_within_budget(profiles):
    executor_profiles = language_id._HeldProfiles.of(profiles, 50)
    assert 25 < len(executor_profiles.gains) <= 50 and not executor_profiles.is_complete


def test_empty_training_set_predicts_undetermined(spark, examples):
    profiles = train_profiles(examples.limit(0))
    assert (
        identify_language(samples.make_documents_df(spark, ["abc"]), profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(samples.make_documents_df(spark, []), profiles).isEmpty()

"""Test the Pitman-Yor sampler against exact enumeration and model scores against reference counts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyplate.llm import parcels, queries, stirling
from tallyplate.llm.language_model import score_with_language_model
from tallyplate.llm.pitman_yor import (
    Prior,
    SamplerConfig,
    sample_table_counts,
    sample_table_counts_shared_weight,
)
from tallyplate.llm.restaurants import RestaurantHierarchy
from tallyplate.llm.tasks import FrequentKeys
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows


def seatings(customers, discount, new_table_weight):
    """Return the exact table-count distribution of a Chinese restaurant process, by recurrence."""
    weights = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        table_counts = np.arange(num_seated + 1)
        existing_mass = weights * (num_seated - discount * table_counts)
        new_mass = weights * new_table_weight(table_counts)
        weights = np.append(existing_mass, 0) + np.append(0, new_mass)
        weights /= weights.sum()
    return weights


def reference_counts(rows, is_training):
    tokenized_docs = [
        [word.lower() for word in brute_force.split_words(text)] + [b""]
        for _, text in rows
    ]
    counts = Counter(
        token
        for (n, _), tokens in zip(rows, tokenized_docs)
        if is_training(n)
        for token in tokens
    )
    total, freqs_by_doc = counts.total(), {}
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        freqs_by_doc.setdefault(doc_id, []).extend(counts[token] for token in tokens)
    denominator = total + len(counts) + 1
    smoothed_log_probs = {
        n: np.log10(np.add(freqs, 1) / denominator) for n, freqs in freqs_by_doc.items()
    }
    return [
        (
            n,
            len(freqs),
            np.count_nonzero(freqs),
            total,
            float(smoothed_log_probs[n].sum()),
        )
        for n, freqs in freqs_by_doc.items()
    ]


def reference_gibbs_scores(training_texts, texts, priors, num_sweeps):
    """Return bigram scores from a Gibbs sampler that resamples one customer at a time."""
    rng = random.Random(0)
    restaurants = defaultdict(lambda: defaultdict(list))
    training_bigrams = [
        bigram
        for text in training_texts
        for bigram in pairwise(["", *text.split(), ""])
    ]
    uniform_prob = 1 / (len({word for _, word in training_bigrams}) + 1)

    def get_table_weights(context, word):
        """Return the weights of the word's existing tables, followed by the weight of a new table."""
        (discount, strength), restaurant = priors[len(context)], restaurants[context]
        parent_prob = get_probability(context[1:], word) if context else uniform_prob
        new_table_weight = (
            strength + discount * sum(map(len, restaurant.values()))
        ) * parent_prob
        return [*(size - discount for size in restaurant[word]), new_table_weight]

    def get_probability(context, word):
        num_seated = sum(map(sum, restaurants[context].values()))
        return sum(get_table_weights(context, word)) / (
            priors[len(context)].strength + num_seated
        )

    def add_customer(context, word):
        tables = restaurants[context][word]
        weights = get_table_weights(context, word)
        [index] = rng.choices(range(len(weights)), weights)
        if index == len(tables):
            tables.append(0)
            if context:
                add_customer(context[1:], word)
        tables[index] += 1

    def remove_customer(context, word):
        tables = restaurants[context][word]
        [index] = rng.choices(range(len(tables)), tables)
        tables[index] -= 1
        if not tables[index]:
            del tables[index]
            if context:
                remove_customer(context[1:], word)

    bigrams_by_text = [list(pairwise(["", *text.split(), ""])) for text in texts]
    mean_probs = Counter()
    for sweep in range(-50, num_sweeps):
        for prev_word, word in training_bigrams:
            if sweep > -50:
                remove_customer((prev_word,), word)
            add_customer((prev_word,), word)
        for prev_word, word in (
            {bigram for bigrams in bigrams_by_text for bigram in bigrams}
            if sweep >= 0
            else []
        ):
            mean_probs[prev_word, word] += (
                get_probability((prev_word,), word) / num_sweeps
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        for bigrams in bigrams_by_text
    ]


@pytest.mark.parametrize(("customers", "weight"), [(2, 0.3), (7, 2.0), (128, 9.0)])
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    rng = np.random.default_rng(0)
    table_counts = sample_table_counts(
        np.full(50_000, customers), np.full(50_000, weight), 0.6, rng
    )
    empirical_pmf = np.bincount(table_counts, minlength=customers + 1) / len(
        table_counts
    )
    assert np.allclose(
        empirical_pmf, seatings(customers, 0.6, lambda _: weight), atol=0.01
    )


@pytest.mark.parametrize("weight", [1e-9, 0.3, 9.0, 1e9])
def test_shared_weight_sampler_matches_exact_distribution(weight):
    customer_counts = [0, 1, 2, 7, 128, 2000]
    sampled = sample_table_counts_shared_weight(
        np.tile(customer_counts, 50_000), weight, 0.6, np.random.default_rng(0)
    )
    zero_count_samples, *tabulated_samples, large_count_samples = sampled.reshape(
        -1, len(customer_counts)
    ).T
    assert not zero_count_samples.any()
    for customers, table_counts in zip(customer_counts[1:], tabulated_samples):
        empirical_pmf = np.bincount(table_counts, minlength=customers + 1) / len(
            table_counts
        )
        assert np.allclose(
            empirical_pmf, seatings(customers, 0.6, lambda _: weight), atol=0.01
        )
    exact_mean = seatings(2000, 0.6, lambda _: weight) @ np.arange(2001)
    assert large_count_samples.mean() == pytest.approx(exact_mean, rel=0.03)


@pytest.mark.parametrize("weight", [0.01, 5.0, 400.0])
def test_sampler_matches_exact_mean_for_large_customer_counts(weight):
    table_counts = sample_table_counts(
        np.full(9000, 2000), np.full(9000, weight), 0.8, np.random.default_rng(0)
    )
    exact_mean = seatings(2000, 0.8, lambda _: weight) @ np.arange(2001)
    assert table_counts.mean() == pytest.approx(exact_mean, rel=0.03)


@pytest.mark.parametrize("customers", [129, 2000])
@pytest.mark.parametrize("weight", [0.01, 3.0, 50.0, 400.0, 30_000.0])
def test_sampler_matches_exact_distribution_for_large_customer_counts(
    customers, weight
):
    num_samples = 8000
    exact_pmf = seatings(customers, 0.85, lambda _: weight)
    sampler_args = np.full(num_samples, customers), np.full(num_samples, weight)
    table_counts = sample_table_counts(*sampler_args, 0.85, np.random.default_rng(0))
    empirical_pmf = np.bincount(table_counts, minlength=len(exact_pmf)) / num_samples
    support = np.arange(len(exact_pmf))
    # Kolmogorov-Smirnov bound: an exact sampler exceeds it with probability about 0.001.
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 1.95 / math.sqrt(
        num_samples
    )
    variance = exact_pmf @ (support - exact_pmf @ support) ** 2
    assert table_counts.var() == pytest.approx(variance, rel=0.06, abs=0.005)


@pytest.mark.parametrize("discount", [1e-9, 0.5, 0.85, 0.99])
def test_stirling_contour_integral_matches_recurrence(discount):
    customers = stirling.MAX_TABULATED_CUSTOMERS
    actual = stirling.log_stirling_by_contour(
        np.full(customers, customers), np.arange(customers) + 1, discount
    )
    assert (
        np.abs(actual - stirling.stirling_table(discount)[customers, 1:]).max() < 1e-8
    )


def test_stirling_numbers_satisfy_recurrence_for_one_billion_customers():
    customers = np.full(5, 10**9)
    table_counts = np.array([2, 300, 10**5, 2 * 10**6, 10**7])
    new_table_term, existing_table_term = (
        stirling.log_stirling(customers, table_counts - offset, 0.7)
        for offset in (1, 0)
    )
    expected = np.logaddexp(
        new_table_term, existing_table_term + np.log(customers - 0.7 * table_counts)
    ) - np.log(customers)
    assert (
        np.abs(stirling.log_stirling(customers + 1, table_counts, 0.7) - expected).max()
        < 1e-6
    )


def test_scores_match_reference_gibbs_sampler(spark):
    rng = random.Random(0)
    priors = (Prior(0.5, 2.0), Prior(0.6, 1.0))
    word_lists = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(6)) for _ in range(40)
    ]
    texts = [*map(" ".join, word_lists), "a unseen b"]
    sampler_config = SamplerConfig(priors, cycles=3, samples=300)
    is_training = col("doc_id") < 30
    actual = score_with_language_model(
        samples.make_documents_df(spark, texts), is_training, sampler_config
    )
    actual = actual.toPandas().sort_values("doc_id")
    errors = (
        actual.score - reference_gibbs_scores(texts[:30], texts, priors, 1500)
    ) / actual.n_tokens
    assert errors.abs().max() < 0.02


def test_gibbs_sweeps_converge_to_restaurant_posterior():
    prior = Prior(0.5, 1.5)
    root_probs = np.array([0.4])
    rng = np.random.default_rng(0)
    no_frequent_keys = FrequentKeys(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    restaurants = RestaurantHierarchy(
        np.ones(1, np.uint64), np.zeros((2, 1), int), np.array([6]), no_frequent_keys
    )
    table_counts = restaurants.first_seating()
    visit_counts = np.zeros(7)
    for _ in range(6000):
        table_counts = restaurants.sweep(
            table_counts, np.zeros((2, 1), int), root_probs, (prior, prior), rng
        )
        visit_counts[table_counts[0]] += 1
    posterior = seatings(6, 0.5, lambda num_tables: (1.5 + 0.5 * num_tables) * 0.4)
    assert np.allclose(visit_counts / visit_counts.sum(), posterior, atol=0.03)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (2, 150), (3, 150)])
def test_probabilities_sum_to_one_regardless_of_sharding(spark, order, shard_tokens):
    # With a one-word vocabulary, summing over text lengths covers all probability mass except that of unknown words.
    rng = random.Random(0)
    training_texts = [
        " ".join("a" * rng.choice([0, 1, 1, 2, 2, 3])) for _ in range(300)
    ]
    documents_df = samples.make_documents_df(
        spark, [" ".join("a" * length) for length in range(25)] + training_texts
    )
    sampler_config = SamplerConfig(
        (Prior(1e-9, 1e-9), *[Prior(0.6, 30.0)] * (order - 1)), cycles=order - 1
    )
    scores_df = score_with_language_model(
        documents_df, col("doc_id") >= 25, sampler_config, shard_tokens
    )
    probs = 10 ** scores_df.orderBy("doc_id").toPandas().score[:25]
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[0] == pytest.approx(training_texts.count("") / 300, abs=0.05)


def test_counts_stay_exact_when_frequent_contexts_and_bigrams_are_sharded(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        f"Hot pair {samples.random_text(rng, 4, 'abc', 2)} hot PAIR" for _ in range(300)
    ]
    documents_df = samples.make_documents_df(spark, texts)
    is_training = col("doc_id") % 4 > 0

    def collect_scores(shard_tokens):
        scores_df = score_with_language_model(
            documents_df, is_training, SamplerConfig(samples=60), shard_tokens
        )
        return sorted(collect_rows(scores_df))

    unsharded = collect_scores(10**6)
    sharded = collect_scores(200)
    assert_same_rows(
        [row[:5] for row in sharded],
        reference_counts([*enumerate(texts)], lambda n: n % 4),
    )
    assert np.allclose(
        [row[5] for row in sharded], [row[5] for row in unsharded], rtol=0.05
    )
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    assert_same_rows(collect_scores(200), sharded)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores_pdf = queries.language_model_scores(spark, medium_dir).toPandas()
    rows = brute_force.read_documents(medium_dir)
    expected = reference_counts(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    counts_pdf = scores_pdf[
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ]
    assert_same_rows(counts_pdf.itertuples(index=False), expected)
    assert (scores_pdf.score > scores_pdf.base_score)[scores_pdf.held_out].mean() >= 0.9
    assert np.allclose(
        scores_pdf.perplexity, 10 ** (-scores_pdf.score / scores_pdf.n_tokens)
    )


def test_input_is_scanned_once_for_counting_and_once_for_sharding(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = samples.make_documents_df(spark, ["a b"] * 10).select(
        "doc_id", "text"
    )
    instrumented_df = documents_df.mapInArrow(count_rows, documents_df.schema)
    assert (
        len(collect_rows(score_with_language_model(instrumented_df, lit(True)))) == 10
    )
    assert rows_read.value == 2 * 10


@pytest.mark.parametrize("learns", [True, None])
def test_handles_edge_case_rows(spark, learns):
    documents_df = samples.make_edge_case_documents_df(spark)
    scores = collect_rows(score_with_language_model(documents_df, lit(learns)))
    expected = reference_counts(
        collect_rows(documents_df.select("doc_id", "text")), lambda _: learns
    )
    assert_same_rows([row[:5] for row in scores], expected)
    assert all(-math.inf < row[5] <= 0 for row in scores)


def test_handles_empty_input(spark):
    assert score_with_language_model(
        samples.make_documents_df(spark, []), lit(True)
    ).isEmpty()

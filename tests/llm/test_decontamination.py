"""Test pigeonhole matching against brute-force edit distance for every item and document."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from tallyplate.llm import queries
from tallyplate.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows


def make_benchmark_df(spark, items):
    return samples.with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def collect_matches(result_df):
    rows = sorted(collect_rows(result_df.select("doc_id", "matches")))
    return [[tuple(match.values()) for match in matches] for _, matches in rows]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_closest_passage(pattern, text) == brute_force.find_best_substring_match(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_rate", "broadcast_bytes"), [(0.2, 1 << 20), (0.05, 400)]
)
def test_finds_exactly_the_matches_within_error_rate(
    spark, error_rate, broadcast_bytes
):
    rng = random.Random(0)
    items = [
        samples.random_text(rng, size, "ab", 3).split()
        for size in (3, 5, 9, 20, 41, 90)
    ]
    texts = []
    for _ in range(120):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randrange(len(mutated_item) // 3 + 1)):
            i = rng.randrange(len(mutated_item))
            mutated_item[i : i + rng.randrange(2)] = ["zz"] * rng.randrange(2)
        padding = [
            samples.random_text(rng, rng.randrange(9), "ab", 3) for _ in range(2)
        ]
        texts.append(" ".join([padding[0], *mutated_item, padding[1]]))
    expected = []
    for text in texts:
        best_matches = enumerate(
            brute_force.find_best_substring_match(item, text.split()) for item in items
        )
        matches = [
            (distance, n, end)
            for n, (distance, end) in best_matches
            if distance <= len(items[n]) * error_rate
        ]
        expected.append(sorted(matches))
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    documents = samples.make_documents_df(spark, texts)
    result_df = find_benchmark_items(documents, benchmark, error_rate, broadcast_bytes)
    assert collect_matches(result_df) == expected


def test_matching_ignores_case_and_punctuation_and_does_not_span_documents(spark):
    # This question is synthetic test data.
    item = (1, "How many moons has the planet Quib, if seven left?")
    texts = ["so: HOW many moons\nhas the planet quib -- if seven left!"]
    texts += ["how many moons has the", "planet quib if seven left"]
    documents = samples.make_documents_df(spark, texts).coalesce(1)
    result_df = find_benchmark_items(documents, make_benchmark_df(spark, [item] * 2))
    assert collect_matches(result_df) == [[(0, 1, 11)], [], []]


@pytest.mark.parametrize(
    "items", [[], [(None, "nothing like it"), (1, None), (2, ""), (3, "?!")]]
)
def test_edge_case_rows_are_uncontaminated_and_unchanged(spark, items):
    documents = samples.make_edge_case_documents_df(spark)
    clean_df = find_benchmark_items(documents, make_benchmark_df(spark, items)).where(
        "NOT contaminated"
    )
    assert_same_rows(
        collect_rows(clean_df.select("document.*")), collect_rows(documents)
    )
    assert find_benchmark_items(
        documents.limit(0), make_benchmark_df(spark, items)
    ).isEmpty()


def test_sharded_index_gives_same_results_and_destroys_each_broadcast(
    spark, large_facts, monkeypatch
):
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    benchmark = make_benchmark_df(
        spark, [(None, "no id at all"), (1, None), *[(2, "one")] * 2, (3, "again")]
    )
    documents = samples.make_edge_case_documents_df(spark)
    unsharded, sharded = (
        sorted(
            collect_rows(
                find_benchmark_items(documents, benchmark, 0.2, broadcast_bytes)
            ),
            key=str,
        )
        for broadcast_bytes in (1000, 8)
    )
    assert (
        sharded == unsharded
        and sum(contaminated for _, contaminated, *_ in unsharded) == 5
    )
    assert len(destroy_calls) == 3


def test_locates_every_occurrence_of_an_item(spark):
    item = "a b c d e f g h i j"
    text = f"x {item} x x a b c e f g h x i j x"
    result_df = find_benchmark_items(
        samples.make_documents_df(spark, [text]), make_benchmark_df(spark, [(1, item)])
    )
    assert result_df.first().passages == [(1, 11), (13, 23)]


def test_detects_partially_removed_item_using_original_document(spark, large_facts):
    item = "a b c d e f g h i j"
    ids = [0, 1, 2, None, 4, 4]
    originals = samples.make_documents_df(
        spark, [f"own {item} words"] * 5 + [item], ids
    )
    texts = ["own j words", "own words", "not cut from it", "own a b", "own j", None]
    documents = samples.make_documents_df(spark, texts * 2, ids * 2)
    clean_df = drop_contaminated(
        documents, make_benchmark_df(spark, [(1, item)]), originals.union(originals)
    )
    assert_same_rows(
        collect_rows(clean_df), collect_rows(documents.where("doc_id > 0"))
    )


def test_flags_documents_containing_a_benchmark_item(spark, medium_dir):
    items = brute_force.run_duckdb_query(
        "SELECT text FROM benchmark", medium_dir, "benchmark"
    )
    documents = brute_force.read_documents(medium_dir)
    expected_ids = {
        doc_id for doc_id, text in documents if any(item in text for (item,) in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, medium_dir).where(
        "contaminated"
    )
    assert (
        expected_ids
        and {row.doc_id for row in contaminated_df.collect()} == expected_ids
    )

"""Test suffix-tree substring deduplication against brute-force window counting."""

import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyplate.llm import cross_checks, parcels, queries, substring_dedup, tasks
from tallyplate.llm.substring_dedup import remove_duplicate_substrings
from tallyplate.llm.suffix_trees import CompactTrie
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows


def assert_matches_brute_force(documents_df, window, **options):
    deduplicated_df = remove_duplicate_substrings(documents_df, window, **options)
    rows = collect_rows(
        deduplicated_df.select("document.text", "text", "n_words", "n_removed")
    )
    assert len(rows) == documents_df.count()
    expected = brute_force.words_outside_duplicate_windows(
        [row[0] for row in rows], window
    )
    for (original, text, n_words, n_removed), expected_words in zip(rows, expected):
        assert brute_force.split_words(text) == expected_words
        assert (
            n_words
            == len(brute_force.split_words(original))
            == len(expected_words) + n_removed
        )
        assert n_removed or text == original


def test_internal_nodes_correspond_to_repeated_substrings():
    symbols = np.array([ord(letter) for letter in "banana"], np.int32)
    tree = CompactTrie(symbols, np.arange(6), np.arange(6, 0, -1), step=1)
    assert tree.parent_depths().tolist() == [0, 3, 2, 3, 2, 1]
    nodes = tree.nodes_at(2)
    assert nodes[1] == nodes[3] and nodes[2] == nodes[4] and len(set(nodes)) == 4


@pytest.mark.parametrize(
    ("window", "letters"), [(1, "abcdefghijklmnopqrstuvwxyzåäö"), (6, "ab")]
)
def test_small_vocabulary_across_many_subtrees_matches_brute_force(
    spark, window, letters
):
    rng = random.Random(window)
    texts = [samples.random_text(rng, rng.randrange(60), letters, 2) for _ in range(60)]
    assert_matches_brute_force(
        samples.make_documents_df(spark, texts), window, subtree_leaves=60
    )


def test_overlapping_passages_near_window_size_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rng = random.Random(0)
    source_words = samples.random_text(rng, 1500).split()
    texts = []
    for _ in range(150):
        start = rng.randrange(len(source_words))
        passage = source_words[start : start + rng.randint(33, 45)]
        texts.append(
            " ".join([samples.random_text(rng, rng.randrange(40)), *passage, "end"])
        )
    assert_matches_brute_force(
        samples.make_documents_df(spark, texts), 35, subtree_leaves=50
    )


@pytest.mark.parametrize("stutters", [False, True])
def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch, stutters):
    rng = random.Random(1)
    map_groups = tasks.map_groups
    leaves_per_shard = Counter()

    def spy_map_groups(sharded_df, *args):
        for row in sharded_df.toArrow().to_pylist():
            leaves_per_shard[row["shard"]] += len(parcels.unpack_contents(row)["leaf"])
        return map_groups(sharded_df, *args)

    monkeypatch.setattr(tasks, "map_groups", spy_map_groups)
    passage = samples.random_text(rng, 34)
    endings = samples.random_text(rng, 600).split()
    texts = [f"{passage} {rng.choice(endings)}" for _ in range(900)]
    texts += ["again " * 12_000] * stutters
    assert_matches_brute_force(
        samples.make_documents_df(spark, texts), 35, subtree_leaves=80
    )
    assert max(leaves_per_shard.values()) < 0.25 * sum(leaves_per_shard.values())


def test_sharding_large_batch_bounds_memory_and_preserves_all_suffixes(monkeypatch):
    rng = random.Random(2)
    words = samples.random_text(rng, 5000).split()
    ids = np.arange(2000)
    texts = [" ".join(rng.choices(words, k=600)) for _ in ids]
    batch = pa.record_batch({"id": ids, "text_hash": ids, "text": texts})
    frequent_keys = tasks.FrequentKeys(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    route = parcels.Route.to(50, substring_dedup._deduplicate_leaves)
    job = substring_dedup._Job(
        35, 8, 50, route, 5000, SimpleNamespace(value=frequent_keys)
    )
    tracemalloc.start()
    try:
        sharded = list(job.deal(batch))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 15 * batch.nbytes
    monkeypatch.setattr(substring_dedup, "_HASHED_BYTES", 2 * batch.nbytes)
    assert sharded == list(job.deal(batch))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["  keep\tthis a b c\n\nand  this\n", "start\n a b c ", "a  b\nc"]
    rows = (
        remove_duplicate_substrings(samples.make_documents_df(spark, texts), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["  keep\tthis and  this\n", "start", ""]
    assert [row.removed for row in rows] == [[(2, 5)], [(1, 4)], [(0, 3)]]


@pytest.mark.parametrize("window", [1, 35])
def test_handles_edge_case_rows(spark, window):
    assert_matches_brute_force(samples.make_edge_case_documents_df(spark), window)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(samples.make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    expected = brute_force.run_duckdb_query(
        cross_checks.REPEATED_PASSAGES_SQL, small_dir, "documents"
    )
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, small_dir)), expected
    )

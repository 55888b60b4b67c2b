"""Test SimHash fingerprints and the pigeonhole Hamming join against brute-force references."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyplate.llm import hamming_join, queries, simhash
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def flip_random_bits(rng, code, bit_positions, num_flips):
    for bit in rng.sample(bit_positions, num_flips):
        code ^= 1 << bit
    return code


def assert_all_pairs_found(spark, codes, max_distance, **options):
    codes = np.array(sorted(set(codes)), np.uint64)
    signed_codes = codes.view(np.int64)
    is_close = (np.bitwise_count(codes[:, None] ^ codes) <= max_distance) & (
        signed_codes[:, None] < signed_codes
    )
    codes_df = spark.createDataFrame(pa.table({"code": signed_codes})).coalesce(2)
    pairs_df = hamming_join.find_close_pairs(codes_df, max_distance, **options)
    assert set(collect_rows(pairs_df)) == set(
        map(tuple, signed_codes[np.argwhere(is_close)].tolist())
    )


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_random_texts(shingle_words):
    texts = samples.EDGE_CASE_TEXTS + [
        samples.random_text(random.Random(n), n, "aBç", 20) for n in range(30)
    ]
    fingerprints = simhash.compute_fingerprints(pa.array(texts), shingle_words).view(
        np.uint64
    )
    assert fingerprints.tolist() == [
        brute_force.simhash(text, shingle_words) for text in texts
    ]


def test_threshold_allocation_minimizes_cost_among_exact_allocations():
    costs = np.random.default_rng(0).random((3, 5, 50))
    thresholds, min_costs = hamming_join.allocate_thresholds(costs)
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    assert np.allclose(
        min_costs,
        np.min(
            [costs[range(3), allocation].sum(axis=0) for allocation in allocations], 0
        ),
    )
    selected_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1)
    assert np.allclose(min_costs, selected_costs.sum(axis=(0, 1)))
    assert (thresholds.sum(axis=0) == 3 - (3 - 1)).all()


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = hamming_join.partition_bits(bits.T @ bits / len(bits), 3)
    assert sorted(sum(partitions, ())) == list(range(64))
    assert set(range(0, 64, 4)) <= set(partitions[0])


def test_partition_count_decreases_as_code_count_grows():
    assert [
        hamming_join._partition_count(count, 2) for count in (10**5, 10**10)
    ] == [3, 2]


@pytest.mark.parametrize(("distance", "partitions"), [(0, 1), (2, 2), (2, 3), (4, 3)])
def test_all_close_pairs_are_found(spark, monkeypatch, distance, partitions):
    monkeypatch.setattr(hamming_join, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    base_codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    codes = [
        flip_random_bits(rng, code, range(64), rng.randrange(4))
        for code in base_codes * 8
    ]
    assert_all_pairs_found(spark, codes, distance)


def test_all_close_pairs_are_found_in_skewed_buckets(spark):
    rng = random.Random(0)
    codes = [
        flip_random_bits(rng, 7 << 61, range(0, 64, 2), rng.randrange(5))
        for _ in range(3000)
    ]
    assert_all_pairs_found(spark, codes, 2, bucket_rows=40)


def test_near_duplicate_groups_match_brute_force(spark, medium_dir):
    rows = brute_force.read_documents(medium_dir)
    codes = [brute_force.simhash(text) for _, text in rows]
    _, roots = brute_force.connected_components(
        len(rows), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2
    )
    expected = [
        (rows[n][0], f"{codes[n]:016x}", rows[root][0]) for n, root in enumerate(roots)
    ]
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, medium_dir)), expected
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    documents_df = samples.make_edge_case_documents_df(spark)
    groups_df = simhash.group_near_duplicates(documents_df).select(
        "doc_id", "component_id"
    )
    expected = [
        (n, 0 if n in (1, 2) else n)
        for (n,) in collect_rows(documents_df.select("doc_id"))
    ]
    assert_same_rows(collect_rows(groups_df), expected)
    expected_deduplicated = {
        row for row in collect_rows(documents_df) if row[0] not in (1, 2)
    }
    assert_same_rows(
        collect_rows(simhash.drop_near_duplicates(documents_df)), expected_deduplicated
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(samples.make_documents_df(spark, [])).isEmpty()


def test_documents_are_shuffled_only_once(spark, small_dir, large_facts):
    deduplicated_df = simhash.drop_near_duplicates(
        queries.read_corpus_table(spark, small_dir, "documents")
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*document", get_physical_plan(deduplicated_df)
            )
        )
        == 1
    )

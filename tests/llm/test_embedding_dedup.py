"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyplate.llm import cross_checks, embedding_dedup, link_tallies, queries
from tallyplate.llm.embedding_dedup import (
    group_similar_vectors,
    find_candidate_intervals,
)
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def table(vectors, ids=None):
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": vec_ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def make_clustered_vectors(count, dim, noise):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 10, dim))
    return centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, noise, (count, dim)
    )


def reference_duplicate_groups(vectors, min_cosine):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    degrees, component_ids = brute_force.connected_components(
        len(normalized), lambda a, b: cosines[a, b] >= min_cosine
    )
    return [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the physical plan and DataFrame of each step the join materializes, keyed by label."""
    steps = {}
    materialize = embedding_dedup.materialize

    def spy_materialize(df, label):
        steps[label] = get_physical_plan(df), materialize(df, label)
        return steps[label][1]

    monkeypatch.setattr(embedding_dedup, "materialize", spy_materialize)
    return steps


def test_small_blocks_find_all_edges_without_embedding_column_in_join_plan(
    spark, stored_steps
):
    vectors = make_clustered_vectors(400, 5, 0.15)
    vectors[::3] = vectors[1]
    groups_df = group_similar_vectors(
        spark.createDataFrame(table(list(vectors))), 0.98, block_rows=12
    )
    assert_same_rows(collect_rows(groups_df), reference_duplicate_groups(vectors, 0.98))
    assert "embedding#" not in stored_steps["neighbours"][0]


def test_near_duplicates_across_blocks_materialize_about_one_row_each(
    spark, stored_steps
):
    vectors = np.random.default_rng(0).normal(size=(900, 16))
    vectors[::3] = vectors[1] + 0.08 * vectors[::3]
    groups_df = group_similar_vectors(
        spark.createDataFrame(table(list(vectors))), block_rows=40
    )
    assert_same_rows(collect_rows(groups_df), reference_duplicate_groups(vectors, 0.95))
    assert 300 <= stored_steps["neighbours"][1].count() < 400


@pytest.mark.parametrize("held_entries", [10, 150, 10_000])
@pytest.mark.parametrize("density", [0, 0.01, 0.03, 0.9])
def test_partial_aggregates_match_full_graph(monkeypatch, density, held_entries):
    monkeypatch.setattr(link_tallies, "_HELD_ENTRIES", held_entries)
    rng = np.random.default_rng(0)
    nodes = np.arange(60)
    adjacency, duplicate_counts = np.triu(
        rng.random((60, 60)) < density, 1
    ), rng.integers(1, 2**40, 60)
    partial_counts = []
    for partition in np.split(nodes, 6):
        counter = link_tallies.LinkCounter(nodes, duplicate_counts)
        counter.add(partition, nodes, adjacency[partition])
        partial_counts.append(counter.tally())
    node_ids, root_ids, link_counts = np.hstack(
        list(link_tallies.iter_partial_sums(partial_counts))
    )
    adjacency |= adjacency.T
    assert np.array_equal(
        np.bincount(node_ids, link_counts, 60), adjacency @ duplicate_counts
    )
    star_edges = {*zip(node_ids, root_ids), *zip(root_ids, node_ids)}
    _, component_ids = brute_force.connected_components(
        60, lambda a, b: adjacency[a, b]
    )
    assert (
        brute_force.connected_components(60, lambda a, b: (a, b) in star_edges)[1]
        == component_ids
    )


def test_candidate_intervals_prune_distant_pairs_and_cover_close_pairs_once():
    points = np.sort(np.random.default_rng(0).random(4000))[:, None]
    full_range = range(4000)
    visit_counts = np.zeros((4000, 4000), np.int8)
    for left, right in find_candidate_intervals(
        points, full_range, full_range, radius=0.01
    ):
        visit_counts[left.start : left.stop, right.start : right.stop] += 1
    assert (visit_counts[np.triu(np.abs(points - points.T) <= 0.01, 1)] == 1).all()
    assert visit_counts.mean() < 0.15


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3.0, 4.0],
        [3.0, 4.1],
        [3.0, 4.0, 0.0],
        [-3.0, -4.0],
    ]
    embeddings = table(
        [*invalid_vectors, *valid_vectors], [*range(12), 21, 20, 21, None, 22, None]
    )
    groups_df = group_similar_vectors(
        samples.with_conflicting_columns(spark.createDataFrame(embeddings))
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, None)]
    expected += [(n, 3, 20, n == 20) for n in (21, 20, 21, None)]
    assert_same_rows(collect_rows(groups_df), expected)


def test_handles_empty_input(spark):
    assert group_similar_vectors(spark.createDataFrame(table([]))).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [*make_clustered_vectors(600, 64, 0.23).tolist(), None, [0.0] * 64]
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    expected = brute_force.run_duckdb_query(
        cross_checks.EMBEDDING_DUPLICATES_SQL, tmp_path, "embeddings"
    )
    assert_same_rows(
        collect_rows(queries.embedding_duplicates(spark, str(tmp_path))), expected
    )

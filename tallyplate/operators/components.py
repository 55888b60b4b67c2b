"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyplate.operators import planning
from tallyplate.operators.joins import hot_keys, join_many_to_one
from tallyplate.sources.scratch import materialize, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has a neighbour with a `component`, the ID of a representative node.

    `edges` has two non-null ID columns and is treated as undirected. In each iteration, every node
    merges into the lowest-hash node among itself and its neighbours. This removes a constant
    fraction of the nodes regardless of graph shape, so even a long chain converges in a
    logarithmic number of iterations, each on a smaller graph than the last.
    """
    iterations = []
    remaining_edges = edges.toDF("a", "b")
    labels = edges.toDF("node", "component").limit(0)
    with ExitStack() as previous_stack, ExitStack() as current_stack:
        while True:
            graph = current_stack.enter_context(
                staged(_normalize_edges(remaining_edges), "graph")
            )
            previous_stack.close()
            previous_stack.push(current_stack.pop_all())
            if graph.isEmpty():
                break
            mapping = materialize(
                _choose_merge_targets(graph, seed=len(iterations)), "merges"
            )
            # Only high-degree nodes can be hot keys in any of this iteration's three joins.
            endpoints = graph.select(explode(array("a", "b")).alias("node"))
            hot_nodes = (
                []
                if planning.is_auto_broadcastable(mapping)
                else hot_keys(endpoints, "node")
            )
            iterations.append((mapping, hot_nodes))
            remaining_edges = _remap_merged_ids(
                _remap_merged_ids(graph, "a", mapping, hot_nodes),
                "b",
                mapping,
                hot_nodes,
            )
    # Compose the mappings in reverse order, smallest first, so that each is joined only once.
    for mapping, hot_nodes in reversed(iterations):
        labels = _remap_merged_ids(mapping, "component", labels, hot_nodes)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = graph.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("winner"),
        least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("winner", "draw").alias("component"))


def _remap_merged_ids(
    rows: DataFrame, column: str, mapping: DataFrame, hot_nodes: list
) -> DataFrame:
    """Replace the IDs in `column` with their merge targets, leaving unmapped IDs unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("target")
    )
    joined = join_many_to_one(rows, targets, column, "left", hot_nodes)
    return joined.withColumn(column, coalesce("target", column)).select(*rows.columns)

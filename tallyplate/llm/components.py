"""Cluster near duplicates by finding the connected components of their similarity graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tallyplate.llm.tasks import Columns, map_groups
from tallyplate.operators import connected_components, join_many_to_one
from tallyplate.sources import materialize

EDGES_PER_TASK = 1_000_000


def with_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `claim` in each node's connected component.

    `nodes` has one row per `node`, and `links` is an edge list with two columns of node ids.
    """
    joined_df = nodes.join(_find_connected_components(links), "node", "left")
    labelled_df = materialize(
        joined_df.withColumn("component", coalesce("component", "node")), "nodes"
    )
    leaders_df = labelled_df.groupBy("component").agg(F.min("claim").alias("leader"))
    return join_many_to_one(labelled_df, leaders_df, "component").drop("component")


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices in place, so `roots` maps each index to its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Hash the edges into evenly sized buckets and contract each bucket to star graphs in one task.

    Stars from different buckets are then merged by distributed contraction.
    """
    links = materialize(links.toDF("a", "b"), "links")
    num_buckets = max(math.ceil(links.count() / EDGES_PER_TASK), 1)
    bucketed_df = links.withColumn("share", pmod(xxhash64("a", "b"), lit(num_buckets)))
    stars_df = map_groups(
        bucketed_df, ["share"], _contract_to_stars, "node bigint, component bigint"
    )
    return stars_df if num_buckets == 1 else connected_components(stars_df)


def _contract_to_stars(links: pa.Table) -> Columns:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *node_indices.reshape(endpoints.shape))
    return {"node": nodes, "component": nodes[roots]}

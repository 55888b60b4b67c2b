"""Menu product recommendations using item-based collaborative filtering."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from tallyplate.loyalty import items
from tallyplate.models.fitting import TRAINING_CUTOFF
from tallyplate.operators import (
    co_occurrences,
    join_many_to_one,
    number_rows,
    top_per_group,
)
from tallyplate.sources import materialize

# The affinity matrix for this many products takes 8 MB, small enough for every task to hold.
MAX_MATRIX_PRODUCTS = 1000

# Affinities are scaled to integers so that scores and ties do not depend on summation order.
_AFFINITY_SCALE = 10**12


def recommend_products(
    purchases: DataFrame, menu: DataFrame, cutoff: date = TRAINING_CUTOFF, k: int = 5
) -> DataFrame:
    """Rank up to `k` products per customer that only other customers had bought before `cutoff`.

    Uses item-based collaborative filtering. The affinity from product A to product B is the share
    of A's buyers who also bought B, divided by the square root of B's popularity. Candidates are
    ranked by their summed affinity from the customer's purchased products, with ties broken by
    lowest product ID.
    """
    train_df = items.filter_attributable(purchases).where(col("order_date") < cutoff)
    history = items.join_menu(train_df, menu)
    basket = sort_array(collect_set("product_id")).alias("basket")
    baskets = materialize(history.groupBy("customer_id").agg(basket), "tastes")
    affinities = materialize(_compute_item_affinities(baskets), "product-pulls")
    products = affinities.where(col("owned") == col("product_id")).select("product_id")
    if products.count() <= MAX_MATRIX_PRODUCTS:
        recommendations = _score_by_broadcast(baskets, affinities, k)
    else:
        recommendations = _score_by_join(baskets, affinities, products, k)
    return recommendations.select(
        "customer_id", col("place").cast("bigint"), "product_id"
    )


def _compute_item_affinities(baskets: DataFrame) -> DataFrame:
    """Compute the affinity (`pull`) from each `owned` product to each co-purchased `product_id`."""

    def affinity_struct(source: str, target: str) -> Column:
        affinity = col("together") / col(f"count_{source}") / sqrt(f"count_{target}")
        return struct(
            col(f"item_{source}").alias("owned"),
            col(f"item_{target}").alias("product_id"),
            floor(affinity * _AFFINITY_SCALE).alias("pull"),
        )

    pairs = co_occurrences(baskets.groupBy("basket").agg(count("*").alias("weight")))
    return pairs.select(
        inline(
            array_distinct(array(affinity_struct("a", "b"), affinity_struct("b", "a")))
        )
    )


def _score_by_broadcast(baskets: DataFrame, affinities: DataFrame, k: int) -> DataFrame:
    """Score customers without a shuffle, using an affinity matrix copied to every task."""
    source_ids, target_ids, values = (
        column.to_numpy() for column in affinities.toArrow().columns
    )
    product_ids = np.unique(source_ids)
    matrix = np.zeros((len(product_ids), len(product_ids)), dtype=np.int64)
    matrix[
        np.searchsorted(product_ids, source_ids),
        np.searchsorted(product_ids, target_ids),
    ] = values

    @arrow_udf("array<bigint>")
    def top_k_products(batch: pa.Array) -> pa.Array:
        purchased = np.zeros((len(batch), len(product_ids)), dtype=bool)
        row_indices = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        purchased[
            row_indices, np.searchsorted(product_ids, batch.flatten().to_numpy())
        ] = True
        scores = np.zeros(purchased.shape, dtype=np.int64)
        for buyer_mask, affinity_row in zip(purchased.T, matrix):
            scores[buyer_mask] += affinity_row
        scores[purchased] = -1
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        is_new = ~np.take_along_axis(purchased, top_indices, axis=1)
        offsets = np.concatenate([[0], np.cumsum(is_new.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, product_ids[top_indices[is_new]])

    recommendations = posexplode(top_k_products("basket")).alias("at", "product_id")
    return baskets.select("customer_id", recommendations).withColumn(
        "place", col("at") + 1
    )


def _score_by_join(
    baskets: DataFrame, affinities: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the same result as `_score_by_broadcast` using joins, for a menu of any size.

    Each product's affinities are collected into one array, making the join many-to-one so that
    hot keys (best sellers) can be salted. A customer with n purchased products also gets the
    n + k lowest product IDs as zero-score fallback candidates, which is enough to fill any slots
    not taken by related products.
    """
    purchased = baskets.select("customer_id", explode("basket").alias("owned"))
    ranks = explode(sequence(lit(1).cast("bigint"), size("basket") + k)).alias("rank")
    ranked_products = number_rows(products, [asc("product_id")], "rank")
    fallbacks = join_many_to_one(
        baskets.select("customer_id", ranks), ranked_products, "rank"
    )
    affinity_list = collect_list(struct("product_id", "pull")).alias("pulls")
    scores = (
        join_many_to_one(
            purchased, affinities.groupBy("owned").agg(affinity_list), "owned"
        )
        .select("customer_id", "owned", inline("pulls"))
        .unionByName(fallbacks.withColumn("pull", lit(0)), allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("pull").alias("score"),
            bool_or(col("owned").eqNullSafe(col("product_id"))).alias("is_owned"),
        )
        .where(~col("is_owned"))
    )
    return top_per_group(
        scores, ["customer_id"], struct(-col("score"), "product_id"), k
    )

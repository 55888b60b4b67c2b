"""Greedy maximum coverage: select a few products that together cover the most customers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    sort_array,
)

from tallyplate.functions import total
from tallyplate.loyalty import items
from tallyplate.sources import materialize

_SELECTION_SCHEMA = pa.schema(
    dict.fromkeys(["place", "product_id", "added", "reached"], pa.int64())
)


def choose_short_menu(
    purchases: DataFrame, menu: DataFrame, size: int = 10
) -> DataFrame:
    """Greedily select up to `size` products, each bought by the most customers not yet covered.

    Ties are broken by lowest product ID, and selection stops early once all customers are covered.
    Returns each product's rank (`place`), total `buyers`, newly covered customers (`added`) and
    cumulative coverage (`reach_share`). The optimal menu of the same size covers less than 1.6
    times as many customers (Nemhauser et al., 1978).

    Purchases are scanned once and aggregated into distinct per-customer product sets. Each
    iteration makes one pass over those sets and collects only the top product to the driver.
    """
    baskets = (
        items.join_menu(purchases.where(isnotnull("customer_id")), menu)
        .groupBy("customer_id")
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(count("*").alias("customers"))
    )
    uncovered = baskets = materialize(baskets, "tastes")
    selections, covered_count = [], 0
    for rank in range(1, size + 1):
        best = _count_buyers(uncovered).orderBy(desc("buyers"), "product_id").first()
        if best is None:
            break
        covered_count += best.buyers
        selections.append(
            dict(zip(_SELECTION_SCHEMA.names, (rank, *best, covered_count)))
        )
        uncovered = uncovered.where(~array_contains("products", best.product_id))

    selected = purchases.sparkSession.createDataFrame(
        pa.Table.from_pylist(selections, _SELECTION_SCHEMA)
    )
    coverage = (col("reached") / baskets.agg(total("customers")).scalar()).alias(
        "reach_share"
    )
    buyer_counts = _count_buyers(baskets).join(broadcast(selected), "product_id")
    columns = ["place", "product_id", "product_name", "buyers", "added", coverage]
    return items.join_menu(buyer_counts, menu).select(columns).orderBy("place")


def _count_buyers(baskets: DataFrame) -> DataFrame:
    products = baskets.select(explode("products").alias("product_id"), "customers")
    return products.groupBy("product_id").agg(F.sum("customers").alias("buyers"))

"""Co-occurrence counts and frequent itemset mining.

Both operators take weighted baskets: `basket` is a sorted array of distinct items, and `weight`
is how often that basket occurs. Each basket is therefore exploded once regardless of its
frequency, and its length is bounded by the size of the item catalogue.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, posexplode, size, when

from tallyplate.operators.joins import join_catalogue
from tallyplate.sources.scratch import materialize


def co_occurrences(baskets: DataFrame, size_threshold: int = 1000) -> DataFrame:
    """Sum basket weights as `together` for each item pair with `item_a` <= `item_b`.

    Self-pairs give the per-item counts, which are added to each pair as `count_a` and `count_b`.
    Pairs are aggregated map-side, so each task shuffles only one partial count per pair. Baskets
    longer than `size_threshold` are exploded and repartitioned before pairing to avoid skew.
    """
    items = baskets.select(
        "basket", "weight", posexplode("basket").alias("at", "item_a")
    )
    is_large = size("basket") > size_threshold
    large = items.where(is_large).repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    left_items = items.where(~is_large).unionByName(large)
    right_items = F.slice("basket", col("at") + 1, size("basket"))
    item_count = F.max(when(col("item_a") == col("item_b"), col("together")))
    return (
        left_items.select("item_a", "weight", explode(right_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("together"))
        .withColumn("count_a", item_count.over(Window.partitionBy("item_a")))
        .withColumn("count_b", item_count.over(Window.partitionBy("item_b")))
    )


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return every sorted `itemset`, of any size, with a total `weight` of at least `min_support`.

    Each pass extends only the frequent itemsets by one item, which avoids enumerating all subsets
    of a long basket. Each pass rescans `baskets` and shuffles only partial counts.
    """
    basket_type = baskets.schema["basket"].dataType
    prefixes = baskets.select(
        array().cast(basket_type).alias("itemset"),
        col("basket").alias("rest"),
        "weight",
    )
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
        frequent = materialize(counts.where(col("weight") >= min_support), "itemsets")
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.count() <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        prefixes = join_catalogue(candidates, frequent, "itemset", "left_semi")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("*", posexplode("rest").alias("at", "item")).select(
        concat("itemset", array("item")).alias("itemset"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "weight",
    )

"""Analyses of the exclusions and extras that customers request."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    try_divide,
    zeroifnull,
)

from tallyplate.functions import (
    digit_pieces,
    id_list,
    is_blank,
    merge_group,
    sorted_set_text,
    total,
)
from tallyplate.operators import frequent_itemsets, join_catalogue, look_up_each
from tallyplate.orders.lines import is_changed
from tallyplate.recipes.catalogue import parse_recipes, with_topping_name
from tallyplate.recipes.usage import Requests
from tallyplate.sources import materialize

# A frequent-items sketch tracking m items has an error bound of 3.5 / m of the row count.
_SKETCH_ERROR_FACTOR = 3.5


def most_requested(
    lines: DataFrame | Requests, pizza_toppings: DataFrame, column: str, k: int = 1
) -> DataFrame:
    """Return the top `k` topping names in `exclusions` or `extras`, breaking ties by name."""
    if isinstance(lines, Requests):
        counts = lines.listed_in(column)
    else:
        ids = explode(digit_pieces(col(column))).alias("topping_id")
        counts = (
            lines.where(~is_blank(col(column)))
            .select(ids)
            .groupBy("topping_id")
            .count()
        )
    return (
        with_topping_name(counts, pizza_toppings)
        .groupBy("topping_name")
        .agg(F.sum("count").alias("times"))
        .orderBy(desc("times"), "topping_name")
        .limit(k)
    )


def order_line_changes(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Explode exclusions and extras into one row per id, with its `position` and name, if any."""
    structs = array(
        _change_struct("exclusion", "exclusions"), _change_struct("extra", "extras")
    )
    changes = (
        lines.where(is_changed())
        .select("order_id", "pizza_id", inline(structs))
        .select("*", posexplode(id_list(col("text"))).alias("at", "topping_id"))
        .withColumn("position", col("at").cast("bigint") + 1)
    )
    return join_catalogue(changes, pizza_toppings, "topping_id", "left").select(
        "order_id", "pizza_id", "change", "position", "topping_id", "topping_name"
    )


def recipe_exclusion_rates(
    lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """For each ordered pizza, compute the share of lines that exclude each recipe topping."""
    excluded_id = explode(array_distinct(digit_pieces(col("exclusions")))).alias(
        "topping_id"
    )
    recipe_topping = explode(array_distinct(array_compact("recipe"))).alias(
        "topping_id"
    )
    keys = ["pizza_id", "topping_id"]
    exclusion_counts = (
        lines.select("pizza_id", excluded_id)
        .groupBy(*keys)
        .agg(count("*").alias("excluded"))
    )
    line_counts = lines.groupBy("pizza_id").agg(count("*").alias("lines"))
    recipes = join_catalogue(line_counts, parse_recipes(pizza_recipes), "pizza_id")
    return (
        join_catalogue(
            recipes.select("*", recipe_topping), pizza_toppings, "topping_id", "left"
        )
        .join(exclusion_counts, keys, "left")
        .select(
            *keys, "topping_name", "lines", zeroifnull("excluded").alias("excluded")
        )
        .withColumn("exclusion_rate", col("excluded") / col("lines"))
    )


def topping_swaps(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Count `lines` per (excluded, added) topping pair, and their `share` of that exclusion.

    Identical requests are aggregated before pairing. Names are deduplicated within a request, so
    its pair count is bounded by the topping catalogue regardless of the length of its lists.
    """
    requests = (
        lines.where(~is_blank(col("exclusions")))
        .groupBy("exclusions", "extras")
        .count()
    )
    columns = ["exclusions", "extras"]
    requests = requests.withColumns(
        {column: digit_pieces(col(column)) for column in columns}
    )
    named = look_up_each(
        requests, pizza_toppings.select("topping_id", "topping_name"), *columns
    )
    # Also pair every exclusion with null to get its total line count.
    extras_with_null = array_append(array_distinct("extras"), lit(None).cast("string"))
    pairs = (
        named.withColumn("excluded_name", explode(array_distinct("exclusions")))
        .withColumn("added_name", explode(extras_with_null))
        .groupBy("excluded_name", "added_name")
        .agg(F.sum("count").alias("lines"))
    )
    exclusion_total = F.max("lines").over(Window.partitionBy("excluded_name"))
    shares = pairs.withColumn("share", col("lines") / exclusion_total)
    return shares.where(col("added_name").isNotNull())


def frequent_extra_sets(
    lines: DataFrame,
    pizza_toppings: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_lines: int = 10,
) -> DataFrame:
    """Find all frequent itemsets of known extras, with exact counts.

    An itemset must appear on at least `min_lines` lines, and on at least `min_support` of all
    lines with a known extra.
    """
    counts = lines.where(~is_blank(col("extras"))).groupBy("extras").count()
    counts = counts.withColumn("basket", array_distinct(digit_pieces(col("extras"))))
    matched = look_up_each(
        counts, pizza_toppings.select("topping_id", "topping_id"), "basket"
    )
    baskets = materialize(
        matched.groupBy("basket").agg(F.sum("count").alias("weight")), "baskets"
    )
    baskets = baskets.where(size("basket") > 0)
    total_lines = baskets.agg(total("weight")).first()[0]
    itemsets = frequent_itemsets(
        baskets, max(min_lines, math.ceil(total_lines * min_support))
    )
    return itemsets.select(
        sorted_set_text(col("itemset")).alias("topping_ids"),
        size("itemset").cast("bigint").alias("set_size"),
        col("weight").alias("lines"),
        try_divide("weight", lit(total_lines)).alias("support"),
    )


def approx_frequent_customizations(
    lines: DataFrame, min_share: float = 0.001, tolerance: float = 0.0005
) -> DataFrame:
    """Estimate which customisations make up at least `min_share` of all customised pizzas.

    Nothing with a share below `min_share - tolerance` is returned, and the error in `items` is
    under half the tolerance. Each task keeps a fixed-size sketch, so the long tail of rare
    combinations is never shuffled.
    """
    sketch_size = math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance)
    ids = [sorted_set_text(id_list(col(column))) for column in ("exclusions", "extras")]
    requests = lines.where(col("pizza_id").isNotNull() & is_changed()).select(
        merge_group(), concat_ws("|", "pizza_id", *ids).alias("request")
    )
    has_id_filter = "FILTER (WHERE NOT endswith(request, '||'))"
    sketches = (
        requests.groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(request, {sketch_size}) {has_id_filter}"
            ).alias("sketch"),
            expr(f"count(*) {has_id_filter}").alias("all_lines"),
        )
        # Group by a constant so that empty input, which has no sketch to read, yields no rows.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("all_lines").alias("all_lines"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {sketch_size})"))
    parts = split("item", r"\|")
    return (
        sketches.select("all_lines", estimates)
        .where(col("count") >= col("all_lines") * (min_share - tolerance / 2))
        .select(
            parts[0].cast("bigint").alias("pizza_id"),
            parts[1].alias("exclusion_ids"),
            parts[2].alias("extra_ids"),
            col("count").alias("items"),
        )
    )


def _change_struct(change_type: str, column: str) -> Column:
    return struct(lit(change_type).alias("change"), col(column).alias("text"))

"""Ingredient usage, measured in portions.

A pizza uses its recipe, minus all portions of any excluded topping, plus one portion per extra.
Exclusions apply to the recipe only, so a topping that is both excluded and added is used once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
    unix_date,
    when,
)

from tallyplate.functions import digit_pieces, total
from tallyplate.operators import join_catalogue
from tallyplate.orders.lines import filter_with_order_time
from tallyplate.recipes.catalogue import parse_recipes, with_topping_name

_PIZZA, _EXCLUSION, _REPEATED_EXCLUSION, _EXTRA = range(4)
_REQUEST_TYPES_BY_COLUMN = {
    "exclusions": [_EXCLUSION, _REPEATED_EXCLUSION],
    "extras": [_EXTRA],
}


class Requests(NamedTuple):
    """Request counts pre-aggregated by pizza and topping, reusable across analyses.

    The size of `counts` scales with the number of distinct ids, not the number of order lines.
    """

    counts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, *group_cols: str) -> "Requests":
        """Aggregate the requests in `lines`, optionally grouped by additional columns."""
        return cls(_count_requests(lines, *group_cols))

    def where(self, condition: Column | str) -> "Requests":
        """Filter the requests by a condition on the additional grouping columns."""
        return Requests(self.counts.where(condition))

    def listed_in(self, column: str) -> DataFrame:
        """Return partial counts by `topping_id` for the `exclusions` or `extras` column."""
        is_listed = col("kind").isin(_REQUEST_TYPES_BY_COLUMN[column])
        return self.counts.where(is_listed).select("topping_id", "count")


def portions(
    lines: DataFrame | Requests,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Sum the `portions` used per topping name and any additional grouping columns.

    Portions are additive, so lines are never exploded into their full recipes. Pizzas, exclusions
    and extras are counted in one pass, and recipes are joined to that small aggregate.
    """
    kind = col("kind")
    topping_id = col("topping_id")
    affected_ids = (
        when(kind == _PIZZA, col("recipe"))
        .when(kind == _EXCLUSION, F.filter("recipe", lambda entry: entry == topping_id))
        .when(kind == _EXTRA, array(topping_id))
    )
    delta = when(kind == _EXCLUSION, -col("count")).otherwise(col("count"))
    requests = (
        lines.counts
        if isinstance(lines, Requests)
        else _count_requests(lines, *group_cols)
    )
    deltas = join_catalogue(
        requests, parse_recipes(pizza_recipes), "pizza_id", "left"
    ).select(
        *group_cols, delta.alias("change"), explode(affected_ids).alias("topping_id")
    )
    return (
        with_topping_name(deltas, pizza_toppings)
        .groupBy(*group_cols, "topping_name")
        .agg(F.sum("change").alias("portions"))
        .where(col("portions") > 0)
    )


def daily_portions(
    lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Sum portions per `order_date` and topping name, ignoring lines with no order time."""
    dated = filter_with_order_time(lines).withColumn(
        "order_date", to_date("order_time")
    )
    return portions(dated, pizza_recipes, pizza_toppings, "order_date")


def ingredient_usage(
    lines: DataFrame | Requests, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return total portions per topping name, in descending order of usage."""
    totals = portions(lines, pizza_recipes, pizza_toppings)
    return totals.orderBy(desc("portions"), "topping_name")


def daily_ingredient_usage(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    window_days: int = 7,
) -> DataFrame:
    """Return daily portions per topping name, with a rolling sum over `window_days` calendar days."""
    rolling_window = (
        Window.partitionBy("topping_name")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    daily = daily_portions(lines, pizza_recipes, pizza_toppings)
    return daily.withColumn(
        f"portions_{window_days}d", F.sum("portions").over(rolling_window)
    )


def wasted_ingredients(
    dispatched_lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Sum dispatched portions per topping name, and those `wasted` on failed deliveries."""
    wasted = total(when(~col("delivered"), col("portions")))
    return (
        portions(dispatched_lines, pizza_recipes, pizza_toppings, "delivered")
        .groupBy("topping_name")
        .agg(F.sum("portions").alias("portions"), wasted.alias("wasted"))
        .withColumn("wasted_share", col("wasted") / col("portions"))
    )


def _count_requests(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count each pizza's order lines, and its exclusions and extras per topping.

    A duplicate exclusion on the same line removes no further portions, so it is counted separately.
    """
    parsed = lines.select(
        *group_cols,
        "pizza_id",
        sort_array(digit_pieces(col("exclusions"))).alias("excluded"),
        digit_pieces(col("extras")).alias("added"),
    )
    # Position 0 is a placeholder for the pizza itself, followed by its exclusions, then its extras.
    requests = concat(array(lit(None).cast("bigint")), "excluded", "added")
    position = col("at")
    previous_exclusion = get("excluded", position - 2)
    kind = (
        when(position == 0, _PIZZA)
        .when(position > size("excluded"), _EXTRA)
        .when(col("topping_id") == previous_exclusion, _REPEATED_EXCLUSION)
        .otherwise(_EXCLUSION)
    )
    return (
        parsed.select(
            *group_cols,
            "pizza_id",
            "excluded",
            posexplode(requests).alias("at", "topping_id"),
        )
        .groupBy(*group_cols, "pizza_id", kind.alias("kind"), "topping_id")
        .count()
    )

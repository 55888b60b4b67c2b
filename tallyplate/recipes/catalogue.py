"""Recipe and topping lookup tables used by the kitchen analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode

from tallyplate.functions import digit_pieces
from tallyplate.operators import join_catalogue


def parse_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """Parse each pizza's toppings into a `recipe` array with one topping id per portion."""
    return pizza_recipes.select(
        "pizza_id", digit_pieces(col("toppings")).alias("recipe")
    )


def filter_named_toppings(pizza_toppings: DataFrame) -> DataFrame:
    """Drop toppings with a null name, which results keyed by name treat as unknown."""
    return pizza_toppings.where(col("topping_name").isNotNull())


def with_topping_name(df: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Add `topping_name`, dropping rows whose topping is unknown or has a null name."""
    return join_catalogue(df, filter_named_toppings(pizza_toppings), "topping_id")


def recipe_ingredients(
    pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return one row per portion, sorted by pizza and topping name. Unknown names are null."""
    topping_id = explode(digit_pieces(col("toppings"))).alias("topping_id")
    portions = pizza_recipes.select("pizza_id", topping_id)
    portions = join_catalogue(portions, pizza_names, "pizza_id", "left")
    portions = join_catalogue(portions, pizza_toppings, "topping_id", "left")
    name_columns = ["pizza_name", "topping_name"]
    return portions.select(*name_columns).orderBy(*map(asc_nulls_last, name_columns))

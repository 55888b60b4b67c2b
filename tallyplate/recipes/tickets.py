"""Order labels and ingredient lists for kitchen tickets.

Lists are processed as arrays within each order line to avoid exploding and regrouping rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyplate.functions import (
    LIST_SEPARATOR,
    digit_pieces,
    sorted_set_text,
    verbatim_pieces,
)
from tallyplate.operators import join_catalogue, look_up_each, number_rows
from tallyplate.recipes.catalogue import filter_named_toppings, parse_recipes

_CHANGE_COLUMNS = ("exclusions", "extras")
_LINE_SORT_KEYS = ("order_id", "pizza_id", *_CHANGE_COLUMNS)


def order_labels(
    lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Build a label for each order line, such as `Garden - Exclude Kale - Extra Egg, Fig`."""
    ids = [digit_pieces(col(column)).alias(column) for column in _CHANGE_COLUMNS]
    parsed = lines.select("order_id", "pizza_id", *ids)
    named = look_up_each(parsed, _names(pizza_toppings), *_CHANGE_COLUMNS)
    return _build_labels(named, pizza_names, "Exclude")


def order_labels_as_written(
    lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Reproduce the legacy labels: one per order and pizza, merging changes across its lines.

    The legacy reports skipped lines with null exclusions, matched ids as exact strings, and
    printed the misspelling `Exlude`.
    """
    exclusion_tokens, extra_tokens = (
        verbatim_pieces(col(column)) for column in _CHANGE_COLUMNS
    )
    tokens = posexplode_outer(concat(exclusion_tokens, extra_tokens)).alias(
        "at", "piece"
    )
    changes = (
        lines.where(col("exclusions").isNotNull())
        .withColumn("first_extra", size(exclusion_tokens))
        .select("order_id", "pizza_id", "first_extra", tokens)
    )
    is_exclusion = col("at") < col("first_extra")
    name = col("topping_name")
    merged = (
        join_catalogue(changes, _toppings_by_string_id(pizza_toppings), "piece", "left")
        .groupBy("order_id", "pizza_id")
        .agg(
            collect_set(when(is_exclusion, name)).alias("exclusions"),
            collect_set(when(~is_exclusion, name)).alias("extras"),
        )
    )
    return _build_labels(merged, pizza_names, "Exlude")


def ingredient_lists(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Sort and number the order lines and list their ingredients, such as `Garden: Egg, 2xFig`.

    Each standard recipe is looked up and formatted once. Only lines with changes are formatted
    individually.
    """
    recipes = _build_standard_recipes(pizza_recipes, pizza_toppings)
    numbered = _with_row_number(lines, pizza_names, recipes)
    parsed = numbered.withColumns(
        {column: digit_pieces(col(column)) for column in _CHANGE_COLUMNS}
    )
    recipe = coalesce("recipe", array())
    included = F.filter(
        recipe, lambda entry: array_position("exclusions", entry.topping_id) == 0
    )
    custom_toppings = when(
        _has_changes(), sort_array(concat(included.topping_name, "extras"))
    )
    listing = coalesce(
        _format_with_multipliers(col("own_toppings")), "standard_listing", lit("")
    )
    formatted = (
        look_up_each(parsed, _names(pizza_toppings), "extras", sorted_by="rn")
        .withColumn("own_toppings", custom_toppings)
        .withColumn("listing", listing)
    )
    text = concat("pizza_name", _format_section(": ", col("listing")))
    return _with_ingredient_list(formatted, text)


def ingredient_lists_as_written(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Reproduce the legacy ingredient lists, such as `Garden - 2x Fig, Egg`.

    In the legacy reports, an extra could only double a recipe topping, ids were matched as exact
    strings, and a line that excluded its whole recipe was dropped, leaving a gap in row numbers.
    """
    recipes = _build_standard_recipes_as_written(pizza_recipes, pizza_toppings)
    numbered = _with_row_number(lines, pizza_names, recipes)
    parsed = numbered.withColumns(
        {column: verbatim_pieces(col(column)) for column in _CHANGE_COLUMNS}
    )

    def format_topping(entry: Column) -> Column:
        prefix = when(array_contains("extras", entry.piece), "2x ").otherwise("")
        is_included = ~array_contains("exclusions", entry.piece)
        return when(is_included, concat(prefix, entry.topping_name))

    is_fully_excluded = arrays_overlap("pieces", "exclusions") & (
        size(array_except("pieces", "exclusions")) == 0
    )
    custom_listing = when(
        _has_changes(), sorted_set_text(transform("recipe", format_topping))
    )
    listing = coalesce(custom_listing, "standard_listing", lit(""))
    filtered = parsed.where(isnull("pieces") | ~is_fully_excluded)
    return _with_ingredient_list(filtered, concat("pizza_name", lit(" - "), listing))


def _build_standard_recipes(
    pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Build each pizza's `recipe` as topping structs sorted by name, plus its formatted listing."""
    entries = filter_named_toppings(pizza_toppings).select(
        "topping_id", struct("topping_name", "topping_id")
    )
    recipes = look_up_each(parse_recipes(pizza_recipes), entries, "recipe")
    return recipes.withColumn(
        "standard_listing", _format_with_multipliers(col("recipe.topping_name"))
    )


def _build_standard_recipes_as_written(
    pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Like `_build_standard_recipes`, but match exact id strings and keep all tokens in `pieces`."""
    topping_lookup = _toppings_by_string_id(filter_named_toppings(pizza_toppings))
    entries = topping_lookup.select("piece", struct("topping_name", "piece"))
    tokens = verbatim_pieces(col("toppings"))
    recipes = pizza_recipes.select(
        "pizza_id", tokens.alias("pieces"), tokens.alias("recipe")
    )
    recipes = look_up_each(recipes, entries, "recipe")
    return recipes.withColumn(
        "standard_listing", sorted_set_text(col("recipe.topping_name"))
    )


def _has_changes() -> Column:
    return size("exclusions") + size("extras") > 0


def _names(pizza_toppings: DataFrame) -> DataFrame:
    return pizza_toppings.select("topping_id", "topping_name")


def _toppings_by_string_id(pizza_toppings: DataFrame) -> DataFrame:
    return pizza_toppings.select(
        col("topping_id").cast("string").alias("piece"), "topping_name"
    )


def _build_labels(
    lines: DataFrame, pizza_names: DataFrame, exclusion_heading: str
) -> DataFrame:
    texts = [sorted_set_text(col(column)).alias(column) for column in _CHANGE_COLUMNS]
    joined = join_catalogue(lines, pizza_names, "pizza_id", "left")
    label = concat(
        "pizza_name",
        _format_section(f" - {exclusion_heading} ", col("exclusions")),
        _format_section(" - Extra ", col("extras")),
    )
    return joined.select("order_id", "pizza_id", "pizza_name", *texts).withColumn(
        "label", label
    )


def _format_section(heading: str, text: Column) -> Column:
    return when(text == "", "").otherwise(concat(lit(heading), text))


def _format_with_multipliers(names: Column) -> Column:
    """Format a sorted array of names, collapsing duplicates with a count prefix: `Egg, 2xFig`."""

    def format_name(name: Column) -> Column:
        is_repeated = get(names, array_position(names, name).cast("int")) == name
        count = size(names) - size(array_remove(names, name))
        return when(
            is_repeated, concat(count.cast("string"), lit("x"), name)
        ).otherwise(name)

    distinct = array_distinct(names)
    entries = when(size(distinct) < size(names), transform(distinct, format_name))
    return array_join(entries.otherwise(names), LIST_SEPARATOR)


def _with_row_number(lines: DataFrame, *catalogues: DataFrame) -> DataFrame:
    """Number the lines, then join the catalogues, so the sort runs on narrow rows."""
    sort_order = [asc_nulls_last(column) for column in _LINE_SORT_KEYS]
    numbered = number_rows(lines.select(*_LINE_SORT_KEYS), sort_order, "rn")
    for catalogue in catalogues:
        numbered = join_catalogue(
            numbered, catalogue, "pizza_id", "left", sorted_by="rn"
        )
    return numbered


def _with_ingredient_list(numbered: DataFrame, text: Column) -> DataFrame:
    return numbered.select("rn", "order_id", "pizza_id", text.alias("ingredient_list"))

"""Parse and validate raw rows. `problem` holds the first failed check, or null for a valid row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, size, when

from tallyplate.delivery import reports
from tallyplate.functions import has_stray_piece, id_list
from tallyplate.operators import join_catalogue, look_up_each


def validate_order_lines(
    lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Validate each raw order line and parse its lists into `exclusion_ids` and `extra_ids`."""
    known_pizzas = pizza_names.select("pizza_id", lit(True).alias("is_listed"))
    parsed = join_catalogue(lines, known_pizzas, "pizza_id", "left").withColumns(
        {
            "exclusion_ids": id_list(col("exclusions")),
            "extra_ids": id_list(col("extras")),
        }
    )
    parsed = parsed.withColumn("known_ids", concat("exclusion_ids", "extra_ids"))
    parsed = look_up_each(
        parsed, pizza_toppings.select("topping_id", "topping_id"), "known_ids"
    )
    has_missing_value = (
        isnull("customer_id") | isnull("pizza_id") | isnull("order_time")
    )
    has_malformed_list = has_stray_piece(col("exclusions")) | has_stray_piece(
        col("extras")
    )
    has_unknown_topping = size("known_ids") < size("exclusion_ids") + size("extra_ids")
    problem = (
        when(has_missing_value, "missing_value")
        .when(isnull("is_listed"), "unknown_pizza")
        .when(has_malformed_list, "bad_list")
        .when(has_unknown_topping, "unknown_topping")
    )
    return parsed.select(
        *lines.columns, "exclusion_ids", "extra_ids", problem.alias("problem")
    )


def validate_reports(runner_orders: DataFrame) -> DataFrame:
    """Deduplicate to one report per order and add typed columns. Only deliveries are validated."""
    parsed = runner_orders.distinct().select("*", *reports.parse_report_columns())
    problem = (
        when(~col("delivered"), None)
        .when(isnull("runner_id"), "no_courier")
        .when(isnull("pickup_at"), "bad_pickup")
        .when(_is_null_or_zero("km"), "bad_distance")
        .when(_is_null_or_zero("minutes"), "bad_duration")
    )
    return parsed.withColumn("problem", problem)


def _is_null_or_zero(column: str) -> Column:
    return isnull(column) | (col(column) == 0)

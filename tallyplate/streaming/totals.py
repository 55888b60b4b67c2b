"""Streaming aggregations of pizza volume, ingredient demand and loyalty points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from tallyplate.functions import add_seconds, slot_start
from tallyplate.loyalty.points import points_earned, filter_promotion_members
from tallyplate.loyalty.rules import STANDARD_RULE, PointsRule
from tallyplate.orders.lines import is_changed, filter_with_order_time
from tallyplate.recipes.usage import portions
from tallyplate.sources import KeyedTable, RunningTotals
from tallyplate.streaming.live_job import LiveJob


def hourly_volume(lines: DataFrame, output_dir: str) -> LiveJob:
    """Maintain counts of all ordered pizzas and of `changed` pizzas per clock hour."""
    schema = "hour_start timestamp_ntz, items bigint, changed bigint"
    table = KeyedTable(lines.sparkSession, output_dir, schema, ["hour_start"])
    counts = (
        filter_with_order_time(lines)
        .groupBy(slot_start(col("order_time")).alias("hour_start"))
        .agg(count("*").alias("items"), count_if(is_changed()).alias("changed"))
    )
    return LiveJob(counts, table.upsert, table.read, output_dir)


def ingredient_demand(
    lines: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    output_dir: str,
    slide_hours: int = 6,
    slides_per_window: int = 4,
) -> LiveJob:
    """Maintain the portions ordered per topping over sliding windows (24 hours by default).

    Each micro-batch is pre-aggregated by slide interval, so only the sums are exploded to windows.
    """
    keys = ["window_start", "topping_name"]
    schema = "window_start timestamp_ntz, topping_name string, portions bigint"
    table = RunningTotals(lines.sparkSession, output_dir, schema, {"portions": F.sum})
    slide_seconds = slide_hours * 3600
    window_starts = [
        add_seconds(col("slide"), -n * slide_seconds) for n in range(slides_per_window)
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        window_totals = (
            portions(batch_df, pizza_recipes, pizza_toppings, "slide")
            .withColumn("window_start", explode(array(*window_starts)))
            .groupBy(*keys)
            .agg(F.sum("portions").alias("portions"))
        )
        return table.add(window_totals, batch_id)

    lines_with_slide = filter_with_order_time(lines).select(
        slot_start(col("order_time"), slide_hours).alias("slide"),
        "pizza_id",
        "exclusions",
        "extras",
    )
    return LiveJob(lines_with_slide, write_batch, table.read, output_dir)


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    output_dir: str,
    rule: PointsRule = STANDARD_RULE,
) -> LiveJob:
    """Maintain item and point totals per known customer. The stored balances are the only state.

    A micro-batch does not read balances, and joins only to members who signed up around its dates.
    """
    schema = "customer_id bigint, items bigint, points bigint"
    aggregations = {"items": F.sum, "points": F.sum}
    table = RunningTotals(purchases.sparkSession, output_dir, schema, aggregations)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        promotion_members = filter_promotion_members(batch_df, members, rule)
        return table.add(
            points_earned(batch_df, menu, promotion_members, rule), batch_id
        )

    return LiveJob(purchases, write_batch, table.read, output_dir)

"""Denormalized, nested order records for downstream systems that cannot join the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    sort_array,
    struct,
    transform,
)

from tallyplate.delivery.reports import is_delivered, deduplicate_by_order
from tallyplate.functions import digit_pieces, json_text
from tallyplate.operators import (
    join_catalogue,
    look_up_each,
    spread_alike,
    spread_tasks,
)

DOCUMENT_SCHEMA = (
    "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, runner_id bigint, "
    "delivered boolean, lines array<struct<pizza_id: bigint, pizza_name: string, "
    "exclusions: array<string>, extras: array<string>>>"
)

_HEADER_COLUMNS = ("customer_id", "order_time")
_CHANGE_COLUMNS = ("exclusions", "extras")
_VARIANT_KEYS = ("pizza_id", *_CHANGE_COLUMNS)


def build_order_documents(
    lines: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
    lines_as_json: bool = False,
) -> DataFrame:
    """Build one `DOCUMENT_SCHEMA` row per order, with one entry in `lines` per pizza.

    Customer and order time are the minimum across the order's lines. `runner_id` and `delivered`
    are null without a delivery report. Lines are sorted by pizza ID and the raw exclusions and
    extras strings, nulls last. Topping names preserve input order and duplicates; unknown toppings
    are dropped. With `lines_as_json`, each entry of `lines` is serialized as a JSON string.

    Lines must be collected into one row per order, so they are shuffled once, before names are
    joined. Identical lines are then aggregated with a count and expanded again in the final record.
    """
    reports = deduplicate_by_order(runner_orders, is_delivered().alias("delivered"))
    # Keep the repeated order-level columns adjacent for better shuffle compression.
    lines = lines.select("order_id", *_HEADER_COLUMNS, *_VARIANT_KEYS)
    lines, reports = spread_alike(["order_id"], lines.repartition("order_id"), reports)
    if spread_tasks(lines, reports):
        # Report partitions are bounded in size here, and a hash join avoids sorting the records.
        reports = reports.hint("shuffle_hash")
    header_aggs = [F.min(column).alias(column) for column in _HEADER_COLUMNS]
    sort_key = struct(
        *(part for column in _VARIANT_KEYS for part in (isnull(column), column))
    )
    variants = (
        lines.groupBy("order_id", *_VARIANT_KEYS)
        .agg(count("*").cast("int").alias("copies"), *header_aggs)
        .withColumn("place", sort_key)
        .withColumns({column: digit_pieces(col(column)) for column in _CHANGE_COLUMNS})
    )
    toppings = pizza_toppings.select("topping_id", "topping_name")
    enriched = look_up_each(variants, toppings, *_CHANGE_COLUMNS, keep_order=True)
    line = struct("pizza_id", "pizza_name", *_CHANGE_COLUMNS)
    entry = struct(
        "place", "copies", (json_text(line) if lines_as_json else line).alias("line")
    )
    orders = (
        join_catalogue(enriched, pizza_names, "pizza_id", "left")
        .groupBy("order_id")
        .agg(*header_aggs, sort_array(collect_list(entry)).alias("kinds"))
    )
    expanded_lines = flatten(
        transform("kinds", lambda x: array_repeat(x.line, x.copies))
    )
    return orders.join(reports, "order_id", "left").select(
        "order_id",
        "customer_id",
        col("order_time").alias("ordered_at"),
        "runner_id",
        "delivered",
        expanded_lines.alias("lines"),
    )

"""Compare corrected metrics with previously reported values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyplate.delivery import couriers, reports, speed
from tallyplate.operators import spread_alike
from tallyplate.orders import metrics
from tallyplate.sources import Tables


def rule_change_impact(raw: Tables) -> DataFrame:
    """Return one `compare_results` row for each numeric result that has a legacy variant."""
    lines = reports.count_delivered_lines(
        raw.customer_orders, raw.runner_orders, "customer_id"
    )
    comparisons = {
        "changed_vs_unchanged": compare_results(
            metrics.changed_vs_unchanged_as_written(lines),
            metrics.changed_vs_unchanged(lines),
            ["customer_id"],
            "changed",
        ),
        "weekly_signups": compare_results(
            couriers.weekly_signups_as_written(raw.runners),
            couriers.weekly_signups(raw.runners),
            ["week_start"],
            "signups",
        ),
        "delivery_speed": compare_results(
            speed.delivery_speed_as_written(raw.runner_orders),
            speed.delivery_speed(reports.get_deliveries(raw.runner_orders)),
            ["order_id"],
            "km_per_minute",
        ),
        "courier_success_rate": compare_results(
            couriers.courier_success_rate_as_written(raw.runner_orders),
            couriers.courier_success_rate(reports.get_dispatches(raw.runner_orders)),
            ["runner_id"],
            "success_rate",
        ),
    }
    labelled = (
        df.select(lit(name).alias("result"), "*") for name, df in comparisons.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def compare_results(
    previous: DataFrame, current: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Return the number of keys in either result, how many differ in `metric`, and the max change.

    Key matching is null-safe. A key missing from one result has a null metric on that side.
    """
    before, after = (
        df.select(*keys, col(metric).cast("double").alias(side))
        for side, df in {"before": previous, "after": current}.items()
    )
    before, after = spread_alike(keys, before, after)
    pairs = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    return pairs.agg(
        lit(metric).alias("figure"),
        count("*").alias("compared"),
        count_if(~col("before").eqNullSafe(col("after"))).alias("restated"),
        F.max(F.abs(col("after") - col("before"))).alias("largest_change"),
    )

"""Sampling of courier reports for manual audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from tallyplate.delivery.reports import is_delivered


def sample_deliveries(
    runner_orders: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to `size` delivered orders per known courier.

    `weight` is the number of orders each sampled order represents. Orders are ranked by a seeded
    hash of their id, so the sample is independent of partitioning and row order.
    Spark keeps only each task's top `size` rows per courier before shuffling by courier.
    """
    columns = ["order_id", "runner_id", "distance", "duration"]
    eligible = runner_orders.where(is_delivered() & col("runner_id").isNotNull())
    orders = eligible.select(*columns).distinct()
    window = Window.partitionBy("runner_id").orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    sampled = orders.withColumn("draw", row_number().over(window)).where(
        col("draw") <= size
    )
    order_counts = orders.groupBy("runner_id").agg(count("*").alias("orders"))
    weight = col("orders") / least("orders", lit(size))
    return sampled.join(order_counts, "runner_id").select(
        *columns, weight.alias("weight")
    )

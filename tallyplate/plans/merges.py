"""Tables updated incrementally by idempotent merges: each batch id is applied at most once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from tallyplate.delivery.reports import get_dispatches
from tallyplate.functions import total
from tallyplate.loyalty import items
from tallyplate.loyalty.rules import STANDARD_RULE, PointsRule
from tallyplate.orders.lines import summarize_orders
from tallyplate.sources import KeyedTable, RunningTotals, within_ranges_of


class PointsBalances:
    """Running item and everyday point totals per known customer, with first and last batch ids."""

    _SCHEMA = (
        "customer_id bigint, items bigint, points bigint, last_order_date date, "
        "first_batch bigint, last_batch bigint"
    )
    _FOLDS = {
        "items": F.sum,
        "points": F.sum,
        "last_order_date": F.max,
        "first_batch": F.min,
        "last_batch": F.max,
    }

    def __init__(
        self, spark: SparkSession, path: str, rule: PointsRule = STANDARD_RULE
    ):
        self._table = RunningTotals(spark, path, self._SCHEMA, self._FOLDS)
        self._rule = rule

    def read(self) -> DataFrame:
        """Return the balances as of the last committed merge."""
        return self._table.read()

    def merge_purchases(
        self, purchases: DataFrame, menu: DataFrame, batch_id: int
    ) -> bool:
        """Add a batch to the balances. A replayed batch is a no-op and returns False."""
        batch_id_col = lit(batch_id).cast("bigint")
        batch_totals = (
            items.join_menu(purchases.where(col("customer_id").isNotNull()), menu)
            .groupBy("customer_id")
            .agg(
                count("*").alias("items"),
                total(self._rule.everyday_points()).alias("points"),
                F.max("order_date").alias("last_order_date"),
            )
            .withColumns({"first_batch": batch_id_col, "last_batch": batch_id_col})
        )
        return self._table.add(batch_totals, batch_id)


class OrderStatuses:
    """One row per order, `placed` until a courier report marks it `delivered` or `failed`.

    Lines and reports may arrive in either order. Both batch types share one batch id sequence.
    """

    _SCHEMA = (
        "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, items bigint, "
        "status string, runner_id bigint, pickup_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, ["order_id"])

    def read(self) -> DataFrame:
        """Return the orders as of the last committed merge."""
        return self._table.read()

    def merge_lines(self, lines: DataFrame, batch_id: int) -> bool:
        """Insert new orders and add lines to existing ones. Return False for a replayed batch."""
        version = self._table.next_version()
        if self._table.has_batch(batch_id):
            return False
        merged = self._beside_stored(summarize_orders(lines), lines).select(
            "order_id",
            least("new.customer_id", "old.customer_id").alias("customer_id"),
            least("new.ordered_at", "old.ordered_at").alias("ordered_at"),
            (col("new.items") + zeroifnull("old.items")).alias("items"),
            coalesce("old.status", lit("placed")).alias("status"),
            "old.runner_id",
            "old.pickup_at",
        )
        return self._table.upsert(merged, batch_id, version)

    def merge_reports(self, runner_orders: DataFrame, batch_id: int) -> bool:
        """Upsert the final status of each reported order. Return False for a replayed batch.

        A duplicate report in a later batch is ignored because its order already has a final status.
        """
        version = self._table.next_version()
        if self._table.has_batch(batch_id):
            return False
        is_pending = isnull("old.status") | (col("old.status") == "placed")
        joined = self._beside_stored(get_dispatches(runner_orders), runner_orders)
        merged = joined.where(is_pending).select(
            "order_id",
            "old.customer_id",
            "old.ordered_at",
            zeroifnull("old.items").alias("items"),
            when(col("new.delivered"), "delivered").otherwise("failed").alias("status"),
            "new.runner_id",
            "new.pickup_at",
        )
        return self._table.upsert(merged, batch_id, version)

    def _beside_stored(self, order_updates: DataFrame, batch: DataFrame) -> DataFrame:
        stored = self._table.read(among=within_ranges_of(batch, "order_id"))
        return order_updates.alias("new").join(stored.alias("old"), "order_id", "left")

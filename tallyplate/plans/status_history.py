"""Customer membership and activity history, stored as validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    desc,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyplate.sources import KeyedTable, staged
from tallyplate.sources.keyed_table import TOMBSTONE_COLUMN

_KEYS = ["customer_id", "valid_from"]
_STATUS_COLUMNS = ["valid_to", "member", "active"]

# For an active period, `lapses` is the date the customer becomes inactive unless they visit again.
_SCHEMA = "customer_id bigint, valid_from date, valid_to date, member string, active boolean, lapses date"


class StatusHistory:
    """One row per customer and period of consecutive days with the same `member` and `active`.

    A customer is active for `active_days` days, starting on each visit date. The history extends to
    the latest date seen so far. `valid_to` is exclusive, and null for the current period.
    """

    def __init__(self, spark: SparkSession, path: str, active_days: int = 28):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)
        self._active_days = active_days

    def read(self) -> DataFrame:
        """Return the history as of the last committed update."""
        return self._table.read().select(*_KEYS, *_STATUS_COLUMNS)

    def update(self, purchases: DataFrame, members: DataFrame, batch_id: int) -> bool:
        """Merge new purchases and members, including late data. Return False for a replayed batch.

        The stored periods hold all required state, so earlier input is never reread. Only customers
        with new rows or newly lapsed activity are recomputed.
        """
        version = self._table.next_version()
        if self._table.has_batch(batch_id):
            return False
        visits = purchases.select("customer_id", "order_date").distinct()
        facts = visits.unionByName(members, allowMissingColumns=True)
        with staged(facts, "status-facts") as new_facts:
            stored = self._table.read()
            high_watermark = lit(self._table.last_note()).cast("date")
            max_date = greatest(F.max("order_date"), F.max("join_date"), high_watermark)
            [new_watermark] = new_facts.agg(max_date.cast("string")).first()
            as_of = lit(new_watermark).cast("date")
            lapsed = stored.where(isnull("valid_to") & (col("lapses") <= as_of))
            affected_ids = (
                new_facts.select("customer_id")
                .union(lapsed.select("customer_id"))
                .distinct()
            )
            with staged(
                stored.join(affected_ids, "customer_id", "left_semi"), "old-periods"
            ) as old_periods:
                new_periods = _build_periods(
                    self._events(new_facts, old_periods), as_of
                )
                return self._table.upsert(
                    _diff_periods(old_periods, new_periods),
                    batch_id,
                    version,
                    new_watermark,
                )

    def _events(self, new_facts: DataFrame, old_periods: DataFrame) -> DataFrame:
        """Build activity start, activity end and membership events from facts and stored periods."""
        visit_date = col("order_date")
        valid_from = col("valid_from")
        new_events = _to_events(
            new_facts,
            visit_date,
            date_add(visit_date, self._active_days),
            col("join_date"),
        )
        active_from = when(col("active"), valid_from)
        member_from = when(col("member") == "Y", valid_from)
        return new_events.union(
            _to_events(old_periods, active_from, col("lapses"), member_from)
        )


def _to_events(
    df: DataFrame, start_date: Column, end_date: Column, join_date: Column
) -> DataFrame:
    events = [
        struct(event_date.alias("valid_from"), lit(step).alias("step"))
        for event_date, step in ((start_date, 1), (end_date, -1), (join_date, 0))
    ]
    return df.select("customer_id", inline(array(*events))).dropna()


def _build_periods(events: DataFrame, as_of: Column) -> DataFrame:
    """Collapse events into periods. Each customer's window is bounded at one row per date."""
    window_asc = Window.partitionBy("customer_id").orderBy("valid_from")
    window_desc = Window.partitionBy("customer_id").orderBy(desc("valid_from"))
    status = struct("member", "active")
    next_start = lead("valid_from").over(window_asc)
    return (
        events.groupBy(*_KEYS)
        .agg(F.sum("step").alias("step"), bool_or(col("step") == 0).alias("joins"))
        .select(
            *_KEYS,
            when(F.max("joins").over(window_asc), "Y").otherwise("N").alias("member"),
            (F.sum("step").over(window_asc) > 0).alias("active"),
        )
        .withColumn("continues", lag(status).over(window_asc).eqNullSafe(status))
        .where(~col("continues"))
        .withColumn("valid_to", when(next_start <= as_of, next_start))
        .withColumn(
            "idle", F.min(when(~col("active"), col("valid_from"))).over(window_desc)
        )
        .withColumn("lapses", when(col("active"), col("idle")))
        .where(col("valid_from") <= as_of)
    )


def _diff_periods(old_periods: DataFrame, new_periods: DataFrame) -> DataFrame:
    """Return new and changed periods, plus tombstones for stored periods that no longer exist."""
    before, after = (
        df.select(*_KEYS, struct(*_STATUS_COLUMNS, "lapses").alias(side))
        for side, df in (("before", old_periods), ("after", new_periods))
    )
    changed = before.join(after, _KEYS, "full").where(
        ~col("before").eqNullSafe(col("after"))
    )
    return changed.select(*_KEYS, "after.*", isnull("after").alias(TOMBSTONE_COLUMN))

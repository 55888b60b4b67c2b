"""Daily demand forecasts for each ingredient."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
)

from tallyplate.sources import materialize

FORECAST_START = date(2021, 6, 1)


def forecast_ingredient_demand(
    daily_portions: DataFrame, start: date = FORECAST_START, horizon_days: int = 28
) -> DataFrame:
    """Return actual `portions` and the `forecast` per day from `start` and topping used before it.

    Each topping gets a linear trend fitted on its full history. Weekly seasonality is pooled
    across all toppings, because rare toppings have too little data to estimate it separately.
    """
    daily = materialize(daily_portions, "daily-portions")
    dense_daily = _fill_missing_dates(daily, start, horizon_days)
    day_offset = datediff("order_date", lit(start))
    past_portions = when(day_offset < 0, col("portions"))
    by_topping = Window.partitionBy("topping_name")
    # A trend cannot be fitted to a single day of history, so fall back to a constant level.
    slope = coalesce(regr_slope("level", day_offset).over(by_topping), lit(0.0))
    intercept = coalesce(
        regr_intercept("level", day_offset).over(by_topping),
        avg("level").over(by_topping),
    )
    forecast = greatest((intercept + slope * day_offset) * col("rhythm"), lit(0.0))
    return (
        dense_daily.withColumn(
            "rhythm", avg(past_portions).over(Window.partitionBy(weekday("order_date")))
        )
        .withColumn("rhythm", coalesce("rhythm", avg("rhythm").over(by_topping)))
        .withColumn("level", try_divide(past_portions, "rhythm"))
        .select("order_date", "topping_name", "portions", forecast.alias("forecast"))
        .where(day_offset >= 0)
    )


def _fill_missing_dates(daily: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Zero-fill missing history and horizon dates for each topping used before `start`."""
    history = daily.where(col("order_date") < start)
    first_date = history.agg(F.min("order_date")).scalar()
    last_date = lit(start + timedelta(days=horizon_days - 1))
    return (
        history.select("topping_name")
        .distinct()
        .withColumn("dates", sequence(first_date, last_date))
        .select("topping_name", explode("dates").alias("order_date"))
        .join(daily, ["topping_name", "order_date"], "left")
        .fillna({"portions": 0})
    )

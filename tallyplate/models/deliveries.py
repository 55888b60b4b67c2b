"""Models for delivery duration and failure risk.

Both models combine a global regression with a per-courier correction. The corrections table grows
with the number of couriers, so it is joined rather than stored in the model. Corrections are
shrunk toward zero, which is also the default for new or unknown couriers.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log1p,
    to_date,
)

from tallyplate.models.fitting import (
    TRAINING_CUTOFF,
    fit_ridge_regression,
    fit_logistic_regression,
    one_hot_encode_hour,
)
from tallyplate.operators import join_many_to_one
from tallyplate.sources import materialize

_PRIOR_TRIPS = 3
_PRIOR_FAILURES = 4


def predict_delivery_minutes(
    trips: DataFrame, cutoff: date = TRAINING_CUTOFF, clip_limit: float = 1e4
) -> DataFrame:
    """Return actual `minutes` and `predicted_minutes` for trips picked up on or after `cutoff`.

    Log duration is regressed on distance and pickup hour. The log transform reduces the influence
    of unusually long trips, so the prediction is a typical duration rather than the mean.

    Kilometres or minutes above `clip_limit`, or below its reciprocal, are treated as data entry
    errors. Model inputs and predictions are clipped to that range to keep sums finite. No trips
    are dropped, and actual minutes are returned as reported.
    """
    log_limit = math.log(clip_limit)

    def clip(log_value: Column) -> Column:
        return greatest(least(log_value, lit(log_limit)), lit(-log_limit))

    trips = trips.select(
        "order_id",
        "runner_id",
        "minutes",
        clip(log("minutes")).alias("log_minutes"),
        clip(log1p("km")).alias("log_km"),
        hour("pickup_at").alias("hour"),
        (to_date("pickup_at") < cutoff).alias("is_past"),
    )
    trips = materialize(trips, "trips")
    train_df = trips.where("is_past")
    features = [col("log_km"), *one_hot_encode_hour(col("hour"))]
    baseline = fit_ridge_regression(
        train_df.select("log_km", "hour", "log_minutes"), features, "log_minutes"
    )
    courier_bias = F.sum(col("log_minutes") - baseline) / (count("*") + _PRIOR_TRIPS)
    test_df = _with_courier_correction(
        trips.where(~col("is_past")), train_df, courier_bias
    )
    prediction = exp(clip(baseline + col("correction")))
    return test_df.select("order_id", "minutes", prediction.alias("predicted_minutes"))


def predict_failed_delivery(
    orders: DataFrame, dispatches: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the `failed` label and dispatch-time `risk` for orders placed on or after `cutoff`.

    The baseline risk is fitted on order hour, order size and whether a courier is assigned. The
    hazard is then scaled by the courier's smoothed ratio of observed to expected past failures.
    """
    dispatched = orders.where(col("ordered_at").isNotNull()).join(
        dispatches, "order_id"
    )
    dispatched = dispatched.select(
        "order_id",
        "runner_id",
        "items",
        isnull("runner_id").alias("unassigned"),
        (~col("delivered")).alias("failed"),
        hour("ordered_at").alias("hour"),
        (to_date("ordered_at") < cutoff).alias("is_past"),
    )
    dispatched = materialize(dispatched, "dispatched-orders")
    train_df = dispatched.where("is_past")
    features = [log("items"), col("unassigned"), *one_hot_encode_hour(col("hour"))]
    examples = train_df.select("items", "unassigned", "hour", "failed")
    baseline = fit_logistic_regression(examples, features, "failed")
    hazard_ratio = (count_if("failed") + _PRIOR_FAILURES) / (
        F.sum(baseline) + _PRIOR_FAILURES
    )
    test_df = _with_courier_correction(
        dispatched.where(~col("is_past")), train_df, log(hazard_ratio)
    )
    risk = 1 - F.pow(1 - baseline, exp("correction"))
    return test_df.select("order_id", "failed", risk.alias("risk"))


def _with_courier_correction(
    df: DataFrame, train_df: DataFrame, correction: Column
) -> DataFrame:
    corrections = train_df.groupBy("runner_id").agg(correction.alias("correction"))
    return join_many_to_one(df, corrections, "runner_id", "left").fillna(
        {"correction": 0.0}
    )

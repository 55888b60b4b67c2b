"""Churn prediction and customer segmentation based on restaurant visit history."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyplate.loyalty import items
from tallyplate.models.fitting import (
    TRAINING_CUTOFF,
    to_feature_vector,
    fit_logistic_regression,
)
from tallyplate.sources import materialize


def predict_customer_lapse(
    purchases: DataFrame, cutoff: date = TRAINING_CUTOFF, horizon_days: int = 61
) -> DataFrame:
    """Return each customer's churn `risk` at `cutoff` and the actual outcome, `lapsed`.

    A customer lapses if they do not visit within the horizon. The model is trained on a snapshot
    taken one horizon earlier, so its labels are known by the cutoff. The strongest feature is the
    number of visits missed, given the customer's usual visit rate.
    """
    train_date = cutoff - timedelta(days=horizon_days)
    histories = _build_customer_histories(purchases, [train_date, cutoff], horizon_days)
    histories = materialize(histories, "visit-histories")
    recency = col("days_since_visit")
    visits = col("visits")
    active_days = col("active_days")
    # Smooth with a prior of half a visit per 14 days so one-time visitors also have a visit rate.
    missed_visits = recency * (visits - 0.5) / (active_days + 14)
    features = [F.log(recency), F.log(visits), log1p(active_days), log1p(missed_visits)]
    train_df = histories.where(col("as_of") == train_date).drop("customer_id", "as_of")
    risk = fit_logistic_regression(train_df, features, "lapsed")
    test_df = histories.where(col("as_of") == cutoff)
    return test_df.select(
        "customer_id", "days_since_visit", "lapsed", risk.alias("risk")
    )


def customer_segments(
    purchases: DataFrame, menu: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on the standardised logs of recency, visits and spend."""
    activity = materialize(
        items.customer_activity(purchases, menu), "customer-activity"
    )
    latest_date = activity.agg(F.max("last_date")).first()[0]
    recency = (
        datediff(lit(latest_date), "last_date").cast("bigint").alias("days_since_visit")
    )
    customers = activity.select("customer_id", recency, "visit_days", "total_spent")
    if latest_date is None:
        return customers.withColumn("segment", lit(0).cast("bigint"))

    feature_cols = ["days_since_visit", "visit_days", "total_spent"]
    logs = [log1p(greatest(col_name, lit(0))) for col_name in feature_cols]
    stats = customers.agg(*[struct(avg(log), stddev_pop(log)) for log in logs]).first()
    scaled = [
        (log - mean) / (stddev or 1.0) for log, (mean, stddev) in zip(logs, stats)
    ]
    # Collapse identical feature rows into weighted points so each iteration scans far fewer rows.
    points = (
        customers.groupBy(feature_cols)
        .count()
        .select("count", to_feature_vector(scaled))
    )
    # MLlib's block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        solver="row",
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    model = k_means.fit(points)
    segment = col("prediction").cast("bigint").alias("segment")
    predictions = model.transform(customers.select("*", to_feature_vector(scaled)))
    return predictions.select(*customers.columns, segment)


def _build_customer_histories(
    purchases: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build visit features and the `lapsed` label per `as_of` date and previously seen customer."""
    visit_days = (
        items.filter_attributable(purchases)
        .select("customer_id", "order_date")
        .distinct()
    )
    days_ago = datediff("as_of", "order_date")
    past_visit_age = when(days_ago > 0, days_ago)
    return (
        visit_days.withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(past_visit_age).cast("bigint").alias("days_since_visit"),
            count(past_visit_age).alias("visits"),
            (F.max(past_visit_age) - F.min(past_visit_age)).alias("active_days"),
            (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("lapsed"),
        )
        .where(col("visits") > 0)
    )

"""Linear models fitted with MLlib and returned as plain column expressions for scoring.

`train_df` should contain only the label and the columns that the features are derived from.
Duplicate examples are collapsed into one weighted row, so solver passes scan only distinct rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, when

from tallyplate.functions import total
from tallyplate.sources import materialize

TRAINING_CUTOFF = date(2021, 5, 1)

# L2 penalty strength in pseudo-rows: it stabilises small samples and is negligible on large ones.
_REGULARIZATION_ROWS = 2.0


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the `features` vector column expected by MLlib estimators."""
    values = array(*[feature.cast("double") for feature in features])
    return array_to_vector(values).alias("features")


def one_hot_encode_hour(hour: Column) -> list[Column]:
    """Return one indicator column per hour of the day."""
    return [hour == value for value in range(24)]


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a ridge regression of `label` and return the prediction column (0 for empty input)."""
    input_cols = [column for column in train_df.columns if column != label]
    weighted_df = train_df.groupBy(*input_cols).agg(
        avg(label).alias("label"), count("*").alias("count")
    )
    weighted_df = materialize(weighted_df, "examples")
    num_rows, min_label, max_label = weighted_df.agg(
        total("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lit(float(min_label or 0))
    estimator = LinearRegression(
        weightCol="count", regParam=_REGULARIZATION_ROWS / num_rows, solver="normal"
    )
    model = estimator.fit(
        weighted_df.select("label", "count", to_feature_vector(features))
    )
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a logistic regression of `label` and return the predicted probability column.

    Falls back to the Laplace-smoothed positive rate if either class is missing.
    """
    weighted_df = materialize(train_df.groupBy(*train_df.columns).count(), "examples")
    positive_count = when(col(label), col("count"))
    num_rows, num_positives = weighted_df.agg(
        total("count"), total(positive_count)
    ).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION_ROWS / num_rows, tol=1e-4
    )
    label_col = col(label).cast("double").alias("label")
    model = estimator.fit(
        weighted_df.select(label_col, "count", to_feature_vector(features))
    )
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(float(intercept)))

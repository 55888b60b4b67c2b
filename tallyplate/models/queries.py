"""Entry points that train and apply models on a directory of raw tables with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.delivery import reports
from tallyplate.models import (
    customers,
    deliveries,
    forecasts,
    membership_effect,
    recommendations,
)
from tallyplate.orders.lines import summarize_orders
from tallyplate.recipes.usage import daily_portions
from tallyplate.sources import Tables


def predict_delivery_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration predicted at pickup and the actual duration for trips from May 2021 on."""
    raw = Tables(spark, data_dir)
    return deliveries.predict_delivery_minutes(reports.get_trips(raw.runner_orders))


def predict_failed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure risk at dispatch and the actual outcome for orders from May 2021 on."""
    raw = Tables(spark, data_dir)
    orders = summarize_orders(raw.customer_orders)
    return deliveries.predict_failed_delivery(
        orders, reports.get_dispatches(raw.runner_orders)
    )


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn risk for May and June 2021, for targeting win-back offers."""
    return customers.predict_customer_lapse(Tables(spark, data_dir).purchases)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, visits and spend."""
    raw = Tables(spark, data_dir)
    return customers.customer_segments(raw.purchases, raw.menu)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new products per customer, based on purchases before May 2021."""
    raw = Tables(spark, data_dir)
    return recommendations.recommend_products(raw.purchases, raw.menu)


def forecast_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual portions per ingredient for the first four weeks of June 2021."""
    raw = Tables(spark, data_dir)
    daily = daily_portions(raw.customer_orders, raw.pizza_recipes, raw.pizza_toppings)
    return forecasts.forecast_ingredient_demand(daily)


def membership_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental spend over four weeks caused by joining the loyalty scheme."""
    raw = Tables(spark, data_dir)
    return membership_effect.membership_causal_effect(
        raw.purchases, raw.menu, raw.members
    )

"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyplate import cross_checks
from tallyplate.delivery import reports
from tallyplate.models import customers, deliveries, forecasts, recommendations
from tallyplate.operators import joins
from tallyplate.orders.lines import summarize_orders
from tallyplate.registry import MODELS
from tallyplate.sources import Tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    write_tables,
)


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(cross_checks.with_shared_ctes(sql)).fetchall()


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def iter_tuples(pdf, *columns):
    return pdf[list(columns)].itertuples(index=False, name=None)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_delivery_minutes_beat_median_baseline_without_leakage(spark, medium_dir):
    result = to_sorted_pandas(MODELS["predict_delivery_minutes"](spark, medium_dir))
    trips_sql = "FROM dispatches WHERE km > 0 AND minutes > 0 AND pickup_at"
    holdout = run_reference_sql(
        medium_dir, f"SELECT order_id, minutes {trips_sql} >= '2021-05-01'"
    )
    [(median,)] = run_reference_sql(
        medium_dir, f"SELECT median(minutes) {trips_sql} < '2021-05-01'"
    )
    assert_same_rows(iter_tuples(result, "order_id", "minutes"), holdout)
    mae = (result.predicted_minutes - result.minutes).abs().mean()
    assert mae <= 0.5 * (median - result.minutes).abs().mean()

    masked = when(col("pickup_at") < "2021-05-01", col("minutes")).otherwise(999.0)
    masked_df = reports.get_trips(Tables(spark, medium_dir).runner_orders).withColumn(
        "minutes", masked
    )
    rerun = to_sorted_pandas(deliveries.predict_delivery_minutes(masked_df))
    assert np.allclose(rerun.predicted_minutes, result.predicted_minutes)


def test_failure_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, medium_dir
):
    result = to_sorted_pandas(MODELS["predict_failed_delivery"](spark, medium_dir))
    holdout = run_reference_sql(
        medium_dir,
        """SELECT order_id, NOT delivered FROM order_heads JOIN dispatches USING (order_id)
           WHERE ordered_at >= '2021-05-01'""",
    )
    assert_same_rows(iter_tuples(result, "order_id", "failed"), holdout)
    assert area_under_roc(result.risk, result.failed) >= 0.65
    assert result.risk.mean() == pytest.approx(result.failed.mean(), abs=0.02)

    raw = Tables(spark, medium_dir)
    flipped = col("delivered") != expr(f"order_id IN {tuple(result.order_id.tolist())}")
    flipped_df = reports.get_dispatches(raw.runner_orders).withColumn(
        "delivered", flipped
    )
    rerun = deliveries.predict_failed_delivery(
        summarize_orders(raw.customer_orders), flipped_df
    )
    assert np.allclose(to_sorted_pandas(rerun).risk, result.risk, atol=1e-4)


def test_lapse_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, medium_dir
):
    result = to_sorted_pandas(MODELS["predict_customer_lapse"](spark, medium_dir))
    expected = run_reference_sql(
        medium_dir,
        """SELECT customer_id,
                  DATE '2021-05-01' - max(order_date) FILTER (order_date < '2021-05-01') AS absence,
                  NOT bool_or(order_date BETWEEN '2021-05-01' AND '2021-06-30')
           FROM purchases WHERE customer_id IS NOT NULL GROUP BY ALL HAVING absence > 0""",
    )
    assert_same_rows(
        iter_tuples(result, "customer_id", "days_since_visit", "lapsed"), expected
    )
    recency_auc = area_under_roc(result.days_since_visit, result.lapsed)
    assert area_under_roc(result.risk, result.lapsed) >= recency_auc - 0.01
    assert ((result.risk - result.lapsed) ** 2).mean() <= 0.7 * result.lapsed.var(
        ddof=0
    )

    history_df = Tables(spark, medium_dir).purchases.where("order_date < '2021-05-01'")
    rerun = to_sorted_pandas(customers.predict_customer_lapse(history_df))
    assert np.allclose(rerun.risk, result.risk, atol=1e-4)


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_dir):
    result = to_sorted_pandas(MODELS["customer_segments"](spark, medium_dir))
    feature_cols = ["days_since_visit", "visit_days", "total_spent"]
    expected = run_reference_sql(
        medium_dir,
        """SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
                  count(DISTINCT order_date), sum(coalesce(price, 0))
           FROM dated_items GROUP BY customer_id""",
    )
    assert_same_rows(iter_tuples(result, "customer_id", *feature_cols), expected)
    log_features = np.log1p(result[feature_cols].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[result.index, result.segment].sum()
        <= 0.3 * (scaled**2).to_numpy().sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    top_k = defaultdict(list)
    sql = "SELECT DISTINCT customer_id, product_id, order_date < '2021-05-01' FROM dated_items"
    for customer, product, is_train in run_reference_sql(medium_dir, sql):
        (train if is_train else holdout)[customer].add(product)
    recommended = collect_rows(MODELS["recommend_products"](spark, medium_dir))
    for customer, rank, product in sorted(recommended):
        top_k[customer].append(product)
        assert rank == len(top_k[customer])
    products = sorted(set().union(*train.values()))
    popular = sorted(
        products, key=lambda product: -sum(product in seen for seen in train.values())
    )
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [product for product in popular if product not in purchased]
        assert len(set(top_k[customer]) & set(candidates)) == min(5, len(candidates))
        hits += bool(holdout[customer] & set(top_k[customer]))
        baseline_hits += bool(holdout[customer] & set(candidates[:5]))
    assert hits >= 1.4 * baseline_hits


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_join_fallback_matches_matrix_recommendations(
    spark, request, monkeypatch, tables
):
    data_dir = request.getfixturevalue(tables)
    matrix_rows = collect_rows(MODELS["recommend_products"](spark, data_dir))
    monkeypatch.setattr(recommendations, "MAX_MATRIX_PRODUCTS", 0)
    assert_same_rows(
        collect_rows(MODELS["recommend_products"](spark, data_dir)), matrix_rows
    )


def test_recommendation_join_salts_hot_products(
    spark, large_facts, monkeypatch, tmp_path
):
    menu = [(product, "dish", 5) for product in range(12)]
    purchases = [
        (n, "2021-01-01", product)
        for n in range(6000)
        for product in (0, n % 11, n % 7)
    ]
    data_dir = write_tables(tmp_path, menu=menu, purchases=purchases)
    matrix_rows = collect_rows(MODELS["recommend_products"](spark, data_dir))
    monkeypatch.setattr(recommendations, "MAX_MATRIX_PRODUCTS", 0)
    monkeypatch.setattr(joins, "_MIN_PROBED_BYTES", 0)
    join_result = MODELS["recommend_products"](spark, data_dir)
    assert re.search(
        r"hashpartitioning\(owned#\w+, salt#", get_physical_plan(join_result)
    )
    assert_same_rows(collect_rows(join_result), matrix_rows)


def test_earliest_day_affects_forecast(spark):
    def run_forecast(first_day_portions):
        rows = [(date(2021, 5, 31) - timedelta(lag), "Egg", 100) for lag in range(400)]
        rows.append((date(2021, 5, 31) - timedelta(400), "Egg", first_day_portions))
        daily_df = spark.createDataFrame(
            rows, ["order_date", "topping_name", "portions"]
        )
        return to_sorted_pandas(forecasts.forecast_ingredient_demand(daily_df)).forecast

    assert np.allclose(run_forecast(100), 100) and not np.allclose(
        run_forecast(900), 100
    )


def test_forecast_beats_trailing_mean_baseline(spark, medium_dir):
    result = to_sorted_pandas(MODELS["forecast_ingredient_demand"](spark, medium_dir))
    daily_rows = run_reference_sql(
        medium_dir,
        """SELECT order_time::DATE, topping_name, count(*) FROM line_portions JOIN lines USING (rn)
           WHERE order_time IS NOT NULL GROUP BY ALL""",
    )
    portions = {(day, name): count for day, name, count in daily_rows}
    start = date(2021, 6, 1)
    topping_names = {name for day, name in portions if day < start}
    grid = [
        (start + timedelta(offset), name)
        for offset in range(28)
        for name in topping_names
    ]
    expected = [(*key, portions.get(key, 0)) for key in grid]
    assert_same_rows(
        iter_tuples(result, "order_date", "topping_name", "portions"), expected
    )
    trailing_means = {
        name: sum(
            portions.get((start - timedelta(lag), name), 0) for lag in range(1, 29)
        )
        / 28
        for name in topping_names
    }
    baseline_error = (
        (result.topping_name.map(trailing_means) - result.portions).abs().sum()
    )
    assert (result.forecast - result.portions).abs().sum() <= 0.85 * baseline_error


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    def get_demand(day):
        return [0, 1, 1, 1, 3, 3, 2][day.weekday()] * (
            1000 + (day - date(2021, 1, 1)).days
        )

    train_dates = [date(2021, 5, 31) - timedelta(lag) for lag in range(300)]
    rows = [(day, "Egg", get_demand(day)) for day in train_dates if get_demand(day)]
    rows += [(date(2021, 6, 2), "Egg", 10**9), (date(2021, 6, 2), "New", 5)]
    daily_df = spark.createDataFrame(
        rows, "order_date date, topping_name string, portions bigint"
    )
    result = to_sorted_pandas(forecasts.forecast_ingredient_demand(daily_df))
    assert list(result.topping_name) == ["Egg"] * 28
    assert np.allclose(result.forecast, result.order_date.map(get_demand), rtol=0.01)


@pytest.mark.parametrize("true_effect", [0, 40])
def test_membership_effect_is_recovered_despite_selection_bias(
    spark, tmp_path, true_effect
):
    rng = random.Random(true_effect)
    start_date = date(2021, 1, 4)
    purchases, members = [], []
    for customer in range(4000):
        purchase_prob = rng.choice([0.03, 0.1, 0.3])
        join_date = None
        for day in (start_date + timedelta(n) for n in range(98)):
            if rng.random() < purchase_prob:
                purchases.append((customer, day, 1))
                if (
                    not join_date
                    and (day - start_date).days >= 28
                    and rng.random() < 0.04
                ):
                    join_date = day
                    members.append((customer, day))
            if join_date and join_date < day and day.weekday() == 0 and true_effect:
                purchases.append((customer, day, 2))
    menu = [(1, "soup", 10), (2, "members' lunch", true_effect // 4)]
    data_dir = write_tables(tmp_path, purchases=purchases, members=members, menu=menu)
    estimates = MODELS["membership_causal_effect"](spark, data_dir)
    overall = estimates.where("join_month IS NULL").first()
    assert overall.matched_members >= 0.95 * overall.members > 400
    assert overall.member_spend_before == pytest.approx(
        overall.matched_spend_before, rel=0.03
    )
    assert 0.5 < overall.standard_error < 2
    assert overall.extra_spend == pytest.approx(
        true_effect, abs=3 * overall.standard_error
    )


@pytest.mark.parametrize(
    ("name", "column", "lowest", "highest"),
    [
        ("predict_delivery_minutes", "predicted_minutes", 1e-5, 1e5),
        ("predict_failed_delivery", "risk", 0, 1),
        ("predict_customer_lapse", "risk", 0, 1),
        ("customer_segments", "segment", 0, 4),
        ("forecast_ingredient_demand", "forecast", 0, 1e5),
    ],
)
def test_edge_case_predictions_are_in_range(
    spark, awkward_dir, name, column, lowest, highest
):
    predictions = to_sorted_pandas(MODELS[name](spark, awkward_dir))[column]
    assert len(predictions) and predictions.between(lowest, highest).all()


@pytest.mark.parametrize("past_orders", [0, 3])
def test_deliveries_are_scored_with_little_or_no_history(spark, tmp_path, past_orders):
    april = "2021-04-01 12:00:00"
    may = "2021-05-01 12:00:00"
    history = [
        (1, 1, april, "1km", "5"),
        (2, 1, april, "9km", "30"),
        (3, 1, "null", "", ""),
    ]
    data_dir = write_tables(
        tmp_path,
        runner_orders=[*history[:past_orders], (4, None, may, "9" * 400, "10")],
        customer_orders=[
            (order, 1, 1, "", "", april if order < 4 else may) for order in range(5)
        ],
    )
    [(_, _, minutes)] = collect_rows(
        MODELS["predict_delivery_minutes"](spark, data_dir)
    )
    [(_, _, risk)] = collect_rows(MODELS["predict_failed_delivery"](spark, data_dir))
    assert 0 < minutes < 1e5 and 0 < risk < 1


@pytest.mark.parametrize("kinds", [1, 3])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, tmp_path, kinds
):
    purchases = [
        (customer, date(2021, 1, 1 + customer % kinds), 1)
        for customer in range(3 * kinds)
    ]
    data_dir = write_tables(tmp_path, purchases=purchases, menu=[(1, "soup", 4)])
    segments = to_sorted_pandas(
        MODELS["customer_segments"](spark, data_dir)
    ).segment.tolist()
    assert (
        sorted(segments[:kinds]) == list(range(kinds))
        and segments == segments[:kinds] * 3
    )


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(MODELS[name](spark, empty_dir)) == []

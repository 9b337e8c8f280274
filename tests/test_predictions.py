"""Tests for model accuracy on held-out payments and for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests import awkward
from tests.comparing import (
    assert_results_equal,
    to_normalized_arrow,
    run_sql,
    to_row_counts,
)
from tillstream.models.forecast import forecast_revenue
from tillstream.models.segments import RFM_FEATURES, assign_segments
from tillstream.plans import predictions
from tillstream.plans.common_sql import VALID_PAYMENTS


def compute_roc_auc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, large_dir):
    scored = to_normalized_arrow(predictions.fraud_scoring(spark, large_dir))
    holdout_sql = """
        SELECT transaction_id, is_fraud FROM source_transactions LEFT JOIN fraud_labels USING (transaction_id)
        WHERE transaction_time >= '2024-01-01'"""
    assert_results_equal(scored.drop_columns("score"), run_sql(large_dir, holdout_sql))
    scores = scored.to_pandas()
    assert scores.score.between(0, 1).all()
    labelled = scores.dropna()
    assert compute_roc_auc(labelled.score, labelled.is_fraud == 1) >= 0.78


def test_failure_probabilities_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    scored = (
        predictions.payment_failure_prediction(spark, large_dir).toArrow().to_pandas()
    )
    assert scored.probability.between(0, 1).all() and scored.transaction_id.is_unique
    assert compute_roc_auc(scored.probability, scored.failed) >= 0.63
    assert 0.75 <= scored.probability.mean() / scored.failed.mean() <= 1.25


def test_fraud_scores_ignore_statuses_future_payments_and_holdout_labels(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables()
    times_by_id = {
        row["transaction_id"]: row["transaction_time"] or 0
        for row in tables["source_transactions"]
    }
    tables["source_transactions"] = [
        {**row, "status": "FAILED", "updated_at": None}
        for row in tables["source_transactions"]
        if times_by_id[row["transaction_id"]] <= awkward.at("2024-02-16")
    ]
    for label in tables["fraud_labels"]:
        if times_by_id.get(label["transaction_id"], 0) >= awkward.at("2024-01-01"):
            label["is_fraud"] = 1

    def predict_scores(data_dir):
        return dict(
            to_row_counts(
                predictions.fraud_scoring(spark, data_dir).drop("is_fraud")
            ).keys()
        )

    original = predict_scores(awkward_dir)
    altered = predict_scores(awkward.write_tables(tmp_path, tables))
    assert 0 < len(altered) < len(original)
    assert altered == pytest.approx({key: original[key] for key in altered}, abs=1e-9)


def test_failure_probabilities_ignore_update_times_future_payments_and_holdout_labels(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables()
    flipped_statuses = {"FAILED": "SUCCESS", "SUCCESS": "FAILED"}
    payments = [
        row
        for row in tables["source_transactions"]
        if (row["transaction_time"] or 0) <= awkward.at("2024-02-16")
    ]
    for row in payments:
        row["updated_at"] = None
        if (row["transaction_time"] or 0) >= awkward.at("2024-01-01"):
            row["status"] = flipped_statuses.get(row["status"], row["status"])

    def predict_probabilities(data_dir):
        return dict(
            to_row_counts(
                predictions.payment_failure_prediction(spark, data_dir).drop("failed")
            ).keys()
        )

    original = predict_probabilities(awkward_dir)
    altered = predict_probabilities(
        awkward.write_tables(tmp_path, {**tables, "source_transactions": payments})
    )
    assert 0 < len(altered) < len(original)
    assert altered == pytest.approx({key: original[key] for key in altered}, abs=1e-9)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, large_dir, tmp_path
):
    segments_df = predictions.customer_segments(spark, large_dir, tmp_path)
    features_sql = f"""
        SELECT customer_id, ln(count(*)) AS frequency, ln(1 + avg(amount)) AS spend,
               ln(1 + (max(max(transaction_time::DATE)) OVER () - max(transaction_time::DATE))) AS recency
        FROM {VALID_PAYMENTS} WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY customer_id"""
    assert_results_equal(segments_df.drop("segment"), run_sql(large_dir, features_sql))

    customers = segments_df.toArrow().to_pandas()
    scaled_features = (
        customers[RFM_FEATURES] - customers[RFM_FEATURES].mean()
    ) / customers[RFM_FEATURES].std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(scaled_features)), customers.segment].sum()
        <= 0.5 * scaled_features.size
    )

    (model_path,) = tmp_path.glob("models/segments/*")
    assert_results_equal(
        assign_segments(segments_df.drop("segment"), str(model_path)), segments_df
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    result = to_normalized_arrow(predictions.revenue_forecast(spark, large_dir))
    expected_sql = f"""
        WITH paid AS (
            SELECT merchant_id, transaction_time::DATE AS day, least(amount, 10000000) AS amount FROM {VALID_PAYMENTS}),
        dates AS (
            SELECT merchant_id, DATE '2024-02-09' + unnest(range(14))::INT AS forecast_date
            FROM (SELECT DISTINCT merchant_id FROM paid WHERE day < '2024-02-09'))
        SELECT merchant_id, forecast_date, sum(if(day = forecast_date, amount, 0))::DECIMAL(25,2) AS actual,
               sum(if(day = forecast_date - 14, amount, 0))::DECIMAL(25,2) AS baseline
        FROM dates JOIN paid USING (merchant_id) GROUP BY ALL"""
    assert_results_equal(
        result.drop_columns("forecast"), run_sql(large_dir, expected_sql)
    )
    actual, baseline, forecast = (
        np.array(result[name].to_pylist(), float)
        for name in ("actual", "baseline", "forecast")
    )
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() <= 0.7 * ((baseline - actual) ** 2).sum()
    assert math.isclose(forecast.sum(), actual.sum(), abs_tol=0.15 * actual.sum())


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    start = date(2024, 2, 9)
    days = [start + timedelta(days=n) for n in range(-200, 5)]
    daily_revenue = [
        (1, day, 10**6 if day >= start else 300 if day.weekday() == 4 else 100)
        for day in days
    ]
    forecast_df = forecast_revenue(
        spark.createDataFrame(
            daily_revenue, "merchant_id INT, payment_date DATE, revenue INT"
        ),
        start,
        3,
    )
    assert [
        value for _, _, value in sorted(to_row_counts(forecast_df))
    ] == pytest.approx([300, 100, 100], rel=0.02)

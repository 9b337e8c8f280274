"""Jobs that train and save models and run batch inference."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models.forecast import forecast_revenue
from tillstream.models.risk import (
    FAILURE_MODEL,
    FRAUD_MODEL,
    build_failure_features,
    build_fraud_features,
    with_burst_counts,
)
from tillstream.models.segments import (
    assign_segments,
    build_rfm_features,
    train_segments,
)
from tillstream.operators.enrich import filter_valid_transactions
from tillstream.operators.revenue import aggregate_daily_revenue
from tillstream.plans.dates import FORECAST_START, TRAINING_END
from tillstream.scratch import truncate_lineage
from tillstream.sources.files import read_dimensions, read_table
from tillstream.storage.workspace import Workspace

# Cap amounts at this value so that a single outlier can't dominate a merchant's estimated revenue level.
FORECAST_AMOUNT_CEILING = 10_000_000


def fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Score payments from `training_end` onward for fraud, using a model trained on earlier labelled payments."""
    is_train = F.col("transaction_time") < training_end
    payments = with_burst_counts(read_table(spark, data_dir, "source_transactions"))
    labelled = payments.join(
        read_table(spark, data_dir, "fraud_labels"), "transaction_id", "left"
    )
    # Exclude unlabelled payments from training, since they can't be assumed to be legitimate.
    model_input = labelled.where(~is_train | F.expr("is_fraud IN (0, 1)"))
    features = truncate_lineage(
        build_fraud_features(model_input, *read_dimensions(spark, data_dir))
    )
    path = Workspace(spark, work_dir).new_model_path("fraud")
    FRAUD_MODEL.train(
        features.where(is_train).withColumnRenamed("is_fraud", "label"), path
    )
    return FRAUD_MODEL.score(features.where(~is_train), path, "score").select(
        "transaction_id", "is_fraud", "score"
    )


def payment_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the failure probability of resolved payments from `training_end` onward, training on earlier ones."""
    resolved = read_table(spark, data_dir, "source_transactions").where(
        "status IN ('FAILED', 'SUCCESS', 'REFUNDED')"
    )
    resolved = resolved.selectExpr(
        "transaction_id",
        "merchant_id",
        "amount",
        "payment_method",
        "transaction_time",
        "status = 'FAILED' AS failed",
    )
    features = build_failure_features(
        resolved, read_table(spark, data_dir, "merchants")
    )
    is_train = F.col("transaction_time") < training_end
    path = Workspace(spark, work_dir).new_model_path("failure")
    FAILURE_MODEL.train(
        features.where(is_train)
        .drop("transaction_id")
        .selectExpr("*", "int(failed) AS label"),
        path,
    )
    return FAILURE_MODEL.score(features.where(~is_train), path, "probability").select(
        "transaction_id", "failed", "probability"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment paying customers by recency, frequency and monetary value (RFM)."""
    features = build_rfm_features(read_table(spark, data_dir, "source_transactions"))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    path = Workspace(spark, work_dir).new_model_path("segments")
    train_segments(features, segments, path)
    return assign_segments(features, path)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Forecast each merchant's revenue for `days` days from `start`, with actuals and a baseline lagged by `days`."""
    payments = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions")
    )
    daily_revenue = truncate_lineage(
        aggregate_daily_revenue(
            payments.withColumn(
                "amount", F.least("amount", F.lit(FORECAST_AMOUNT_CEILING))
            )
        )
    )
    recent_revenue = daily_revenue.where(
        F.col("payment_date") >= F.date_sub(F.lit(start), days)
    )
    actual = recent_revenue.selectExpr(
        "merchant_id", "payment_date AS forecast_date", "revenue AS actual"
    )
    baseline = recent_revenue.selectExpr(
        "merchant_id",
        f"date_add(payment_date, {days}) AS forecast_date",
        "revenue AS baseline",
    )
    join_keys = ["merchant_id", "forecast_date"]
    comparison = (
        forecast_revenue(daily_revenue, start, days)
        .join(actual, join_keys, "left")
        .join(baseline, join_keys, "left")
    )
    return comparison.fillna(0, ["actual", "baseline"]).select(
        *join_keys, "actual", "baseline", "forecast"
    )

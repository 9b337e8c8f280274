"""Features for the fraud and failure models, restricted to information available at payment time."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillstream.functions.times import HOUR, to_period_index
from tillstream.models.classifier import Classifier
from tillstream.operators.enrich import enrich_merchant
from tillstream.operators.temporal import with_rolling_sums

BURST_WINDOW = timedelta(minutes=10)

FRAUD_MODEL = Classifier(
    categories=(
        "payment_method",
        "merchant_category",
        "hour_of_day",
        "amount_class",
        "burst_size",
    ),
    numbers=("log_amount", "log_account_days"),
    parties=("customer_id", "merchant_id"),
)
FAILURE_MODEL = Classifier(
    categories=("payment_method", "merchant_category", "amount_class"),
    numbers=("log_amount",),
    parties=("merchant_id",),
)

_PREDICTION_TIME_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "payment_method",
    "transaction_time",
)


def build_failure_features(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the features for `FAILURE_MODEL`. Amounts are bucketed on a log2 scale."""
    return (
        enrich_merchant(payments, merchants)
        .drop("merchant_name")
        .selectExpr(
            "*",
            "ln(greatest(amount, 1)) AS log_amount",
            "coalesce(string(floor(log2(amount))), 'none') AS amount_class",
        )
    )


def with_burst_counts(payments: DataFrame) -> DataFrame:
    """Add `just_before`, the customer's payment count in the preceding `BURST_WINDOW`. Drops rows with a null time."""
    timestamped = payments.where("transaction_time IS NOT NULL").select(
        *_PREDICTION_TIME_COLUMNS
    )
    sum_exprs = {"just_before": "nvl2(customer_id, 1, 0)"}
    return with_rolling_sums(
        timestamped,
        ["customer_id"],
        "transaction_time",
        BURST_WINDOW,
        sum_exprs,
        include_now=False,
    )


def build_fraud_features(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build the features for `FRAUD_MODEL` from any subset of the output of `with_burst_counts`."""
    sign_ups = customers.select("customer_id", "created_at")
    enriched = build_failure_features(payments, merchants).join(
        sign_ups, "customer_id", "left"
    )
    return enriched.withColumn(
        "hour", to_period_index("transaction_time", HOUR)
    ).selectExpr(
        "*",
        "string(pmod(hour, 24)) AS hour_of_day",
        "string(least(just_before, 4)) AS burst_size",
        "log1p(greatest((unix_seconds(transaction_time) - unix_seconds(created_at)) / 86400, 0)) AS log_account_days",
    )

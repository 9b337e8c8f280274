"""Jobs that detect suspicious payments and find customers and merchants linked to confirmed fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.behaviour import find_amount_outliers, find_duplicate_charges
from tillstream.operators.enrich import filter_valid_transactions
from tillstream.operators.graph import find_rings, build_payment_edges, propagate_risk
from tillstream.sources.files import read_table


def double_charges(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find successful payments that duplicate a recent charge with the same customer, merchant, amount and currency."""
    return find_duplicate_charges(
        read_table(spark, data_dir, "source_transactions"), within
    )


def unusual_amounts(
    spark: SparkSession,
    data_dir: str,
    history: timedelta = timedelta(days=90),
    min_history: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find successful payments above `factor` times the customer's average over the `history` lookback window."""
    return find_amount_outliers(
        read_table(spark, data_dir, "source_transactions"), history, min_history, factor
    )


def _filter_confirmed_fraud(
    spark: SparkSession, data_dir: str, payments: DataFrame
) -> DataFrame:
    fraud_labels = read_table(spark, data_dir, "fraud_labels").where("is_fraud = 1")
    return payments.join(fraud_labels, "transaction_id", "left_semi")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and merchants into fraud rings: connected components of the fraudulent payment graph."""
    payments = read_table(spark, data_dir, "source_transactions")
    return find_rings(
        build_payment_edges(_filter_confirmed_fraud(spark, data_dir, payments))
    )


def fraud_risk_spread(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score customer and merchant risk with personalized PageRank, seeded from customers with confirmed fraud."""
    payments = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions"), "customer_id", "merchant_id"
    )
    return propagate_risk(
        build_payment_edges(payments),
        _filter_confirmed_fraud(spark, data_dir, payments),
        iterations,
        damping,
    )

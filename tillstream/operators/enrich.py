"""Enrich payments with customer and merchant attributes.

Both dimensions grow with the business, so there is no broadcast hint. Spark broadcasts a dimension while its
measured size is under the session's threshold; above that it shuffles, and adaptive execution splits skewed keys.
"""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.functions.payments import is_valid
from tillstream.functions.times import MILLISECOND, floor_timestamp
from tillstream.operators.changes import (
    filter_committed_since,
    build_image_select_exprs,
    get_latest_changes,
)
from tillstream.operators.joins import join_aggregate
from tillstream.operators.versions import DELETED_COLUMN
from tillstream.schemas import ENRICHED_PAYMENT_SCHEMA, TRANSACTIONS, column_types

ENRICHED_COLUMNS = tuple(column_types(ENRICHED_PAYMENT_SCHEMA))
# For each dimension, a mapping from enriched column name to source column name.
_DIMENSION_ATTRIBUTES = {
    "customer": {"customer_name": "full_name", "customer_city": "city"},
    "merchant": {"merchant_name": "merchant_name", "merchant_category": "category"},
}


def filter_valid_transactions(payments: DataFrame, *required_cols: str) -> DataFrame:
    """Return the payments that count as revenue and have no nulls in `required_cols`."""
    valid = payments.where(is_valid())
    return (
        valid.where(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
        if required_cols
        else valid
    )


def enrich_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_name` and `customer_city`; both are null for a null or unknown id."""
    attributes = customers.selectExpr(
        "customer_id", "full_name AS customer_name", "city AS customer_city"
    )
    return df.join(attributes, "customer_id", "left")


def enrich_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add `merchant_name` and `merchant_category`; both are null for a null or unknown id."""
    attributes = merchants.selectExpr(
        "merchant_id", "merchant_name", "category AS merchant_category"
    )
    return df.join(attributes, "merchant_id", "left")


def select_enriched_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the enriched schema's columns and `extra_cols`, truncating `transaction_time` to milliseconds."""
    truncated = df.withColumn(
        "transaction_time", floor_timestamp("transaction_time", MILLISECOND)
    )
    return truncated.selectExpr(*ENRICHED_COLUMNS, *extra_cols)


def enrich_payments(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, *extra_cols: str
) -> DataFrame:
    return select_enriched_columns(
        enrich_merchant(enrich_customer(payments, customers), merchants), *extra_cols
    )


def enriched_upserts(
    changes: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return each change's enriched after-image with its `seq`, marked `is_deleted` unless it counts as revenue."""
    payments = changes.withColumn(DELETED_COLUMN, ~is_valid("after"))
    payments = payments.selectExpr(
        "transaction_id", *build_image_select_exprs(TRANSACTIONS), "seq", DELETED_COLUMN
    )
    return enrich_payments(payments, customers, merchants, "seq", DELETED_COLUMN)


def with_latest_dimension_changes(
    payments: DataFrame,
    customer_changes: DataFrame,
    merchant_changes: DataFrame,
    since: datetime,
) -> DataFrame:
    """Add each payment's latest `customer` and `merchant` change, or null if there is none from `since` onward."""
    for dimension, changes in zip(
        _DIMENSION_ATTRIBUTES, (customer_changes, merchant_changes)
    ):
        key = f"{dimension}_id"
        latest = get_latest_changes(filter_committed_since(changes, since), key).select(
            key, F.struct("after").alias(dimension)
        )
        payments = join_aggregate(payments, latest, [key], "left")
    return payments


def apply_dimension_changes(payments: DataFrame) -> DataFrame:
    """Apply the changes from `with_latest_dimension_changes` and add `customer_changed` and `merchant_changed`."""
    for dim, attributes in _DIMENSION_ATTRIBUTES.items():
        updates = {
            target: f"nvl2({dim}, {dim}.after.{source}, {target})"
            for target, source in attributes.items()
        }
        updates[f"{dim}_changed"] = " OR ".join(
            f"NOT {target} <=> {expr}" for target, expr in updates.items()
        )
        payments = payments.withColumns(
            {column: F.expr(expr) for column, expr in updates.items()}
        )
    return payments


def preview_enriched_payments(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, limit: int
) -> DataFrame:
    """Enrich up to `limit` arbitrary valid payments.

    Collecting them first stops the scan as soon as enough rows are found, whereas a limit inside a larger plan
    would open every file. Their ids are then pushed down as filters to both dimension scans.
    """
    valid = filter_valid_transactions(payments).drop("updated_at")
    # Use epoch microseconds to avoid local time zone conversion on the round trip through the driver.
    valid = valid.withColumn("transaction_time", F.unix_micros("transaction_time"))
    sample_rows = valid.take(limit)
    arrow_table = pa.Table.from_pylist(
        [row.asDict() for row in sample_rows], to_arrow_schema(valid.schema)
    )
    sample_df = payments.sparkSession.createDataFrame(arrow_table)
    return enrich_payments(
        sample_df.withColumn(
            "transaction_time", F.timestamp_micros("transaction_time")
        ),
        customers.where(
            F.col("customer_id").isin([row.customer_id for row in sample_rows])
        ),
        merchants.where(
            F.col("merchant_id").isin([row.merchant_id for row in sample_rows])
        ),
    )

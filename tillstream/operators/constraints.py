"""Audit checks for the database's key constraints. Nulls are never reported as violations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    return _count_values(df, column).where("row_count > 1")


def find_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    return _count_values(child_df, column).join(
        parent_df.select(column).distinct(), column, "left_anti"
    )


def check_constraints(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return one row per violated primary, unique or foreign key constraint and offending value, with its row count."""
    violations_by_rule = {
        "customer_pk": find_duplicate_keys(customers, "customer_id"),
        "merchant_pk": find_duplicate_keys(merchants, "merchant_id"),
        "transaction_pk": find_duplicate_keys(payments, "transaction_id"),
        "email_unique": find_duplicate_keys(customers, "email"),
        "customer_fk": find_orphaned_keys(payments, customers, "customer_id"),
        "merchant_fk": find_orphaned_keys(payments, merchants, "merchant_id"),
    }
    reports = (
        violations.selectExpr(
            f"'{rule}' AS rule_name",
            f"string({violations.columns[0]}) AS bad_value",
            "row_count",
        )
        for rule, violations in violations_by_rule.items()
    )
    return reduce(DataFrame.unionByName, reports)

"""Payment validation rules and decimal types for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "DECIMAL(15,2)"
TOTAL_TYPE = "DECIMAL(25,2)"


def _valid_status_sql(prefix: str = "") -> str:
    return f"{prefix}status IS NOT NULL AND {prefix}status = 'SUCCESS'"


def _valid_amount_sql(prefix: str = "") -> str:
    return f"{prefix}amount IS NOT NULL AND {prefix}amount > 0"


def is_valid(image_col: str | None = None) -> Column:
    """Return a predicate for whether the row, or the CDC row image in `image_col`, counts as revenue.

    The predicate is never null and can be pushed down to scans.
    """
    prefix = f"{image_col}." if image_col else ""
    return F.expr(f"{_valid_status_sql(prefix)} AND {_valid_amount_sql(prefix)}")


def verdict() -> Column:
    """Classify a payment as 'valid' (counts as revenue), 'bad_status', 'bad_amount' or 'bad_both'."""
    return F.expr(
        f"""CASE WHEN {_valid_status_sql()} AND {_valid_amount_sql()} THEN 'valid'
                 WHEN {_valid_amount_sql()} THEN 'bad_status'
                 WHEN {_valid_status_sql()} THEN 'bad_amount'
                 ELSE 'bad_both' END"""
    )


def total(amount_expr: str) -> Column:
    """Return the exact sum of the SQL expression `amount_expr` over a group, or 0 if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount_expr}), 0) AS {TOTAL_TYPE})")


def try_cast_amount(total_expr: str) -> Column:
    """Cast a total to `AMOUNT_TYPE`, returning null on overflow."""
    return F.expr(f"try_cast({total_expr} AS {AMOUNT_TYPE})")

"""Column defaults for payments loaded from files with differing schemas."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import TRANSACTIONS

DEFAULT_CURRENCY = "VND"


def apply_defaults(df: DataFrame, now: datetime) -> DataFrame:
    """Conform `df` to the full payment schema and add `ingested_at`.

    As in a database insert, defaults apply only to missing columns; explicit nulls are preserved.
    """
    if TRANSACTIONS.key not in df.columns:
        raise ValueError(f"a load of payments needs the column {TRANSACTIONS.key}")
    defaults = {
        "currency": DEFAULT_CURRENCY,
        "transaction_time": now,
        "updated_at": now,
    }
    missing_cols = {
        name: F.lit(defaults.get(name))
        for name in TRANSACTIONS.types
        if name not in df.columns
    }
    return TRANSACTIONS.conform(df.withColumns(missing_cols)).withColumn(
        "ingested_at", F.lit(now)
    )


def union_loads(loads: Iterable[DataFrame], now: datetime) -> DataFrame:
    """Apply defaults to each load, then union them. Merging schemas first would hide which columns were missing."""
    return reduce(DataFrame.unionByName, (apply_defaults(df, now) for df in loads))

"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count and size in bytes of a broadcast key set.
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum number of keys to inline in an IN filter.
MAX_FILTER_KEYS = 200


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to an `aggregate` that has one row per non-null key.

    A plain join would run in the same stage as the aggregation, where adaptive execution can't split a skewed key.
    Null-safe keys hash differently, which forces a separate shuffle of the small side and enables the split.
    """
    return join_null_safe(df, aggregate, keys, how)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys`.

    Used to look up a small batch in a large table. Keys within the broadcast limits are collected once and
    broadcast, so the table is scanned without a shuffle; a short list of ids is also pushed down as a filter.
    Above those limits, both sides are shuffled.
    """
    key_table = keys.distinct().limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(key_table) > MAX_BROADCAST_KEYS or key_table.nbytes > MAX_BROADCAST_BYTES:
        return join_null_safe(df, keys.distinct(), keys.columns, "left_semi")
    if (
        len(key_table) <= MAX_FILTER_KEYS
        and keys.dtypes[0][1] in ("string", "bigint")
        and not key_table[0].null_count
    ):
        df = df.where(F.col(keys.columns[0]).isin(key_table[0].unique().to_pylist()))
    return join_null_safe(
        df,
        F.broadcast(keys.sparkSession.createDataFrame(key_table)),
        keys.columns,
        "left_semi",
    )

"""Settle a random sample of pending payments."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_PASS = 12
# The bucket containing the cutoff is sorted once it has at most this many rows.
SORTABLE_ROWS = 10_000


def exact_sample_condition(
    rows: DataFrame, key: str, amount: int | Fraction, seed: int = 0
) -> Column:
    """Build a predicate that selects exactly `amount` of `rows`, given as a row count or a fraction (rounded down).

    Rows are ranked by a hash of their unique `key`, so the sample is deterministic across row orders and
    retries. The cutoff hash is found from histograms of its leading bits, so the rows are never shuffled.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    candidates = rows.select(key_hash.alias("draw"), key)
    remaining = amount
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = F.shiftright("draw", shift)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        available = sum(bucket_size for _, bucket_size in histogram)
        remaining = min(
            available,
            (
                int(remaining * available)
                if isinstance(remaining, Fraction)
                else remaining
            ),
        )
        if remaining <= 0:
            return F.lit(False)
        for prefix, bucket_size in histogram:
            if remaining <= bucket_size:
                candidates = candidates.where(bucket == prefix)
                break
            remaining -= bucket_size
        if bucket_size <= SORTABLE_ROWS:
            break
    cutoff_hash, cutoff_key = candidates.orderBy("draw", key).take(remaining)[-1]
    return (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
    )


def settle_random_payments(
    payments: DataFrame, amount: int | Fraction, now: datetime, seed: int = 0
) -> DataFrame:
    """Return all payments, with `amount` of the pending ones updated to SUCCESS at `now` and marked `settled`."""
    is_pending = F.expr("status <=> 'PENDING'")
    is_sampled = exact_sample_condition(
        payments.where(is_pending), "transaction_id", amount, seed
    )
    return payments.withColumn("settled", is_pending & is_sampled).withColumns(
        {
            "status": F.expr("if(settled, 'SUCCESS', status)"),
            "updated_at": F.when(F.col("settled"), now).otherwise(F.col("updated_at")),
        }
    )

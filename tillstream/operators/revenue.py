"""Aggregate revenue per merchant and event-time window, from payments or their change events.

Totals are aggregated before merchant attributes are joined, so a high-volume merchant shuffles one row per window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payments import try_cast_amount, is_valid, total
from tillstream.functions.times import (
    MINUTE,
    floor_timestamp,
    micros,
    shift_timestamp,
    to_utc_date,
)
from tillstream.operators.changes import deduplicate_changes, explode_signed_images
from tillstream.operators.enrich import enrich_merchant, filter_valid_transactions
from tillstream.operators.timeline import Timeline, max_before

WINDOW_KEY = ("window_start", "merchant_id")
WINDOW_TOTALS_SCHEMA = "window_start TIMESTAMP, merchant_id BIGINT, total_revenue DECIMAL(25,2), transaction_count BIGINT"
ALLOWED_LATENESS = timedelta(seconds=5)


def aggregate_window_totals(deltas: DataFrame) -> DataFrame:
    """Sum `total_revenue` and `transaction_count` per window and merchant, at full precision."""
    return deltas.groupBy(*WINDOW_KEY).agg(
        total("total_revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("transaction_count"),
    )


def enrich_windows(
    totals: DataFrame, merchants: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Add `window_end` and merchant attributes to the totals, in the column order of the revenue output."""
    return enrich_merchant(totals, merchants).select(
        "window_start",
        shift_timestamp("window_start", window_size).alias("window_end"),
        "merchant_id",
        "merchant_name",
        "merchant_category",
        *(name for name in totals.columns if name not in WINDOW_KEY),
    )


def build_revenue_output(
    totals: DataFrame, merchants: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Build output rows for windows with a positive count. A total that overflows the amount type becomes null."""
    enriched = enrich_windows(
        totals.where("transaction_count > 0"), merchants, window_size
    )
    return enriched.withColumn("total_revenue", try_cast_amount("total_revenue"))


def merchant_revenue(
    payments: DataFrame, merchants: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Compute tumbling-window revenue per merchant from a table of payments."""
    deltas = (
        filter_valid_transactions(payments, "transaction_time")
        .withColumn("window_start", floor_timestamp("transaction_time", window_size))
        .selectExpr(*WINDOW_KEY, "amount AS total_revenue", "1L AS transaction_count")
    )
    return build_revenue_output(aggregate_window_totals(deltas), merchants, window_size)


def aggregate_daily_revenue(payments: DataFrame) -> DataFrame:
    """Sum `revenue` per non-null merchant id and UTC `payment_date`. Dates without valid payments are omitted."""
    valid = filter_valid_transactions(payments, "merchant_id", "transaction_time")
    return valid.groupBy(
        "merchant_id", to_utc_date("transaction_time").alias("payment_date")
    ).agg(total("amount").alias("revenue"))


def revenue_contribution(image: str) -> Column:
    """Return a row image's `window_start`, `merchant_id` and `amount`, or null if it doesn't count as revenue."""
    event_time = F.timestamp_micros(f"{image}.transaction_time")
    contribution = F.struct(
        floor_timestamp(event_time, MINUTE).alias("window_start"),
        f"{image}.merchant_id",
        f"{image}.amount",
    )
    return F.when(is_valid(image) & F.isnotnull(event_time), contribution)


def to_revenue_changes(changes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project changes to their revenue contributions and the `latest_time` of both images, valid or not."""
    return changes.select(
        "seq",
        revenue_contribution("before").alias("before"),
        revenue_contribution("after").alias("after"),
        F.greatest("before.transaction_time", "after.transaction_time").alias(
            "latest_time"
        ),
        *extra_cols,
    )


def to_signed_deltas(revenue_changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit one delta per contribution: an after-image adds its amount and count, a before-image retracts them."""
    return explode_signed_images(revenue_changes).selectExpr(
        "image.window_start",
        "image.merchant_id",
        "if(sign > 0, image.amount, -image.amount) AS total_revenue",
        "bigint(sign) AS transaction_count",
        *extra_cols,
    )


def compute_revenue_deltas(changes: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream of payment changes and convert them to signed revenue deltas."""
    revenue_changes = to_revenue_changes(
        changes.where(is_valid("before") | is_valid("after"))
    )
    return to_signed_deltas(deduplicate_changes(revenue_changes, "before", "after"))


def revenue_from_changes(changes: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute revenue per minute, applying updates and deletes without dropping late data."""
    return build_revenue_output(
        aggregate_window_totals(compute_revenue_deltas(changes)), merchants
    )


def with_event_clock(
    revenue_changes: DataFrame, initial_clock: int | None = None
) -> DataFrame:
    """Deduplicate `to_revenue_changes` rows and add `clock`: the max of `initial_clock` and lower-seq event times.

    Spark's watermark advances only between batches, so the rows it drops depend on batch boundaries. This clock
    advances with every change, which makes the result deterministic. It is in epoch microseconds.
    """
    df = (
        Timeline.of(revenue_changes, [], ["seq"])
        .distinct()
        .scan(clock=max_before("latest_time"))
        .rows
    )
    return (
        df
        if initial_clock is None
        else df.withColumn("clock", F.greatest("clock", F.lit(initial_clock)))
    )


def is_window_closed(
    clock: str | int | None = "clock", lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Check whether the row's one-minute window ended at least `lateness` before `clock`, a column name or value."""
    if clock is None:
        return F.lit(False)
    return F.expr(
        f"(unix_micros(window_start) + {micros(MINUTE + lateness)} <= {clock}) IS TRUE"
    )

"""Streaming aggregations over all payments. Their state is small: it grows with elapsed time, not data volume.

Only the deduplication state upstream of the exact aggregations grows with volume, by one seq per relevant change.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import is_valid, total
from tillstream.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    micros,
    month_start,
    to_period_index,
    shift_timestamp,
)
from tillstream.operators.changes import deduplicate_changes
from tillstream.operators.enrich import enrich_merchant
from tillstream.operators.joins import join_null_safe
from tillstream.operators.versions import LastWriteWins
from tillstream.schemas import MERCHANTS
from tillstream.sources.files import DimensionLookup
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, by_month
from tillstream.storage.table import BatchId
from tillstream.streaming.runner import start_stateful_foreach_batch

_CATEGORY_WINDOW = ("window_start", "merchant_category")
_METHOD_HOUR = ("hour_start", "payment_method")

SLIDING_REVENUE = KeyedLayout(
    "window_start TIMESTAMP, window_end TIMESTAMP, merchant_category STRING, settlement_count BIGINT, "
    "revenue DECIMAL(25,2), revision BIGINT",
    by_month("window_start"),
    sort_by=_CATEGORY_WINDOW,
    rule=LastWriteWins(_CATEGORY_WINDOW, ("revision",)),
)
HOURLY_FAILURES = KeyedLayout(
    "hour_start TIMESTAMP, payment_method STRING, outcome_count BIGINT, failure_count BIGINT, prior_outcomes BIGINT, "
    "prior_failures BIGINT, is_spike BOOLEAN, revision BIGINT",
    by_month("hour_start"),
    sort_by=_METHOD_HOUR,
    rule=LastWriteWins(_METHOD_HOUR, ("revision",)),
)
MONTHLY_TOP_MERCHANTS = KeyedLayout(
    "month_start DATE, leaders ARRAY<STRUCT<item BIGINT, count BIGINT>>, month_total BIGINT, revision BIGINT",
    rule=LastWriteWins(("month_start",), ("revision",)),
)

SPIKE_MIN_FAILURES = 5
SPIKE_FACTOR = 3
# A frequent-items sketch tracking 3,000 merchants has an error below 0.1% of the monthly total.
MAX_TRACKED_MERCHANTS = 3_000
TOP_MERCHANTS_LIMIT = 200


def start_sliding_revenue(
    changes: DataFrame,
    lookup: DimensionLookup,
    target: KeyedTable,
    checkpoint_path: str,
    window_size: timedelta,
    slide: timedelta,
) -> StreamingQuery:
    """Aggregate newly settled revenue per category over sliding commit-time windows.

    `window_size` must be a multiple of `slide`. Settlements are pre-aggregated per merchant and slide interval,
    then per category, before being expanded into windows.
    """
    settled = changes.where(is_valid("after") & ~is_valid("before")).where("op != 'r'")
    agg_exprs = (
        F.sum("settlement_count").alias("settlement_count"),
        total("revenue").alias("revenue"),
    )

    def process_batch(settlements: DataFrame, batch_id: BatchId) -> None:
        slide_totals = settlements.groupBy(
            floor_timestamp("committed_at", slide).alias("step"), "merchant_id"
        ).agg(*agg_exprs)
        slide_totals = (
            enrich_merchant(slide_totals, lookup(MERCHANTS, settlements))
            .groupBy("step", "merchant_category")
            .agg(*agg_exprs)
        )
        window = F.window(
            "step",
            f"{micros(window_size)} microseconds",
            f"{micros(slide)} microseconds",
        )
        deltas = slide_totals.withColumn("window", window).selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "merchant_category",
            "settlement_count",
            "revenue",
        )
        hours = target.hours_spanning(
            settlements, shift_timestamp("committed_at", -window_size), "committed_at"
        )
        stored_totals = target.current(hours, matching=deltas.select(*_CATEGORY_WINDOW))
        target.upsert(
            deltas.unionByName(stored_totals)
            .groupBy(*_CATEGORY_WINDOW, "window_end")
            .agg(*agg_exprs),
            batch_id,
        )

    deduplicated = deduplicate_changes(
        settled,
        "committed_at",
        "after.merchant_id",
        "1L AS settlement_count",
        "after.amount AS revenue",
    )
    return start_stateful_foreach_batch(
        deduplicated, process_batch, checkpoint_path, output_mode="append"
    )


def start_failure_monitoring(
    changes: DataFrame, target: KeyedTable, checkpoint_path: str
) -> StreamingQuery:
    """Maintain hourly outcome counts per payment method. Updating an hour also updates the next 24 hours' baselines."""
    outcomes = changes.where(
        "before.status = 'PENDING' AND after.status IN ('SUCCESS', 'FAILED')"
    )
    hourly_counts = (
        deduplicate_changes(
            outcomes, "committed_at", "after.payment_method", "after.status"
        )
        .groupBy(
            floor_timestamp("committed_at", HOUR).alias("hour_start"), "payment_method"
        )
        .agg(
            F.count("*").alias("outcome_count"),
            F.expr("count_if(status = 'FAILED') AS failure_count"),
        )
    )

    def process_batch(updates: DataFrame, batch_id: BatchId) -> None:
        stored = target.current(
            target.hours_spanning(
                updates,
                shift_timestamp("hour_start", -DAY),
                shift_timestamp("hour_start", DAY),
            )
        )
        unchanged = join_null_safe(
            stored, updates.select(*_METHOD_HOUR), _METHOD_HOUR, "left_anti"
        )
        counts = updates.selectExpr("*", "true AS is_changed").union(
            unchanged.selectExpr(*updates.columns, "false")
        )
        target.upsert(_flag_failure_spikes(counts), batch_id)

    return start_stateful_foreach_batch(hourly_counts, process_batch, checkpoint_path)


def _flag_failure_spikes(counts: DataFrame) -> DataFrame:
    method_window = Window.partitionBy("payment_method").orderBy(
        to_period_index("hour_start", HOUR)
    )
    baseline_window = method_window.rangeBetween(-24, -1)
    with_baseline = counts.withColumns(
        {
            "prior_outcomes": F.zeroifnull(
                F.sum("outcome_count").over(baseline_window)
            ),
            "prior_failures": F.zeroifnull(
                F.sum("failure_count").over(baseline_window)
            ),
            "is_affected": F.max("is_changed").over(method_window.rangeBetween(-24, 0)),
        }
    )
    return with_baseline.where("is_affected").selectExpr(
        "*",
        f"""failure_count >= {SPIKE_MIN_FAILURES} AND prior_outcomes > 0
            AND CAST(failure_count AS DECIMAL(19)) * prior_outcomes
                > CAST(prior_failures AS DECIMAL(19)) * outcome_count * {SPIKE_FACTOR} AS is_spike""",
    )


def start_top_merchants(
    changes: DataFrame, target: KeyedTable, checkpoint_path: str
) -> StreamingQuery:
    """Track the most frequent merchants per `published_at` month, using a fixed-size sketch in the state store."""
    merchant_events = changes.select(
        month_start("published_at").alias("month_start"),
        F.coalesce("after.merchant_id", "before.merchant_id").alias("merchant_id"),
    )
    monthly_top_k = (
        merchant_events.where("merchant_id IS NOT NULL")
        .groupBy("month_start")
        .agg(
            F.expr(
                f"approx_top_k(merchant_id, {TOP_MERCHANTS_LIMIT}, {MAX_TRACKED_MERCHANTS}) AS leaders"
            ),
            F.count("*").alias("month_total"),
        )
    )
    return start_stateful_foreach_batch(monthly_top_k, target.upsert, checkpoint_path)

"""Operational reports on changes and payments: latency, late data, status transitions and backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.payments import TOTAL_TYPE, total
from tillstream.functions.times import HOUR, floor_timestamp, to_utc_date
from tillstream.operators.changes import deduplicate_changes
from tillstream.operators.enrich import enrich_merchant
from tillstream.operators.lifecycle import compute_settlement_latencies
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.revenue import (
    is_window_closed,
    to_revenue_changes,
    with_event_clock,
)
from tillstream.operators.versions import get_latest_records
from tillstream.scratch import truncate_lineage
from tillstream.sources.files import read_table

ALLOWANCES_SECONDS = (0, 5, 30, 60, 300, 3_600, 86_400)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of settlements dropped from one-minute windows for each allowed lateness."""
    revenue_changes = with_event_clock(
        to_revenue_changes(read_table(spark, data_dir, "transaction_changes"))
    )
    settlements = revenue_changes.where("after IS NOT NULL AND before IS NULL").select(
        "after.window_start", "after.amount", "clock"
    )
    flagged = settlements.withColumns(
        {
            f"late_{s}": is_window_closed("clock", timedelta(seconds=s))
            for s in ALLOWANCES_SECONDS
        }
    )
    lateness_metrics = (
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.count("*").alias("settlement_count"),
            F.count_if(f"late_{seconds}").alias("late_count"),
            total(f"if(late_{seconds}, amount, NULL)").alias("late_amount"),
        )
        for seconds in ALLOWANCES_SECONDS
    )
    return flagged.agg(F.array(*lateness_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def capture_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change and replay counts, peak changes per second and exact publish lag percentiles per commit hour."""
    deliveries = read_table(spark, data_dir, "transaction_changes").select(
        "seq",
        floor_timestamp("committed_at", HOUR).alias("hour_start"),
        F.expr("unix_seconds(committed_at) AS second"),
        F.expr("unix_millis(published_at) - unix_millis(committed_at) AS lag_ms"),
    )
    changes = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("deliveries")
    )
    # Build both hourly histograms (by commit second and by lag) in a single scan of the change log.
    histograms = truncate_lineage(
        changes.selectExpr(
            "hour_start",
            "deliveries",
            "stack(2, second, NULL, NULL, lag_ms) AS (second, lag_ms)",
        )
        .groupBy("hour_start", "second", "lag_ms")
        .agg(F.count("*").alias("frequency"), F.sum("deliveries").alias("deliveries"))
    )
    volumes = (
        histograms.where("lag_ms IS NULL")
        .groupBy("hour_start")
        .agg(
            F.sum("frequency").alias("change_count"),
            F.expr("sum(deliveries - frequency) AS replay_count"),
            F.max("frequency").alias("peak_per_second"),
        )
    )
    percentiles = {"p50_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100}
    lags = exact_percentiles(
        histograms.where("lag_ms IS NOT NULL"), ["hour_start"], "lag_ms", percentiles
    )
    return volumes.join(lags.drop("value_count"), "hour_start")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change count, distinct payment count and total amount per day, operation and status transition."""
    changes = read_table(spark, data_dir, "transaction_changes").withColumn(
        "change_date", to_utc_date("committed_at")
    )
    transitions = deduplicate_changes(
        changes,
        "transaction_id",
        "change_date",
        "op",
        "before.status AS from_status",
        "after.status AS to_status",
        "if(after IS NULL, before.amount, after.amount) AS amount",
    )
    return transitions.groupBy("change_date", "op", "from_status", "to_status").agg(
        F.count("*").alias("change_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        total("amount").alias("amount"),
    )


def settlement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles from first PENDING to SUCCESS, per payment method and merchant category."""
    latencies = compute_settlement_latencies(
        read_table(spark, data_dir, "transaction_changes")
    )
    group_cols = ["payment_method", "merchant_category"]
    histogram = truncate_lineage(
        enrich_merchant(latencies, read_table(spark, data_dir, "merchants"))
        .groupBy(*group_cols, "wait_ms")
        .agg(F.count("*").alias("frequency"))
    )
    percentiles = exact_percentiles(
        histogram, group_cols, "wait_ms", {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    )
    return percentiles.withColumnRenamed("value_count", "settled_count")


def pending_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of payments pending at the end of each day, and the count carried over unchanged.

    The backlog is a running sum of the deltas between each payment's consecutive end-of-day states. Both window
    specs have at most one row per day in each partition, so partition size is bounded by the number of days.
    """
    states = read_table(spark, data_dir, "transaction_changes").select(
        "transaction_id",
        to_utc_date("committed_at").alias("backlog_date"),
        "committed_at",
        "seq",
        F.expr("if(after.status = 'PENDING', 1, 0) AS pending"),
        F.expr(
            "coalesce(if(after.status = 'PENDING', after.amount, NULL), 0) AS amount"
        ),
    )
    payment_window = Window.partitionBy("transaction_id").orderBy("backlog_date")
    daily_deltas = (
        get_latest_records(
            states, ["transaction_id", "backlog_date"], ["committed_at", "seq"]
        )
        .withColumns(
            {
                f"earlier_{name}": F.lag(name, default=0).over(payment_window)
                for name in ("pending", "amount")
            }
        )
        .groupBy("backlog_date")
        .agg(
            F.expr("sum(pending - earlier_pending) AS count_move"),
            total("amount - earlier_amount").alias("amount_move"),
            F.sum("pending").alias("touched_count"),
        )
    )
    return daily_deltas.selectExpr(
        "backlog_date",
        "sum(count_move) OVER (ORDER BY backlog_date) AS pending_count",
        f"CAST(sum(amount_move) OVER (ORDER BY backlog_date) AS {TOTAL_TYPE}) AS pending_amount",
        "sum(count_move) OVER (ORDER BY backlog_date) - touched_count AS carried_count",
    )

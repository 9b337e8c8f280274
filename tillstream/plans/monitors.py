"""Stream monitoring jobs that maintain alert and real-time metric tables. None of them drops late data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import DAY
from tillstream.operators.messages import get_latest_revenue
from tillstream.operators.rhythm import (
    HistoryThresholds,
    merchant_days,
    get_monitoring_levels,
)
from tillstream.plans.dates import NOW
from tillstream.sources.files import make_file_lookup, read_table, stream_table
from tillstream.storage.workspace import Workspace
from tillstream.streaming import anomalies, customers, payments, traffic
from tillstream.streaming.runner import await_queries


def stream_sliding_revenue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    size: timedelta = timedelta(minutes=5),
    slide: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Aggregate newly settled revenue per merchant category over sliding windows."""
    workspace = Workspace(spark, work_dir)
    windows = workspace.keyed_table("sliding_revenue", traffic.SLIDING_REVENUE)
    changes = stream_table(spark, data_dir, "transaction_changes")
    lookup = make_file_lookup(spark, data_dir)
    await_queries(
        traffic.start_sliding_revenue(
            changes, lookup, windows, workspace.progress("sliding_revenue"), size, slide
        )
    )
    return windows.current()


def stream_failure_spikes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count hourly failures per payment method, flagging failure rates over three times that of the prior 24 hours."""
    workspace = Workspace(spark, work_dir)
    hourly_failures = workspace.keyed_table("hourly_failures", traffic.HOURLY_FAILURES)
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(
        traffic.start_failure_monitoring(
            changes, hourly_failures, workspace.progress("hourly_failures")
        )
    )
    return hourly_failures.current()


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate heavy-hitter merchants: all with at least 1% of a month's change events, and none below 0.5%."""
    workspace = Workspace(spark, work_dir)
    top_merchants = workspace.keyed_table(
        "monthly_leaders", traffic.MONTHLY_TOP_MERCHANTS
    )
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(
        traffic.start_top_merchants(
            changes, top_merchants, workspace.progress("monthly_leaders")
        )
    )
    estimates = top_merchants.current().selectExpr(
        "month_start",
        "inline(leaders) AS (merchant_id, estimated_count)",
        "month_total",
    )
    # The threshold is midway between 0.5% and 1% to allow for sketch error in either direction.
    return estimates.where("estimated_count >= 0.0075 * month_total")


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each customer's payment attempts, ending a session when inactivity exceeds `gap`."""
    workspace = Workspace(spark, work_dir)
    events = workspace.table("session_visits", customers.SESSION_EVENTS)
    sessions = workspace.keyed_table("sessions", customers.SESSIONS)
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(
        customers.start_sessionization(
            changes, events, sessions, workspace.progress("sessions"), gap
        )
    )
    return sessions.current()


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    span: timedelta = timedelta(minutes=10),
    threshold: int = 4,
) -> DataFrame:
    """Alert on each payment attempt that brings a customer's attempt count within `span` to `threshold` or more."""
    workspace = Workspace(spark, work_dir)
    history = workspace.table("velocity_attempts", customers.ATTEMPTS)
    alerts = workspace.keyed_table("velocity_alerts", customers.VELOCITY_ALERTS)
    changes = stream_table(spark, data_dir, "transaction_changes")
    progress = workspace.progress("velocity_alerts")
    await_queries(
        customers.start_velocity_alerts(
            changes, history, alerts, progress, span, threshold
        )
    )
    return alerts.current()


def stream_pending_timeouts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    patience: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Alert each time a payment stays pending beyond the `patience` timeout, and record the eventual outcome."""
    workspace = Workspace(spark, work_dir)
    history = workspace.table("status_history", payments.STATUS_HISTORY)
    pending_payments = workspace.table("waiting_payments", payments.PENDING_PAYMENTS)
    alerts = workspace.keyed_table("timeout_alerts", payments.TIMEOUT_ALERTS)
    changes = stream_table(spark, data_dir, "transaction_changes")
    progress = workspace.progress("timeout_alerts")
    await_queries(
        payments.start_timeout_alerts(
            changes, history, pending_payments, alerts, progress, patience
        )
    )
    return alerts.current()


def stream_match_refunds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    within: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Match each refund to the settlement it reverses, with nulls if there is none in the `within` lookback window."""
    workspace = Workspace(spark, work_dir)
    history = workspace.table(
        "settlements_and_refunds", payments.SETTLEMENTS_AND_REFUNDS
    )
    matches = workspace.keyed_table("refund_matches", payments.REFUND_MATCHES)
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(
        payments.start_refund_matching(
            changes, history, matches, workspace.progress("refund_matches"), within
        )
    )
    return matches.current()


def revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_days: int = HistoryThresholds.days,
    min_payments: int = HistoryThresholds.payments,
) -> DataFrame:
    """Detect hourly spikes and inactivity in each merchant's published revenue against its four-week baseline.

    The baseline must span at least `min_days`. With fewer than `min_payments`, only payment volume spikes are detected.
    `anomaly_watch_levels` shows which merchants these thresholds exclude.
    """
    workspace = Workspace(spark, work_dir)
    detector = anomalies.AnomalyDetector(
        minutes=workspace.keyed_table("watched_minutes", anomalies.MERCHANT_MINUTES),
        days=workspace.keyed_table("merchant_days", anomalies.MERCHANT_DAYS),
        anomalies=workspace.keyed_table("revenue_anomalies", anomalies.ANOMALIES),
        needed=HistoryThresholds(min_days, min_payments),
    )
    await_queries(
        detector.start(
            stream_table(spark, data_dir, "revenue_messages"),
            workspace.progress("revenue_anomalies"),
        )
    )
    return detector.anomalies.current()


def anomaly_watch_levels(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    min_days: int = HistoryThresholds.days,
    min_payments: int = HistoryThresholds.payments,
) -> DataFrame:
    """Return the history at `now` and `revenue_anomalies` monitoring level of each merchant with published revenue."""
    minute_revenue = get_latest_revenue(
        read_table(spark, data_dir, "revenue_messages"),
        "total_revenue",
        "transaction_count",
    )
    daily_stats = merchant_days(minute_revenue.where("merchant_id IS NOT NULL"))
    return get_monitoring_levels(
        daily_stats,
        int(now.timestamp() // DAY.total_seconds()),
        HistoryThresholds(min_days, min_payments),
    )

"""Streaming sessionization and velocity alerts over each customer's payment attempts.

Attempts can arrive arbitrarily late and may be heavily skewed towards one customer, so history is stored in tables
partitioned by week rather than in per-key state. Each batch reads only the time range its attempts can affect
and restates the results for that range. Results are written before history, so a batch retried after a crash
either skips them or recomputes them from the same history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import to_period_index, shift_timestamp
from tillstream.operators.behaviour import (
    sessionize_merchant_visits,
    extract_payment_attempts,
    aggregate_sessions,
    velocity_alerts,
)
from tillstream.operators.changes import deduplicate_changes
from tillstream.operators.joins import join_aggregate
from tillstream.operators.versions import LastWriteWins
from tillstream.scratch import cached
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month, by_week
from tillstream.storage.table import BatchId, Table
from tillstream.streaming.runner import (
    start_foreach_batch,
    start_stateful_foreach_batch,
)

SESSIONS = KeyedLayout(
    "customer_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, attempt_count BIGINT, merchant_count BIGINT, "
    "total_amount DECIMAL(25,2), revision BIGINT, is_deleted BOOLEAN",
    by_week("session_end"),
    sort_by=("session_end",),
    rule=LastWriteWins(("customer_id", "session_start"), ("revision",)),
)
# One attempt per session and merchant, which is enough to tell whether a merchant is new to a session.
SESSION_EVENTS = Layout(
    "customer_id BIGINT, merchant_id BIGINT, event_time TIMESTAMP, seq BIGINT",
    by_week("event_time"),
    sort_by=("event_time",),
)
ATTEMPTS = Layout(
    "seq BIGINT, transaction_id STRING, customer_id BIGINT, amount DECIMAL(15,2), event_time TIMESTAMP",
    by_week("event_time"),
    sort_by=("event_time",),
)
VELOCITY_ALERTS = KeyedLayout(
    "seq BIGINT, transaction_id STRING, customer_id BIGINT, event_time TIMESTAMP, attempt_count BIGINT, "
    "span_amount DECIMAL(25,2), revision BIGINT",
    by_month("event_time"),
    sort_by=("seq",),
    rule=LastWriteWins(("seq",), ("revision",)),
)


def start_sessionization(
    changes: DataFrame,
    session_events: Table,
    sessions: KeyedTable,
    checkpoint_path: str,
    gap: timedelta,
) -> StreamingQuery:
    """Maintain a table of shopping sessions. A late attempt can extend a session or merge two.

    Stored totals are updated incrementally, so the cost of extending a session does not grow with its length.
    """

    def process_batch(attempts: DataFrame, batch_id: BatchId) -> None:
        bounds = _get_time_bounds(attempts, "event_time", "event_time", gap)
        # Sessions only grow, so reading from `since` onwards finds the latest version of every overlapping session.
        stored_sessions = sessions.current(
            sessions.hours_spanning(bounds, "since"),
            matching=bounds.select("customer_id"),
        )
        with (
            cached(
                _filter_overlapping(
                    stored_sessions, "session_start", "session_end", bounds
                )
            ) as affected_sessions,
            cached(
                _read_session_events(affected_sessions, session_events)
            ) as stored_events,
            cached(
                sessionize_merchant_visits(
                    attempts, affected_sessions, stored_events, gap
                )
            ) as merged,
        ):
            sessions.restate(aggregate_sessions(merged), affected_sessions, batch_id)
            session_events.append(
                merged.where("is_new AND merchant_id IS NOT NULL"), batch_id
            )

    return start_stateful_foreach_batch(
        deduplicate_changes(extract_payment_attempts(changes).drop("transaction_id")),
        process_batch,
        checkpoint_path,
        "append",
    )


def _get_time_bounds(
    df: DataFrame, start_col: str, end_col: str, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Return each customer's earliest start (`since`) and latest end (`until`), padded by `margin`."""
    since = shift_timestamp(F.min(start_col), -margin)
    until = shift_timestamp(F.max(end_col), margin)
    return df.groupBy("customer_id").agg(since.alias("since"), until.alias("until"))


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, bounds: DataFrame
) -> DataFrame:
    joined = join_aggregate(df, bounds, ["customer_id"])
    return joined.where(f"{end_col} >= since AND {start_col} <= until").drop(
        "since", "until"
    )


def _read_session_events(sessions: DataFrame, session_events: Table) -> DataFrame:
    hours = session_events.hours_spanning(sessions, "session_start", "session_end")
    stored_events = session_events.read(hours, matching=sessions.select("customer_id"))
    return _filter_overlapping(
        stored_events,
        "event_time",
        "event_time",
        _get_time_bounds(sessions, "session_start", "session_end"),
    )


def start_velocity_alerts(
    changes: DataFrame,
    history: Table,
    alerts: KeyedTable,
    checkpoint_path: str,
    window_duration: timedelta,
    threshold: int,
) -> StreamingQuery:
    """Maintain a table of velocity alerts. A late attempt can trigger a later attempt's alert or increase its totals.

    Time is bucketed into slots of `window_duration`. An attempt affects the customer's alerts in its own slot and
    the next, and recomputing those also requires the preceding slot.
    """
    slot = to_period_index("event_time", window_duration)

    def process_batch(attempts: DataFrame, batch_id: BatchId) -> None:
        with cached(attempts):
            slots = (
                attempts.withColumn("step", F.explode(F.lit([-1, 0, 1])))
                .groupBy("customer_id", (slot + F.col("step")).alias("slot"))
                .agg(F.expr("max(step) >= 0 AS is_affected"))
            )
            lower_bound = shift_timestamp("event_time", -2 * window_duration)
            upper_bound = shift_timestamp("event_time", 2 * window_duration)
            hours = history.hours_spanning(attempts, lower_bound, upper_bound)
            stored_attempts = history.read(
                hours, matching=attempts.select("customer_id")
            ).withColumn("slot", slot)
            nearby_attempts = join_aggregate(
                stored_attempts, slots, ["customer_id", "slot"]
            ).select(*attempts.columns, "is_affected")
            with cached(
                attempts.selectExpr("*", "true AS is_affected")
                .union(nearby_attempts)
                .distinct()
            ) as combined_attempts:
                alerts.upsert(
                    velocity_alerts(
                        combined_attempts, window_duration, threshold
                    ).where("is_affected"),
                    batch_id,
                )
            history.append(attempts, batch_id)

    return start_foreach_batch(
        extract_payment_attempts(changes).drop("merchant_id"),
        process_batch,
        checkpoint_path,
    )

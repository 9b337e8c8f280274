"""Streaming jobs for the payment lifecycle: pending-payment timeout alerts and refund-to-settlement matching.

Changes may arrive out of order and arbitrarily late, so each job maintains a narrow history table and
recomputes the results for the payments in each batch. Results are written before the history, so a batch
retried after a crash reads the same history as the first attempt.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import shift_timestamp
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.lifecycle import (
    match_refunds,
    find_pending_periods,
    settlements_and_refunds,
    status_history,
)
from tillstream.operators.versions import LastWriteWins
from tillstream.scratch import cached
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month, by_week
from tillstream.storage.table import BatchId, Table
from tillstream.streaming.lifespans import foreach_batch_with_commit_bounds
from tillstream.streaming.runner import start_foreach_batch

STATUS_HISTORY = Layout(
    "transaction_id STRING, seq BIGINT, committed_at TIMESTAMP, status STRING",
    by_week("committed_at"),
    sort_by=("committed_at",),
)
_PENDING_PERIOD_SCHEMA = "start_seq BIGINT, transaction_id STRING, deadline TIMESTAMP, ended_at TIMESTAMP, end_status STRING"
PENDING_PAYMENTS = Layout(_PENDING_PERIOD_SCHEMA)
TIMEOUT_ALERTS = KeyedLayout(
    f"{_PENDING_PERIOD_SCHEMA}, revision BIGINT, is_deleted BOOLEAN",
    by_month("deadline"),
    sort_by=("deadline",),
    rule=LastWriteWins(("transaction_id", "start_seq"), ("revision",)),
)
SETTLEMENTS_AND_REFUNDS = Layout(
    "transaction_id STRING, seq BIGINT, committed_at TIMESTAMP, amount DECIMAL(15,2), is_refund BOOLEAN",
    by_week("committed_at"),
    sort_by=("committed_at",),
)
# Additional settlements can only increase a refund's matched settlement_seq, so it serves as the version column.
REFUND_MATCHES = KeyedLayout(
    "refund_seq BIGINT, transaction_id STRING, refunded_at TIMESTAMP, refund_amount DECIMAL(15,2), "
    "settlement_seq BIGINT, settled_at TIMESTAMP, settled_amount DECIMAL(15,2)",
    by_month("refunded_at"),
    sort_by=("refund_seq",),
    rule=LastWriteWins(("refund_seq",), ("settlement_seq",)),
)


def start_timeout_alerts(
    changes: DataFrame,
    history: Table,
    pending: Table,
    alerts: KeyedTable,
    checkpoint_path: str,
    timeout: timedelta,
) -> StreamingQuery:
    """Emit an alert for each period in which a payment stays pending longer than `timeout`.

    The current time is the latest commit time seen. Payments that have not reached their deadline are stored in
    `pending`, so they time out even if no further changes arrive. An alert is retracted if a late change invalidates it.
    """

    def process_batch(
        statuses: DataFrame, commit_bounds: DataFrame, batch_id: BatchId
    ) -> None:
        max_commit_micros = F.unix_micros(F.max("last_commit"))
        now_micros = commit_bounds.agg(
            F.greatest(max_commit_micros, F.lit(pending.notes().get("now")))
        ).first()[0]
        is_overdue = F.unix_micros("deadline") < F.coalesce(
            F.unix_micros("ended_at"), F.lit(now_micros)
        )

        changed_keys = commit_bounds.select("transaction_id")
        history_hours = history.hours_spanning(
            commit_bounds, "first_commit", "last_commit"
        )
        stored_statuses = history.read(history_hours, matching=changed_keys).select(
            *statuses.columns
        )
        unchanged_pending = pending.read().join(
            changed_keys, "transaction_id", "left_anti"
        )
        deadline_hours = alerts.hours_spanning(
            commit_bounds, "first_commit", shift_timestamp("last_commit", timeout)
        )
        with (
            cached(statuses.union(stored_statuses)) as all_statuses,
            cached(
                find_pending_periods(all_statuses, timeout).unionByName(
                    unchanged_pending
                )
            ) as periods,
        ):
            alerts.restate(
                periods.where(is_overdue),
                alerts.current(deadline_hours, matching=changed_keys),
                batch_id,
            )
            pending.replace(
                periods.where("ended_at IS NULL").where(~is_overdue),
                batch=batch_id,
                notes={"now": now_micros},
            )
        history.append(statuses, batch_id)

    return foreach_batch_with_commit_bounds(
        status_history(changes), process_batch, checkpoint_path
    )


def start_refund_matching(
    changes: DataFrame,
    history: Table,
    matches: KeyedTable,
    checkpoint_path: str,
    match_window: timedelta,
) -> StreamingQuery:
    """Match each refund to the settlement it reverses, updating the match if that settlement arrives late."""

    def process_batch(events: DataFrame, batch_id: BatchId) -> None:
        with cached(events):
            start = shift_timestamp("committed_at", -match_window)
            end = shift_timestamp("committed_at", match_window)
            stored_events = history.read(
                history.hours_spanning(events, start, end),
                events.select("transaction_id"),
            )
            all_events = events.union(stored_events.select(*events.columns))
            with cached(
                filter_by_keys(
                    all_events, all_events.where("is_refund").select("transaction_id")
                )
            ) as candidates:
                matches.upsert(match_refunds(candidates, match_window), batch_id)
            history.append(events, batch_id)

    return start_foreach_batch(
        settlements_and_refunds(changes), process_batch, checkpoint_path
    )

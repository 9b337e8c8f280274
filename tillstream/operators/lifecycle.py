"""Payment status transitions: pending periods, settlements and refunds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import micros, shift_timestamp
from tillstream.operators.joins import join_aggregate
from tillstream.operators.timeline import Timeline, first_after, last_before, max_before
from tillstream.scratch import truncate_lineage


def status_history(changes: DataFrame) -> DataFrame:
    return changes.selectExpr("transaction_id", "seq", "committed_at", "after.status")


def find_pending_periods(history: DataFrame, timeout: timedelta) -> DataFrame:
    """Return one row per run of consecutive pending changes, with its `deadline` and any end time and status."""
    is_pending = "status <=> 'PENDING'"
    timeline = (
        Timeline.of(history, ["transaction_id"], ["seq"])
        .distinct()
        .scan(was_pending=last_before(is_pending))
    )
    transitions = timeline.where(f"({is_pending}) != coalesce(was_pending, false)")
    starts = transitions.scan(
        ending=first_after("struct(committed_at, status)")
    ).rows.where(is_pending)
    return starts.withColumn(
        "deadline", shift_timestamp("committed_at", timeout)
    ).selectExpr(
        "seq AS start_seq",
        "transaction_id",
        "deadline",
        "ending.committed_at AS ended_at",
        "ending.status AS end_status",
    )


def compute_settlement_latencies(changes: DataFrame) -> DataFrame:
    """Compute each payment's `wait_ms` from first pending to next success, with the success's method and merchant."""
    starts = (
        changes.where("after.status = 'PENDING'")
        .groupBy("transaction_id")
        .agg(
            F.min("seq").alias("start_seq"),
            F.min_by("committed_at", "seq").alias("started_at"),
        )
    )
    successes = join_aggregate(
        changes.where("after.status = 'SUCCESS'"), starts, ["transaction_id"]
    )
    latency_expr = "unix_millis(committed_at) - unix_millis(started_at)"
    settlement_expr = (
        f"struct(after.payment_method, after.merchant_id, {latency_expr} AS wait_ms)"
    )
    settlements = (
        successes.where("seq > start_seq")
        .groupBy("transaction_id")
        .agg(F.expr(f"min_by({settlement_expr}, seq) AS finish"))
    )
    return settlements.select("finish.*")


def settlements_and_refunds(changes: DataFrame) -> DataFrame:
    """Return the changes where a payment transitions to SUCCESS or REFUNDED."""
    transitions = changes.where(
        "after.status IN ('SUCCESS', 'REFUNDED') AND NOT before.status <=> after.status"
    )
    return transitions.selectExpr(
        "transaction_id",
        "seq",
        "committed_at",
        "after.amount",
        "after.status = 'REFUNDED' AS is_refund",
    )


def match_refunds(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Match each refund to the payment's latest preceding settlement committed at most `lookback` before it.

    The match, if any, is nearly always the previous settlement in the log. An older one can match only when
    commit times are out of order, so only those refunds fall back to a time range search.
    """
    timeline = Timeline.of(events, ["transaction_id"], ["seq"]).distinct()
    timeline = timeline.scan(
        previous=last_before("if(is_refund, NULL, struct(seq, committed_at, amount))"),
        newest=max_before("if(is_refund, NULL, committed_at)"),
    )
    refunds = timeline.rows.where("is_refund").withColumn(
        "earliest", shift_timestamp("committed_at", -lookback)
    )
    in_range = "previous.committed_at BETWEEN earliest AND committed_at"
    refunds = refunds.selectExpr("*", f"if({in_range}, previous, NULL) AS settlement")

    unresolved = refunds.where("settlement IS NULL AND newest >= earliest")
    if not unresolved.isEmpty():
        matches = _match_by_time_buckets(
            truncate_lineage(unresolved), events.where("NOT is_refund"), lookback
        )
        refunds = refunds.join(matches, "seq", "left").withColumn(
            "settlement", F.coalesce("settlement", "found")
        )
    return refunds.selectExpr(
        "seq AS refund_seq",
        "transaction_id",
        "committed_at AS refunded_at",
        "amount AS refund_amount",
        "settlement.seq AS settlement_seq",
        "settlement.committed_at AS settled_at",
        "settlement.amount AS settled_amount",
    )


def _match_by_time_buckets(
    refunds: DataFrame, settlements: DataFrame, lookback: timedelta
) -> DataFrame:
    """Find each refund's settlement without joining the refund to all of its payment's settlements.

    Time is bucketed at widths of 1, 2, 4, ... microseconds. A settlement falls in one bucket per width. The first
    and last full bucket of each width inside a refund's lookback range together cover that range exactly.
    """
    widths_expr = f"explode(sequence(0, {micros(lookback).bit_length()})) AS width"
    candidates = (
        join_aggregate(
            settlements,
            refunds.select("transaction_id").distinct(),
            ["transaction_id"],
            "left_semi",
        )
        .distinct()
        .selectExpr("*", widths_expr)
        .selectExpr(
            "transaction_id",
            "seq",
            "width",
            "shiftright(unix_micros(committed_at), width) AS tile",
            "struct(seq, committed_at, amount) AS settlement",
        )
    )
    probes = (
        refunds.selectExpr("*", widths_expr)
        .selectExpr(
            "transaction_id",
            "seq",
            "width",
            "shiftright(unix_micros(earliest) - 1, width) + 1 AS first_tile",
            "shiftright(unix_micros(committed_at) + 1, width) - 1 AS last_tile",
        )
        .where("first_tile <= last_tile")
        .selectExpr(
            "transaction_id",
            "seq",
            "width",
            "explode(array(first_tile, last_tile)) AS tile",
        )
    )
    buckets = Timeline.of(
        candidates.unionByName(probes, allowMissingColumns=True),
        ["transaction_id", "width", "tile"],
        ["seq"],
    )
    matches = buckets.scan(found=last_before("settlement")).rows.where(
        "settlement IS NULL"
    )
    return matches.groupBy("seq").agg(F.max("found").alias("found"))

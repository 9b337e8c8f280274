"""Customer payment behaviour: sessionization, velocity alerts, duplicate charges and amount outliers."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payments import TOTAL_TYPE, total
from tillstream.functions.times import event_time, micros
from tillstream.operators.enrich import filter_valid_transactions
from tillstream.operators.temporal import with_rolling_sums
from tillstream.operators.timeline import Timeline, last_before, max_before

_POSITIVE_AMOUNT = "if(amount > 0, amount, NULL)"


def extract_payment_attempts(changes: DataFrame) -> DataFrame:
    """Return payment inserts of any status that have a customer and a timestamp. Replays are not deduplicated."""
    inserts = changes.where(
        "op = 'c' AND after.customer_id IS NOT NULL AND after.transaction_time IS NOT NULL"
    )
    return inserts.withColumn(
        "event_time", event_time("after.transaction_time")
    ).selectExpr(
        "seq",
        "transaction_id",
        "after.customer_id",
        "after.merchant_id",
        "after.amount",
        "event_time",
    )


def sessionize_merchant_visits(
    attempts: DataFrame, sessions: DataFrame, visits: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new, deduplicated `attempts` and existing `sessions` that are at most `gap` apart.

    `visits` holds one attempt per merchant for each existing session. Returns one row per merged session and
    merchant, with the `event_time` and `seq` of its earliest attempt. `is_new` is true if none came from `visits`.
    """
    inputs = (
        attempts.selectExpr(
            "customer_id",
            "merchant_id",
            "event_time",
            "seq",
            "event_time",
            "1L",
            _POSITIVE_AMOUNT,
        ),
        visits.selectExpr(
            "customer_id",
            "merchant_id",
            "event_time",
            "seq",
            "event_time",
            "0L",
            "NULL",
        ),
        sessions.selectExpr(
            "customer_id",
            "NULL",
            "session_start",
            "NULL",
            "session_end",
            "attempt_count",
            "total_amount",
        ),
    )
    columns = (
        "customer_id",
        "merchant_id",
        "event_time",
        "seq",
        "end_time",
        "attempts",
        "amount",
    )
    intervals = reduce(DataFrame.union, (df.toDF(*columns) for df in inputs))

    new_session_start = f"if(unix_micros(event_time) - unix_micros(reached) <= {micros(gap)}, NULL, event_time)"
    timeline = Timeline.of(intervals, ["customer_id"], ["event_time", "seq"])
    timeline = timeline.scan(reached=max_before("end_time")).scan(
        running_start=max_before(new_session_start)
    )
    session_start = F.expr(
        f"coalesce({new_session_start}, running_start) AS session_start"
    )
    return timeline.rows.groupBy("customer_id", session_start, "merchant_id").agg(
        F.min("event_time").alias("event_time"),
        F.min_by("seq", "event_time").alias("seq"),
        F.max("end_time").alias("end_time"),
        F.expr("min(attempts) > 0 AS is_new"),
        F.sum("attempts").alias("attempt_count"),
        total("amount").alias("total_amount"),
    )


def aggregate_sessions(visits: DataFrame) -> DataFrame:
    """Aggregate the output of `sessionize_merchant_visits` to one row per session."""
    return visits.groupBy("customer_id", "session_start").agg(
        F.max("end_time").alias("session_end"),
        F.sum("attempt_count").alias("attempt_count"),
        F.count("merchant_id").alias("merchant_count"),
        total("total_amount").alias("total_amount"),
    )


def velocity_alerts(
    attempts: DataFrame, window: timedelta, threshold: int
) -> DataFrame:
    """Return attempts whose customer made at least `threshold` attempts in the trailing `window`.

    The count includes the current attempt. The input must already be deduplicated.
    """
    sum_exprs = {"attempt_count": "1L", "span_amount": _POSITIVE_AMOUNT}
    totals = with_rolling_sums(
        attempts, ["customer_id"], "event_time", window, sum_exprs, include_now=True
    )
    return totals.where(f"attempt_count >= {threshold}").withColumn(
        "span_amount", F.col("span_amount").cast(TOTAL_TYPE)
    )


def find_duplicate_charges(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return valid payments that repeat the same customer, merchant, amount and currency within `max_gap`."""
    charge_key = ["customer_id", "merchant_id", "amount", "currency"]
    valid = filter_valid_transactions(
        payments, "customer_id", "merchant_id", "transaction_time"
    )
    timeline = Timeline.of(valid, charge_key, ["transaction_time", "transaction_id"])
    timeline = timeline.scan(
        previous_id=last_before("transaction_id"),
        previous_time=last_before("transaction_time"),
    )
    return timeline.rows.selectExpr(
        "transaction_id",
        "previous_id",
        "customer_id",
        "merchant_id",
        "amount",
        "unix_micros(transaction_time) - unix_micros(previous_time) AS gap_micros",
    ).where(f"gap_micros <= {micros(max_gap)}")


def find_amount_outliers(
    payments: DataFrame, lookback: timedelta, min_history_count: int, factor: int
) -> DataFrame:
    """Return valid payments above `factor` times the customer's mean in that currency over the preceding `lookback`."""
    valid = filter_valid_transactions(payments, "customer_id", "transaction_time")
    valid = valid.select(
        "transaction_id", "customer_id", "currency", "amount", "transaction_time"
    )
    sum_exprs = {"history_count": "1L", "history_amount": "amount"}
    totals = with_rolling_sums(
        valid,
        ["customer_id", "currency"],
        "transaction_time",
        lookback,
        sum_exprs,
        include_now=False,
    )
    return totals.selectExpr(
        "transaction_id",
        "customer_id",
        "amount",
        "history_count",
        f"CAST(history_amount AS {TOTAL_TYPE})",
    ).where(
        f"history_count >= {min_history_count} AND amount * history_count > history_amount * {factor}"
    )

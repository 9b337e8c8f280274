"""DuckDB reference queries for the operational reports."""

from tillstream.plans.common_sql import DEDUPLICATED_CHANGES, TIMED_IMAGES, total


def _percentile_sql(column: str, percentile: int) -> str:
    return f"list({column} ORDER BY {column})[(count(*) * {percentile} + 99) // 100]"


LATENESS_TRADEOFF_SQL = f"""
WITH settlements AS (SELECT * FROM {TIMED_IMAGES} QUALIFY sum(sign) OVER (PARTITION BY seq) = 1),
judged AS (
    SELECT *, window_start + to_seconds(60 + delay_seconds) <= clock AS dropped
    FROM (VALUES (0), (5), (30), (60), (300), (3600), (86400)) allowances(delay_seconds) LEFT JOIN settlements ON true)
SELECT delay_seconds, count(seq) AS settlement_count, count(*) FILTER (dropped) AS late_count,
       {total("amount", "dropped")} AS late_amount
FROM judged GROUP BY ALL
"""

CAPTURE_LAG_BY_HOUR_SQL = f"""
WITH changes AS (
    SELECT committed_at, epoch_ms(date_trunc('millisecond', published_at))
                         - epoch_ms(date_trunc('millisecond', committed_at)) AS lag_ms,
           count(*) - 1 AS replays, count(*) OVER (PARTITION BY date_trunc('second', committed_at)) AS in_second
    FROM transaction_changes GROUP BY seq, committed_at, published_at)
SELECT date_trunc('hour', committed_at) AS hour_start, count(*) AS change_count, sum(replays)::BIGINT AS replay_count,
       max(in_second) AS peak_per_second, {_percentile_sql("lag_ms", 50)} AS p50_lag_ms,
       {_percentile_sql("lag_ms", 99)} AS p99_lag_ms, max(lag_ms) AS max_lag_ms
FROM changes GROUP BY 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT committed_at::DATE AS change_date, op, before.status AS from_status, after.status AS to_status,
       count(*) AS change_count, count(DISTINCT transaction_id) AS transaction_count,
       {total("if(after IS NULL, before.amount, after.amount)")} AS amount
FROM {DEDUPLICATED_CHANGES} GROUP BY ALL
"""

SETTLEMENT_LATENCY_SQL = f"""
WITH starts AS (
    SELECT * FROM {DEDUPLICATED_CHANGES} WHERE after.status = 'PENDING' QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)),
waits AS (
    SELECT f.after.payment_method, f.after.merchant_id,
           epoch_ms(date_trunc('millisecond', f.committed_at))
               - epoch_ms(date_trunc('millisecond', s.committed_at)) AS wait_ms
    FROM starts s JOIN {DEDUPLICATED_CHANGES} f ON f.transaction_id = s.transaction_id AND f.seq > s.seq
        AND f.after.status = 'SUCCESS'
    QUALIFY f.seq = min(f.seq) OVER (PARTITION BY f.transaction_id))
SELECT payment_method, category AS merchant_category, count(*) AS settled_count, {_percentile_sql("wait_ms", 50)} AS p50_ms,
       {_percentile_sql("wait_ms", 95)} AS p95_ms, max(wait_ms) AS max_ms
FROM waits LEFT JOIN merchants USING (merchant_id) GROUP BY 1, 2
"""

PENDING_BACKLOG_DAILY_SQL = f"""
WITH states AS (
    SELECT backlog_date, committed_at, after.amount, after.status = 'PENDING' AS pending
    FROM (SELECT DISTINCT committed_at::DATE AS backlog_date FROM transaction_changes)
    JOIN transaction_changes ON committed_at::DATE <= backlog_date
    QUALIFY row_number() OVER (PARTITION BY backlog_date, transaction_id ORDER BY committed_at DESC, seq DESC) = 1)
SELECT backlog_date, count(*) FILTER (pending) AS pending_count, {total("amount", "pending")} AS pending_amount,
       count(*) FILTER (pending AND committed_at::DATE < backlog_date) AS carried_count
FROM states GROUP BY ALL
"""

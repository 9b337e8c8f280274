"""DuckDB reference queries for the final results of the exact (non-approximate) stream monitors."""

from tillstream.plans.common_sql import DEDUPLICATED_CHANGES, total, valid

_ATTEMPTS = f"""(
    SELECT seq, transaction_id, after.customer_id, after.merchant_id, after.amount,
           date_trunc('millisecond', make_timestamp(after.transaction_time)) AS event_time
    FROM {DEDUPLICATED_CHANGES} WHERE op = 'c' AND after.customer_id IS NOT NULL AND after.transaction_time IS NOT NULL)"""

STREAM_SLIDING_REVENUE_SQL = f"""
WITH settlements AS (
    SELECT date_trunc('minute', committed_at) - to_minutes(unnest(range(5))) AS window_start,
           after.merchant_id, after.amount
    FROM {DEDUPLICATED_CHANGES} WHERE {valid("after")} AND NOT {valid("before")} AND op <> 'r')
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, category AS merchant_category,
       count(*) AS settlement_count, {total("amount")} AS revenue
FROM settlements LEFT JOIN merchants USING (merchant_id) GROUP BY ALL
"""

STREAM_FAILURE_SPIKES_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', committed_at) AS hour_start, after.payment_method, count(*) AS outcome_count,
           count(*) FILTER (after.status = 'FAILED') AS failure_count
    FROM {DEDUPLICATED_CHANGES} WHERE before.status = 'PENDING' AND after.status IN ('SUCCESS', 'FAILED') GROUP BY ALL),
compared AS (
    SELECT h.*, coalesce(sum(p.outcome_count), 0)::BIGINT AS prior_outcomes,
           coalesce(sum(p.failure_count), 0)::BIGINT AS prior_failures
    FROM hours h
    LEFT JOIN hours p ON p.payment_method IS NOT DISTINCT FROM h.payment_method
                     AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT *, failure_count >= 5 AND prior_outcomes > 0
          AND failure_count * prior_outcomes > 3 * prior_failures * outcome_count AS is_spike
FROM compared
"""

STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER visits + INTERVAL 30 MINUTE AS is_new
    FROM {_ATTEMPTS} WINDOW visits AS (PARTITION BY customer_id ORDER BY event_time)),
numbered AS (SELECT *, sum(if(is_new, 1, 0)) OVER (PARTITION BY customer_id ORDER BY event_time) AS session FROM marked)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS attempt_count,
       count(DISTINCT merchant_id) AS merchant_count, {total("amount", "amount > 0")} AS total_amount
FROM numbered GROUP BY customer_id, session
"""

STREAM_VELOCITY_ALERTS_SQL = f"""
SELECT a.seq, a.transaction_id, a.customer_id, a.event_time, count(*) AS attempt_count,
       {total("b.amount", "b.amount > 0")} AS span_amount
FROM {_ATTEMPTS} a
JOIN {_ATTEMPTS} b ON b.customer_id = a.customer_id
 AND b.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time
GROUP BY ALL HAVING count(*) >= 4
"""

STREAM_PENDING_TIMEOUTS_SQL = f"""
WITH changes AS (SELECT *, coalesce(after.status = 'PENDING', false) AS pending FROM {DEDUPLICATED_CHANGES}),
starts AS (
    SELECT * FROM changes
    QUALIFY pending AND NOT lag(pending, 1, false) OVER (PARTITION BY transaction_id ORDER BY seq)),
spells AS (
    SELECT s.seq AS start_seq, s.transaction_id, s.committed_at + INTERVAL 15 MINUTE AS deadline,
           e.committed_at AS ended_at, e.after.status AS end_status
    FROM starts s LEFT JOIN changes e ON e.transaction_id = s.transaction_id AND e.seq > s.seq AND NOT e.pending
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY e.seq) = 1)
SELECT * FROM spells WHERE coalesce(ended_at, (SELECT max(committed_at) FROM transaction_changes)) > deadline
"""

STREAM_MATCH_REFUNDS_SQL = f"""
WITH turns AS (SELECT * FROM {DEDUPLICATED_CHANGES} WHERE before.status IS DISTINCT FROM after.status)
SELECT r.seq AS refund_seq, r.transaction_id, r.committed_at AS refunded_at, r.after.amount AS refund_amount,
       s.seq AS settlement_seq, s.committed_at AS settled_at, s.after.amount AS settled_amount
FROM turns r
LEFT JOIN turns s ON s.transaction_id = r.transaction_id AND s.after.status = 'SUCCESS' AND s.seq < r.seq
                 AND s.committed_at BETWEEN r.committed_at - INTERVAL 168 HOUR AND r.committed_at
WHERE r.after.status = 'REFUNDED'
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY s.seq DESC) = 1
"""

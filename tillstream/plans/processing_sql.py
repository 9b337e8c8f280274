"""DuckDB reference queries for the stream processing jobs."""

from tillstream.plans.common_sql import (
    AFTER_COLUMNS,
    DEDUPLICATED_CHANGES,
    SOURCE_MINUTES,
    TIMED_IMAGES,
    enriched,
    latest_changes_sql,
    revenue_minutes,
    total,
    valid,
)

_FINAL_PAYMENTS = enriched(
    f"""(SELECT transaction_id, {AFTER_COLUMNS}
         FROM {latest_changes_sql("transaction_changes", "transaction_id")} WHERE {valid("after")})"""
)
_ON_TIME_MINUTES = revenue_minutes(f"(SELECT * FROM {TIMED_IMAGES} WHERE NOT is_late)")

MERCHANT_REVENUE_PER_MINUTE_SQL = f"SELECT * FROM {SOURCE_MINUTES}"

NET_REVENUE_FROM_CHANGES_SQL = f"SELECT * FROM {revenue_minutes(TIMED_IMAGES)}"

RUNNING_MERCHANT_REVENUE_SQL = NET_REVENUE_FROM_CHANGES_SQL

ENRICH_TRANSACTIONS_STREAM_SQL = f"SELECT * FROM {_FINAL_PAYMENTS}"

MERCHANT_REVENUE_STREAM_SQL = f"SELECT * FROM {_ON_TIME_MINUTES}"

# Assumes the log is read in a single batch. Spark's watermark starts at the epoch, so earlier windows are late.
WATERMARKED_MERCHANT_REVENUE_SQL = (
    f"{NET_REVENUE_FROM_CHANGES_SQL} WHERE window_end > TIMESTAMP '1970-01-01'"
)

STREAM_ENRICH_LIVE_DIMENSIONS_SQL = f"""
SELECT p.seq, p.transaction_id, p.after.amount, c.after.full_name AS customer_name, c.after.city AS customer_city,
       m.after.merchant_name, m.after.category AS merchant_category
FROM {DEDUPLICATED_CHANGES} p
LEFT JOIN LATERAL (
    SELECT v.after FROM customer_changes v
    WHERE v.customer_id = p.after.customer_id AND v.committed_at <= p.committed_at
    ORDER BY v.committed_at DESC, v.seq DESC LIMIT 1) c ON true
LEFT JOIN LATERAL (
    SELECT v.after FROM merchant_changes v
    WHERE v.merchant_id = p.after.merchant_id AND v.committed_at <= p.committed_at
    ORDER BY v.committed_at DESC, v.seq DESC LIMIT 1) m ON true
WHERE {valid("p.after")}
"""

FAN_OUT_ENRICHED_AND_REVENUE_SQL = f"""
WITH payments AS (
    SELECT merchant_id, count(*) AS n, sum(amount) AS amount, count(*) - count(customer_name) AS unnamed
    FROM {_FINAL_PAYMENTS} GROUP BY ALL),
windows AS (SELECT merchant_id, count(*) AS n, sum(transaction_count) AS payments FROM {_ON_TIME_MINUTES} GROUP BY ALL)
SELECT coalesce(p.merchant_id, w.merchant_id) AS merchant_id, merchant_name, coalesce(p.n, 0) AS enriched_count,
       coalesce(p.amount, 0)::DECIMAL(25,2) AS enriched_amount, coalesce(p.unnamed, 0) AS unnamed_count,
       coalesce(w.n, 0) AS window_count, coalesce(w.payments, 0)::BIGINT AS window_transactions
FROM payments p
FULL JOIN windows w ON p.merchant_id IS NOT DISTINCT FROM w.merchant_id
LEFT JOIN merchants m ON m.merchant_id = coalesce(p.merchant_id, w.merchant_id)
"""

CHANGES_TO_SERVING_TABLES_SQL = f"""
SELECT transaction_time::DATE AS payment_date, merchant_category, count(*) AS transaction_count,
       {total("amount")} AS revenue, count(DISTINCT customer_city) AS city_count,
       count(DISTINCT (merchant_id, date_trunc('minute', transaction_time))) AS window_count,
       {total("amount")} AS window_revenue
FROM {_FINAL_PAYMENTS} WHERE transaction_time IS NOT NULL GROUP BY ALL
"""

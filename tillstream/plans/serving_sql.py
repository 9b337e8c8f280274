"""DuckDB reference queries for the serving jobs."""

from tillstream.plans.common_sql import (
    AFTER_COLUMNS,
    SNAPSHOT_TIME,
    DECODED_PAYMENTS,
    SERVED_PAYMENTS,
    SERVED_WINDOWS,
    SOURCE_MINUTES,
    TIMED_IMAGES,
    VALID_PAYMENTS,
    enriched,
    latest_changes_sql,
    total,
)

SERVE_ENRICHED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, customer_name, customer_city, merchant_id, merchant_name, merchant_category,
       amount, currency, status, payment_method, transaction_time, ingested_at
FROM {SERVED_PAYMENTS}
"""

SERVE_MERCHANT_REVENUE_SQL = f"""
SELECT window_start, window_end, merchant_id, merchant_name, merchant_category, total_revenue, transaction_count,
       ingested_at
FROM {SERVED_WINDOWS}
"""

BACKFILL_ENRICHED_TRANSACTIONS_SQL = f"""
SELECT *, strftime(transaction_time, '%Y%m')::INT AS month_key FROM {enriched(VALID_PAYMENTS)}
"""

BACKFILL_MERCHANT_REVENUE_SQL = f"SELECT * FROM {SOURCE_MINUTES}"

COMPACT_SERVING_MONTHS_SQL = f"""
WITH stored AS (
    SELECT *, strftime(transaction_time, '%Y%m')::INT AS month_key
    FROM {DECODED_PAYMENTS} WHERE fault IS NULL AND msg_value IS NOT NULL),
judged AS (
    SELECT month_key, amount, month_key < max(month_key) OVER (PARTITION BY msg_key) AS has_later,
           row_number() OVER (PARTITION BY month_key, msg_key
                              ORDER BY transaction_time DESC, msg_offset DESC, msg_partition DESC) = 1 AS kept
    FROM stored)
SELECT month_key, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       {total("amount", "kept")} AS amount_after,
       count(*) FILTER (kept AND has_later) AS stranded_rows
FROM judged GROUP BY ALL
"""

REFRESH_SERVED_NAMES_SQL = f"""
WITH renewed AS (
    SELECT p,
           if(c.seq IS NULL, p.customer_name, c.after.full_name) AS customer_name,
           if(c.seq IS NULL, p.customer_city, c.after.city) AS customer_city,
           if(m.seq IS NULL, p.merchant_name, m.after.merchant_name) AS merchant_name,
           if(m.seq IS NULL, p.merchant_category, m.after.category) AS merchant_category
    FROM {enriched(VALID_PAYMENTS)} p
    LEFT JOIN {latest_changes_sql("customer_changes", "customer_id", f"committed_at >= {SNAPSHOT_TIME}")} c
           ON c.customer_id = p.customer_id
    LEFT JOIN {latest_changes_sql("merchant_changes", "merchant_id", f"committed_at >= {SNAPSHOT_TIME}")} m
           ON m.merchant_id = p.merchant_id)
SELECT p.transaction_id, customer_name, customer_city, merchant_name, merchant_category,
       (customer_name, customer_city) IS DISTINCT FROM (p.customer_name, p.customer_city) AS customer_changed,
       (merchant_name, merchant_category) IS DISTINCT FROM (p.merchant_name, p.merchant_category) AS merchant_changed
FROM renewed WHERE customer_changed OR merchant_changed
"""

REPAIR_LATE_WINDOWS_SQL = f"""
SELECT window_start, merchant_id, count(*) FILTER (is_late) AS late_images,
       sum(if(is_late, 0, sign))::BIGINT AS on_time_count, {total("sign * amount", "NOT is_late")} AS on_time_revenue,
       sum(sign)::BIGINT AS repaired_count, {total("sign * amount")} AS repaired_revenue
FROM {TIMED_IMAGES} GROUP BY ALL HAVING bool_or(is_late)
"""

BACKFILL_THEN_FOLLOW_CHANGES_SQL = f"""
WITH changed AS {latest_changes_sql("transaction_changes", "transaction_id", f"committed_at >= {SNAPSHOT_TIME}")},
states AS (
    SELECT transaction_id, {AFTER_COLUMNS}, seq FROM changed
    UNION ALL SELECT *, NULL FROM source_transactions ANTI JOIN changed USING (transaction_id))
SELECT date_trunc('minute', transaction_time::TIMESTAMP) AS window_start, merchant_id, merchant_name,
       count(*) AS transaction_count, {total("amount")} AS total_revenue,
       count(*) AS payment_count, {total("amount")} AS payment_amount, count(seq) AS streamed_count
FROM states LEFT JOIN merchants USING (merchant_id)
WHERE status = 'SUCCESS' AND amount > 0 AND transaction_time IS NOT NULL GROUP BY ALL
"""

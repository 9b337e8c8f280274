"""DuckDB reference queries for the audit jobs."""

from tillstream.plans.common_sql import (
    DEDUPLICATED_CHANGES,
    SNAPSHOT_TIME,
    DECODED_WINDOWS,
    LATEST_FIRST_ORDER,
    SERVED_PAYMENTS,
    SERVED_WINDOWS,
    latest_changes_sql,
    total,
)

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'source_transactions', count(*) FROM source_transactions
UNION ALL SELECT 'transaction_changes', count(*) FROM transaction_changes
UNION ALL SELECT 'enriched_messages', count(*) FROM enriched_messages
UNION ALL SELECT 'revenue_messages', count(*) FROM revenue_messages
UNION ALL SELECT 'dead_letters', count(*) FROM dead_letters
"""

_IS_INSERT_SINCE_COPY = (
    f"op = 'c' AND after IS NOT NULL AND committed_at >= {SNAPSHOT_TIME}"
)

AUDIT_CONSTRAINTS_SQL = f"""
WITH c AS (
    SELECT customer_id, email FROM customers
    UNION ALL SELECT after.customer_id, after.email FROM customer_changes WHERE {_IS_INSERT_SINCE_COPY}),
m AS (SELECT merchant_id FROM merchants UNION ALL SELECT after.merchant_id FROM merchant_changes WHERE {_IS_INSERT_SINCE_COPY}),
t AS (
    SELECT transaction_id, customer_id, merchant_id FROM source_transactions
    UNION ALL SELECT after.transaction_id, after.customer_id, after.merchant_id FROM transaction_changes
    WHERE {_IS_INSERT_SINCE_COPY}),
findings(rule_name, bad_value, row_count) AS (
    SELECT 'customer_pk', customer_id::VARCHAR, count(*) FROM c GROUP BY customer_id HAVING count(*) > 1
    UNION ALL SELECT 'merchant_pk', merchant_id::VARCHAR, count(*) FROM m GROUP BY merchant_id HAVING count(*) > 1
    UNION ALL SELECT 'transaction_pk', transaction_id, count(*) FROM t GROUP BY transaction_id HAVING count(*) > 1
    UNION ALL SELECT 'email_unique', email, count(*) FROM c GROUP BY email HAVING count(*) > 1
    UNION ALL SELECT 'customer_fk', customer_id::VARCHAR, count(*) FROM t ANTI JOIN c USING (customer_id) GROUP BY 2
    UNION ALL SELECT 'merchant_fk', merchant_id::VARCHAR, count(*) FROM t ANTI JOIN m USING (merchant_id) GROUP BY 2)
SELECT * FROM findings WHERE bad_value IS NOT NULL
"""

RECONCILE_SOURCE_WITH_LOG_SQL = f"""
WITH compared AS (
    SELECT coalesce(s.transaction_id, l.transaction_id) AS transaction_id, l.seq, s.transaction_time,
           s.transaction_id IS NOT NULL AS in_source, l.after IS NOT NULL AS in_log,
           concat_ws(',',
               if(s.customer_id IS DISTINCT FROM after.customer_id, 'customer_id', NULL),
               if(s.merchant_id IS DISTINCT FROM after.merchant_id, 'merchant_id', NULL),
               if(s.amount IS DISTINCT FROM after.amount, 'amount', NULL),
               if(s.currency IS DISTINCT FROM after.currency, 'currency', NULL),
               if(s.status IS DISTINCT FROM after.status, 'status', NULL),
               if(s.payment_method IS DISTINCT FROM after.payment_method, 'payment_method', NULL),
               if(epoch_us(s.transaction_time) IS DISTINCT FROM after.transaction_time, 'transaction_time', NULL),
               if(epoch_us(s.updated_at) IS DISTINCT FROM after.updated_at, 'updated_at', NULL)) AS differing
    FROM source_transactions s
    FULL JOIN {latest_changes_sql("transaction_changes", "transaction_id", f"committed_at < {SNAPSHOT_TIME}")} l
           ON l.transaction_id = s.transaction_id)
SELECT transaction_id,
       CASE WHEN in_log AND NOT in_source THEN 'missing_in_source'
            WHEN seq IS NOT NULL AND NOT in_log AND in_source THEN 'deleted_in_log'
            WHEN in_log AND in_source AND differing <> '' THEN 'different'
            WHEN seq IS NULL AND transaction_time >= TIMESTAMPTZ '2023-12-28 00:00:00+00' THEN 'missing_in_log'
       END AS finding,
       seq AS last_seq, if(finding = 'different', differing, NULL) AS differing_columns
FROM compared WHERE finding IS NOT NULL
"""

BROKEN_CHANGE_CHAINS_SQL = f"""
SELECT seq, transaction_id, previous_seq,
       CASE WHEN previous_seq IS NULL THEN 'no_start' WHEN previous_after IS NULL THEN 'missing_insert'
            WHEN before IS NULL THEN 'missing_delete' ELSE 'missing_update' END AS finding
FROM (SELECT *, lag(seq) OVER w AS previous_seq, lag(after) OVER w AS previous_after
      FROM {DEDUPLICATED_CHANGES} WINDOW w AS (PARTITION BY transaction_id ORDER BY seq))
WHERE before IS DISTINCT FROM previous_after
"""

RECONCILE_SERVED_REVENUE_SQL = f"""
SELECT coalesce(p.window_start, w.window_start) AS window_start, coalesce(p.merchant_id, w.merchant_id) AS merchant_id,
       CASE WHEN w.window_start IS NULL THEN 'no_window' WHEN p.window_start IS NULL THEN 'no_payments'
            WHEN payment_count <> transaction_count OR payment_amount <> total_revenue THEN 'different' END AS finding,
       payment_count, payment_amount, transaction_count AS served_count, total_revenue AS served_amount
FROM (SELECT date_trunc('minute', transaction_time) AS window_start, merchant_id, count(*) AS payment_count,
             {total("amount")} AS payment_amount
      FROM {SERVED_PAYMENTS} GROUP BY ALL) p
FULL JOIN {SERVED_WINDOWS} w ON w.window_start = p.window_start AND w.merchant_id IS NOT DISTINCT FROM p.merchant_id
WHERE finding IS NOT NULL
"""

RENAMED_MERCHANT_WINDOWS_SQL = f"""
WITH variants AS (
    SELECT * FROM {DECODED_WINDOWS} WHERE fault IS NULL AND msg_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_start, merchant_id, merchant_name, merchant_category
                               ORDER BY {LATEST_FIRST_ORDER}) = 1)
SELECT window_start, merchant_id, count(*) AS variant_count, {total("total_revenue")} AS full_revenue,
       sum(transaction_count)::BIGINT AS full_count, first(merchant_name ORDER BY {LATEST_FIRST_ORDER}) AS served_name,
       first(total_revenue ORDER BY {LATEST_FIRST_ORDER}) AS served_revenue,
       (full_revenue - served_revenue)::DECIMAL(25,2) AS lost_revenue
FROM variants GROUP BY window_start, merchant_id HAVING count(*) > 1
"""

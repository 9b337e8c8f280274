"""DuckDB reference queries for the ingestion jobs."""

from tillstream.plans.common_sql import (
    AFTER_COLUMNS,
    DEDUPLICATED_CHANGES,
    SNAPSHOT_TIME,
    latest_changes_sql,
)

CAPTURE_SNAPSHOT_THEN_CHANGES_SQL = f"""
WITH events(table_name, row_key, op, seq, is_delete) AS (
    SELECT 'customers', customer_id::VARCHAR, 'r', NULL::BIGINT, false FROM customers
    UNION SELECT 'merchants', merchant_id::VARCHAR, 'r', NULL, false FROM merchants
    UNION SELECT 'transactions', transaction_id, 'r', NULL, false FROM source_transactions
    UNION SELECT 'customers', customer_id::VARCHAR, op, seq, after IS NULL
          FROM customer_changes WHERE committed_at >= {SNAPSHOT_TIME}
    UNION SELECT 'merchants', merchant_id::VARCHAR, op, seq, after IS NULL
          FROM merchant_changes WHERE committed_at >= {SNAPSHOT_TIME}
    UNION SELECT 'transactions', transaction_id, op, seq, after IS NULL
          FROM transaction_changes WHERE committed_at >= {SNAPSHOT_TIME})
SELECT table_name, row_key,
       row_number() OVER (PARTITION BY table_name, row_key ORDER BY seq NULLS FIRST) AS event_number, op, seq, is_delete
FROM events
"""

ARCHIVE_RAW_CHANGES_SQL = """
SELECT year(published_at)::INT AS year, month(published_at)::INT AS month, day(published_at)::INT AS day,
       count(*) AS row_count, count(DISTINCT seq) AS change_count, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(after.amount)::DECIMAL(25,2) AS after_amount
FROM transaction_changes GROUP BY ALL
"""

STREAM_DROP_REPLAYS_SQL = f"""
SELECT seq, transaction_id, op, committed_at, after.status AS after_status, after.amount AS after_amount FROM {DEDUPLICATED_CHANGES}
"""

UPSERT_TRANSACTIONS_FINAL_SQL = f"""
SELECT transaction_id, {AFTER_COLUMNS}, seq
FROM transaction_changes c
WHERE NOT EXISTS (
    SELECT 1 FROM transaction_changes d
    WHERE d.transaction_id = c.transaction_id AND d.after IS NULL AND d.seq >= c.seq)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY after.updated_at DESC NULLS LAST, seq DESC) = 1
"""

UNWRAP_SIGNED_ROWS_SQL = f"""
SELECT seq, sign, row_kind, transaction_id, image.customer_id, image.merchant_id, image.amount, image.currency,
       image.status, image.payment_method,
       date_trunc('millisecond', make_timestamp(image.transaction_time)) AS event_time
FROM (
    SELECT seq, transaction_id, -1 AS sign, if(after IS NULL, 'delete', 'update_before') AS row_kind, before AS image
    FROM {DEDUPLICATED_CHANGES}
    UNION ALL SELECT seq, transaction_id, 1, if(before IS NULL, 'insert', 'update_after'), after FROM {DEDUPLICATED_CHANGES})
WHERE image IS NOT NULL
"""

VALIDATE_TRANSACTIONS_SQL = """
SELECT transaction_id, status, amount,
       if(status = 'SUCCESS', if(amount > 0, 'valid', 'bad_amount'), if(amount > 0, 'bad_status', 'bad_both'))
           AS verdict
FROM source_transactions
"""

COMPACT_CHANGE_LOG_SQL = f"""
SELECT transaction_id, {AFTER_COLUMNS}, seq
FROM {latest_changes_sql("transaction_changes", "transaction_id")} WHERE after IS NOT NULL
"""

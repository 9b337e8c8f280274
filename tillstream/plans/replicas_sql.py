"""DuckDB reference queries for the replica jobs."""

from tillstream.plans.common_sql import (
    AFTER_COLUMNS,
    DEDUPLICATED_CHANGES,
    SNAPSHOT_TIME,
    VALID_PAYMENTS,
    latest_changes_sql,
)

_SINCE_SNAPSHOT = f"committed_at >= {SNAPSHOT_TIME}"

MERGE_TRANSACTION_CHANGES_SQL = f"""
WITH decided AS {latest_changes_sql("transaction_changes", "transaction_id", _SINCE_SNAPSHOT)}
SELECT *, NULL::BIGINT AS last_seq FROM source_transactions ANTI JOIN decided USING (transaction_id)
UNION ALL SELECT transaction_id, {AFTER_COLUMNS}, seq FROM decided WHERE after IS NOT NULL
"""

MERGE_DIMENSION_CHANGES_SQL = f"""
WITH new_customers AS {latest_changes_sql("customer_changes", "customer_id", _SINCE_SNAPSHOT)},
new_merchants AS {latest_changes_sql("merchant_changes", "merchant_id", _SINCE_SNAPSHOT)}
SELECT 'customers' AS table_name, customer_id AS row_id, full_name AS display_name, email, city,
       NULL::VARCHAR AS category, created_at
FROM customers ANTI JOIN new_customers USING (customer_id)
UNION ALL
SELECT 'customers', customer_id, after.full_name, after.email, after.city, NULL, make_timestamp(after.created_at)
FROM new_customers WHERE after IS NOT NULL
UNION ALL
SELECT 'merchants', merchant_id, merchant_name, NULL, NULL, category, created_at
FROM merchants ANTI JOIN new_merchants USING (merchant_id)
UNION ALL
SELECT 'merchants', merchant_id, after.merchant_name, NULL, NULL, after.category, make_timestamp(after.created_at)
FROM new_merchants WHERE after IS NOT NULL
"""

TRANSACTIONS_AS_OF_SQL = f"""
SELECT transaction_id, {AFTER_COLUMNS}, seq, count(*) OVER (PARTITION BY transaction_id) AS version_count
FROM {DEDUPLICATED_CHANGES} WHERE committed_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id) AND after IS NOT NULL
"""

CUSTOMER_HISTORY_SQL = """
WITH states AS (
    SELECT DISTINCT *, (after IS NULL, after.full_name, after.email, after.city) AS state FROM customer_changes),
turns AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY seq)),
periods AS (SELECT *, lead(committed_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to FROM turns)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS version_number, after.full_name,
       after.email, after.city, committed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE after IS NOT NULL
"""


def _as_of_join_sql(change_table: str, join_key: str) -> str:
    return f"""(
    SELECT p.transaction_id, v.after, v.seq
    FROM payments p JOIN {change_table} v USING ({join_key})
    QUALIFY row_number() OVER (
        PARTITION BY p.transaction_id
        ORDER BY CASE WHEN v.committed_at <= p.transaction_time THEN (v.committed_at, v.seq) END DESC NULLS LAST,
                 v.committed_at, v.seq) = 1)"""


ENRICH_AS_OF_EVENT_TIME_SQL = f"""
WITH payments AS (SELECT * FROM {VALID_PAYMENTS} WHERE transaction_time IS NOT NULL)
SELECT transaction_id, transaction_time, c.after.full_name AS customer_name, c.after.city AS customer_city,
       c.seq AS customer_seq, m.after.merchant_name, m.after.category AS merchant_category, m.seq AS merchant_seq
FROM payments
LEFT JOIN {_as_of_join_sql("customer_changes", "customer_id")} c USING (transaction_id)
LEFT JOIN {_as_of_join_sql("merchant_changes", "merchant_id")} m USING (transaction_id)
"""

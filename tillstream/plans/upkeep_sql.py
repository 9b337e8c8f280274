"""DuckDB reference query for the contents of the live stores after maintenance."""

from tillstream.plans.common_sql import NOW, SERVED_PAYMENTS, SERVED_WINDOWS
from tillstream.plans.dead_letters_sql import MALFORMED_MESSAGES_SQL
from tillstream.plans.topics_sql import COMPACT_UPSERT_TOPIC_SQL

SERVE_AND_MAINTAIN_SQL = f"""
SELECT store, strftime(time, '%Y%m')::INT AS month_key, count(*) AS row_count, sum(money)::DECIMAL(25,2) AS total_amount
FROM (
    SELECT 'payments' AS store, transaction_time AS time, amount AS money FROM {SERVED_PAYMENTS}
    UNION ALL SELECT 'revenue', window_start, total_revenue FROM {SERVED_WINDOWS}
    UNION ALL SELECT 'enriched_topic', received_at, NULL FROM ({COMPACT_UPSERT_TOPIC_SQL})
    UNION ALL SELECT 'revenue_topic', received_at, NULL FROM revenue_messages
              WHERE received_at >= {NOW} - INTERVAL 168 HOUR
    UNION ALL SELECT 'dead_letters', ingested_at, NULL FROM ({MALFORMED_MESSAGES_SQL})
              WHERE ingested_at > {NOW} - INTERVAL 720 HOUR)
GROUP BY ALL
"""

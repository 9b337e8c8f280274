"""DuckDB reference queries for the topic maintenance jobs."""

from tillstream.plans.common_sql import NOW

COMPACT_UPSERT_TOPIC_SQL = """
SELECT * FROM enriched_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND msg_value IS NOT NULL
"""

EXPIRE_REVENUE_TOPIC_SQL = f"""
SELECT msg_partition, count(*) FILTER (kept) AS kept_count, count(*) FILTER (NOT kept) AS removed_count,
       min(msg_offset) FILTER (kept) AS first_offset, max(msg_offset) FILTER (kept) AS last_offset,
       sum(if(kept, 0, strlen(concat(msg_key, msg_value))))::BIGINT AS removed_bytes
FROM (SELECT *, received_at >= {NOW} - INTERVAL 604800 SECOND AS kept FROM revenue_messages)
GROUP BY ALL
"""

"""DuckDB reference queries for the dead-letter jobs."""

from tillstream.plans.common_sql import DECODED_PAYMENTS, DECODED_WINDOWS, NOW

_MESSAGES = f"""(
    SELECT ingested_at, 'kafka_enriched_transactions' AS source_table, 'processed.enriched_transactions' AS topic,
           msg_partition, msg_offset, fault, msg_key, msg_value
    FROM {DECODED_PAYMENTS}
    UNION ALL
    SELECT ingested_at, 'kafka_merchant_revenue_1min', 'processed.merchant_revenue_1min',
           msg_partition, msg_offset, fault, msg_key, msg_value
    FROM {DECODED_WINDOWS})"""

# Routed dead letters, excluding the free-text `error` column.
MALFORMED_MESSAGES_SQL = f"""
SELECT * EXCLUDE (msg_key, msg_value), coalesce(msg_value, '') AS raw_message FROM {_MESSAGES} WHERE fault IS NOT NULL
"""

EXPIRE_DEAD_LETTERS_SQL = f"""
SELECT *, strftime(ingested_at, '%Y%m')::INT AS month_key FROM dead_letters
WHERE ingested_at + INTERVAL 720 HOUR > {NOW}
"""

REPLAY_DEAD_LETTERS_SQL = f"""
SELECT l.*, CASE WHEN m.topic IS NULL THEN 'gone' WHEN fault IS NULL THEN 'recovered' ELSE 'still_bad' END AS outcome,
       if(fault IS NULL, msg_key, NULL) AS msg_key, if(fault IS NULL, msg_value, NULL) AS msg_value
FROM (SELECT topic, msg_partition, msg_offset, count(*) AS letter_count, min(ingested_at) AS first_failed_at
      FROM dead_letters GROUP BY ALL) l
LEFT JOIN {_MESSAGES} m ON m.topic = l.topic AND m.msg_partition = l.msg_partition AND m.msg_offset = l.msg_offset
"""

DEAD_LETTER_SUMMARY_SQL = """
SELECT source_table, ingested_at::DATE AS failed_on,
       regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g') AS error_pattern,
       count(*) AS letter_count, count(DISTINCT (topic, msg_partition, msg_offset)) AS message_count,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, max(strlen(raw_message)) AS largest_bytes
FROM dead_letters GROUP BY ALL
"""

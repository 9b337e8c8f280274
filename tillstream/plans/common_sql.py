"""SQL fragments shared by the DuckDB reference queries that validate the jobs.

The queries expect each input table to be registered as a view of the same name, and the connection time zone
to be UTC. They are written for readability rather than scalability.
"""

SNAPSHOT_TIME = "TIMESTAMPTZ '2024-02-23 00:00:00+00'"
NOW = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"

VALID_PAYMENTS = (
    "(SELECT * FROM source_transactions WHERE status = 'SUCCESS' AND amount > 0)"
)
DEDUPLICATED_CHANGES = "(SELECT DISTINCT * FROM transaction_changes)"


def valid(image: str) -> str:
    return f"coalesce({image}.status = 'SUCCESS' AND {image}.amount > 0, false)"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(25,2)"


def latest_changes_sql(log_table: str, key: str, condition: str = "true") -> str:
    return f"""(
    SELECT * FROM {log_table} WHERE {condition} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)"""


AFTER_COLUMNS = """
    after.customer_id, after.merchant_id, after.amount, after.currency, after.status, after.payment_method,
    make_timestamp(after.transaction_time) AS transaction_time, make_timestamp(after.updated_at) AS updated_at"""


def enriched(payments: str) -> str:
    return f"""(
    SELECT p.transaction_id, p.customer_id, c.full_name AS customer_name, c.city AS customer_city, p.merchant_id,
           m.merchant_name, m.category AS merchant_category, p.amount, p.currency, p.status, p.payment_method,
           date_trunc('millisecond', p.transaction_time::TIMESTAMP) AS transaction_time
    FROM {payments} p
    LEFT JOIN customers c ON c.customer_id = p.customer_id
    LEFT JOIN merchants m ON m.merchant_id = p.merchant_id)"""


def revenue_minutes(deltas: str) -> str:
    """Return SQL for per-minute revenue from `deltas` with `window_start`, `merchant_id`, `sign` and `amount`."""
    return f"""(
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, v.merchant_id, merchant_name,
           category AS merchant_category, try_cast(sum(sign * amount) AS DECIMAL(15,2)) AS total_revenue,
           sum(sign)::BIGINT AS transaction_count
    FROM {deltas} v LEFT JOIN merchants m ON m.merchant_id = v.merchant_id
    GROUP BY ALL HAVING sum(sign) > 0)"""


SOURCE_MINUTES = revenue_minutes(
    f"""(SELECT date_trunc('minute', transaction_time::TIMESTAMP) AS window_start, merchant_id, 1 AS sign, amount
         FROM {VALID_PAYMENTS} WHERE transaction_time IS NOT NULL)"""
)

# Valid before- and after-images with a non-null event time, each with the maximum event time of all earlier changes.
TIMED_IMAGES = f"""(
    WITH timed AS (
        SELECT *, make_timestamp(max(greatest(before.transaction_time, after.transaction_time))
                                 OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS clock
        FROM {DEDUPLICATED_CHANGES}),
    images AS (
        SELECT seq, clock, -1 AS sign, before AS image FROM timed UNION ALL SELECT seq, clock, 1, after FROM timed)
    SELECT seq, clock, sign, image.merchant_id, image.amount, make_timestamp(image.transaction_time) AS event_time,
           date_trunc('minute', event_time) AS window_start,
           coalesce(window_start + INTERVAL 65 SECOND <= clock, false) AS is_late
    FROM images WHERE {valid("image")} AND image.transaction_time IS NOT NULL)"""

# Maps each field type to its accepted DuckDB JSON types and the SQL template that parses the field's text.
_JSON_TYPES = {
    "text": ("'VARCHAR'", "{0}"),
    "integer": ("'BIGINT', 'UBIGINT'", "try_cast({0} AS BIGINT)"),
    "money": (
        "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "CASE WHEN try_cast({0} AS DECIMAL(15,2)) = try_cast({0} AS DECIMAL(38,20)) "
        "THEN try_cast({0} AS DECIMAL(15,2)) END",
    ),
    "millis": (
        "'BIGINT', 'UBIGINT'",
        "epoch_ms(CASE WHEN try_cast({0} AS BIGINT) BETWEEN 0 AND 253402300799999 THEN try_cast({0} AS BIGINT) END)",
    ),
    "time": (
        "'VARCHAR'",
        "CASE WHEN length({0}) = 19 THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END",
    ),
}


def _json_columns_sql(
    column: str, fields: dict[str, str], required: tuple[str, ...]
) -> str:
    """Return a select list that parses each JSON field in `column` and adds a `<column>_ok` validity flag."""
    document = f"(CASE WHEN json_valid({column}) THEN {column} END)"
    select_exprs = []
    checks = [f"json_type({document}) = 'OBJECT'"]
    for name, field_type in fields.items():
        allowed_types, cast_template = _JSON_TYPES[field_type]
        actual_type = f"json_type({document}, '$.{name}')"
        text = f"json_extract_string({document}, '$.{name}')"
        value = f"CASE WHEN {actual_type} IN ({allowed_types}) THEN {cast_template.format(text)} END"
        select_exprs.append(f"{value} AS {name}")
        checks.append(
            f"({value} IS NOT NULL OR {name not in required} AND coalesce({actual_type}, 'NULL') = 'NULL')"
        )
    return f"{', '.join(select_exprs)}, coalesce({' AND '.join(checks)}, false) AS {column}_ok"


def _decode_topic_sql(topic: str, key_columns: str, value_columns: str) -> str:
    return f"""(
    SELECT *, date_trunc('second', received_at::TIMESTAMP) AS ingested_at,
           CASE WHEN NOT msg_key_ok THEN 'bad_key'
                WHEN msg_value IS NOT NULL AND NOT msg_value_ok THEN 'bad_value' END AS fault
    FROM (SELECT *, {key_columns}, {value_columns} FROM {topic}))"""


DECODED_PAYMENTS = _decode_topic_sql(
    "enriched_messages",
    "msg_key AS transaction_id, coalesce(msg_key <> '', false) AS msg_key_ok",
    _json_columns_sql(
        "msg_value",
        {
            "customer_id": "integer",
            "customer_name": "text",
            "customer_city": "text",
            "merchant_id": "integer",
            "merchant_name": "text",
            "merchant_category": "text",
            "amount": "money",
            "currency": "text",
            "status": "text",
            "payment_method": "text",
            "transaction_time": "millis",
        },
        required=("amount", "transaction_time"),
    ),
)
DECODED_WINDOWS = _decode_topic_sql(
    "revenue_messages",
    _json_columns_sql(
        "msg_key",
        {"window_start": "time", "merchant_id": "integer"},
        required=("window_start",),
    ),
    _json_columns_sql(
        "msg_value",
        {
            "window_end": "millis",
            "merchant_name": "text",
            "merchant_category": "text",
            "total_revenue": "money",
            "transaction_count": "integer",
        },
        required=("window_end", "total_revenue", "transaction_count"),
    ),
)

SERVED_PAYMENTS = f"""(
    WITH good AS (SELECT * FROM {DECODED_PAYMENTS} WHERE fault IS NULL)
    SELECT * FROM good m
    WHERE NOT EXISTS (
        SELECT 1 FROM good t
        WHERE t.msg_key = m.msg_key AND t.msg_value IS NULL
          AND (t.msg_offset, t.msg_partition) >= (m.msg_offset, m.msg_partition))
    QUALIFY row_number() OVER (PARTITION BY msg_key
        ORDER BY transaction_time DESC, msg_offset DESC, msg_partition DESC) = 1)"""

LATEST_FIRST_ORDER = "ingested_at DESC, msg_offset DESC, msg_partition DESC"
SERVED_WINDOWS = f"""(
    SELECT * FROM {DECODED_WINDOWS} WHERE fault IS NULL AND msg_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_start, merchant_id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

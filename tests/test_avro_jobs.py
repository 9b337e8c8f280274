"""Tests comparing the Avro producer and consumer jobs with a pure-Python, per-message reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import slow_avro
from tests.comparing import records, run_sql, to_row_counts
from tillstream.plans.common_sql import SOURCE_MINUTES
from tillstream.plans.serving import serve_avro_upserts
from tillstream.plans.topics import encode_avro_revenue

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


def table(data_dir, name):
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def decode_topic(data_dir, topic, registry, subject):
    """Return messages in offset order, each paired with its decoded record, None for a tombstone, or an error code."""
    entries = (row for row in table(data_dir, registry) if row["subject"] == subject)
    schemas = {row["schema_id"]: json.loads(row["schema_json"]) for row in entries}

    def decode_value(value):
        if len(value) < 5 or value[0]:
            return "bad_frame"
        if (schema := schemas.get(int.from_bytes(value[1:5]))) is None:
            return "unknown_schema"
        try:
            return slow_avro.read(value[5:], schema)
        except ValueError:
            return "bad_body"

    messages = sorted(
        table(data_dir, topic),
        key=lambda row: (row["msg_offset"], row["msg_partition"]),
    )
    return [
        (
            message,
            (
                None
                if message["msg_value"] is None
                else decode_value(message["msg_value"])
            ),
        )
        for message in messages
    ]


def make_revenue_message(window_start, merchant_id, name, category, revenue, count):
    key = f'{{"window_start":"{window_start}","merchant_id":{json.dumps(merchant_id)}}}'
    window_end_ms = (window_start - EPOCH) // MILLISECOND + 60_000
    return key, slow_avro.frame_message(
        6, slow_avro.write_optional(window_end_ms, name, category, revenue, count)
    )


def compute_expected_topics(data_dir):
    customers = {
        row["customer_id"]: (row["full_name"], row["city"])
        for row in table(data_dir, "customers")
    }
    merchants = {
        row["merchant_id"]: (row["merchant_name"], row["category"])
        for row in table(data_dir, "merchants")
    }
    changes = {}
    totals = defaultdict(lambda: [Decimal(0), 0])
    max_event_time = 0
    for _, record in decode_topic(
        data_dir, "avro_changes", "message_schemas", "transactions-value"
    ):
        if isinstance(record, dict):
            changes.setdefault(record["seq"], record)
    for seq, change in sorted(changes.items()):
        images = {
            sign: image
            for sign, image in ((1, change["after"]), (-1, change["before"]))
            if image
        }
        valid = {
            sign: row
            for sign, row in images.items()
            if row["status"] == "SUCCESS" and (row["amount"] or 0) > 0
        }
        value = None
        if row := valid.get(1):
            fields = [
                row["customer_id"],
                *customers.get(row["customer_id"], [None] * 2),
                row["merchant_id"],
            ]
            fields += [
                *merchants.get(row["merchant_id"], [None] * 2),
                row["amount"],
                row.get("currency", "VND"),
            ]
            fields += [
                row["status"],
                row["payment_method"],
                (time_us := row["transaction_time"]) and time_us // 1000,
            ]
            value = slow_avro.frame_message(5, slow_avro.write_optional(*fields))
        if valid:
            yield "processed.enriched_transactions", next(iter(images.values()))[
                "transaction_id"
            ], seq, value
        for sign, row in valid.items():
            if (
                row["transaction_time"]
                and (minute := row["transaction_time"] // 60_000_000) * 60 + 65
                > max_event_time / 10**6
            ):
                total = totals[EPOCH + timedelta(minutes=minute), row["merchant_id"]]
                total[:] = total[0] + sign * row["amount"], total[1] + sign
        max_event_time = max(
            [
                max_event_time,
                *(image["transaction_time"] or 0 for image in images.values()),
            ]
        )
    for (window_start, merchant_id), (revenue, count) in totals.items():
        if count > 0:
            details = *merchants.get(merchant_id, [None] * 2), (
                revenue if abs(revenue) < 10**13 else None
            )
            key, value = make_revenue_message(
                window_start, merchant_id, *details, count
            )
            yield "processed.merchant_revenue_1min", key, None, value


def test_revenue_encoding_is_byte_exact_idempotent_and_requires_registered_schema(
    spark, sample_dir, tmp_path
):
    minute_totals = to_row_counts(
        run_sql(sample_dir, f"SELECT * EXCLUDE window_end FROM {SOURCE_MINUTES}")
    )
    for _ in range(2):
        assert to_row_counts(
            encode_avro_revenue(spark, sample_dir, tmp_path)
        ) == Counter(make_revenue_message(*row) for row in minute_totals)
    with pytest.raises(ValueError, match="no schema 5 for subject revenue-value"):
        encode_avro_revenue(spark, sample_dir, schema_id=5)


def test_serves_upserts_from_all_writer_schemas_and_dead_letters_invalid_messages(
    spark, large_dir, tmp_path
):
    latest_by_key, expected_errors = {}, Counter()
    for message, record in decode_topic(
        large_dir, "avro_enriched_messages", "output_schemas", "enriched-value"
    ):
        key = (message["msg_key"] or b"").decode(errors="ignore")
        if not key or key.encode() != message["msg_key"]:
            expected_errors["bad_key"] += 1
        elif record is None:
            latest_by_key.pop(key, None)
        elif isinstance(record, str):
            expected_errors[record] += 1
        elif (
            None in (record["amount"], time_ms := record["transaction_time"])
            or not 0 <= time_ms <= 253_402_300_799_999
        ):
            expected_errors["bad_field"] += 1
        elif (
            key not in latest_by_key
            or latest_by_key[key]["transaction_time"] <= EPOCH + time_ms * MILLISECOND
        ):
            received_at = message["received_at"].replace(microsecond=0)
            timestamps = {
                "transaction_time": EPOCH + time_ms * MILLISECOND,
                "ingested_at": received_at,
            }
            latest_by_key[key] = {**record, **timestamps, "transaction_id": key}

    served_df = serve_avro_upserts(spark, large_dir, tmp_path)
    assert to_row_counts(served_df) == Counter(
        tuple(map(row.get, served_df.columns)) for row in latest_by_key.values()
    )
    dead_letters = records(
        pq.read_table(
            tmp_path / "avro_serving/tables/routed_dead_letters/data", columns=["error"]
        )
    )
    actual_errors = Counter(
        row["error"].removeprefix("value: ") if "value" in row["error"] else "bad_key"
        for row in dead_letters
    )
    assert actual_errors == expected_errors and len(expected_errors) == 5

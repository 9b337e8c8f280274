"""Tests that verify publisher output using independent parsers."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests import awkward, slow_avro
from tests.comparing import assert_results_equal, records, run_sql, to_row_counts
from tillstream.operators.messages import avro_payment_feed
from tillstream.plans import topics
from tillstream.plans.common_sql import (
    AFTER_COLUMNS,
    DEDUPLICATED_CHANGES,
    SOURCE_MINUTES,
    VALID_PAYMENTS,
    enriched,
    valid,
)
from tillstream.sources.files import read_table
from tillstream.sources.kafka import from_kafka_records, to_kafka_records
from tillstream.sources.registry import load_writer_schemas
from tillstream.storage.table import BatchId
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import await_queries
from tillstream.streaming.serving import (
    DEAD_LETTERS,
    SERVED_PAYMENTS,
    start_serving_ingestion,
)


def millis(time):
    return time and (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def parse_json(text):
    return text and json.loads(text, parse_float=Decimal)


def test_upsert_values_contain_all_non_key_fields(spark, awkward_dir):
    changes_sql = f"{DEDUPLICATED_CHANGES} WHERE {valid('before')} OR {valid('after')}"
    after_images_sql = enriched(
        f"(SELECT seq AS transaction_id, {AFTER_COLUMNS} FROM {DEDUPLICATED_CHANGES} WHERE {valid('after')})"
    )
    values_by_seq = {
        row.pop("transaction_id"): {
            **row,
            "transaction_time": millis(row["transaction_time"]),
        }
        for row in records(run_sql(awkward_dir, f"SELECT * FROM {after_images_sql}"))
    }
    expected = [
        (seq, key, seq not in values_by_seq, values_by_seq.get(seq))
        for seq, key in sorted(
            to_row_counts(
                run_sql(awkward_dir, f"SELECT seq, transaction_id FROM {changes_sql}")
            )
        )
    ]
    messages = sorted(
        to_row_counts(topics.encode_enriched_upserts(spark, awkward_dir)).elements()
    )
    assert [(*metadata, parse_json(value)) for *metadata, value in messages] == expected


def test_revenue_message_values_exclude_key_fields(spark, awkward_dir):
    expected = {}
    for row in records(run_sql(awkward_dir, f"SELECT * FROM {SOURCE_MINUTES}")):
        key = f'{{"window_start":"{row.pop("window_start")}","merchant_id":{json.dumps(row.pop("merchant_id"))}}}'
        expected[key] = {**row, "window_end": millis(row["window_end"])}
    assert any(value["total_revenue"] is None for value in expected.values())

    messages = records(topics.encode_revenue_messages(spark, awkward_dir))
    assert len(messages) == len(expected)
    for message in messages:
        value = expected[message.pop("msg_key")]
        assert parse_json(message.pop("msg_value")) == value
        assert message.items() <= value.items()


def test_avro_upserts_are_byte_exact(spark, awkward_dir):
    expected = Counter(
        (
            key,
            key.encode(),
            slow_avro.frame_message(5, slow_avro.write_optional(*fields, millis(time))),
        )
        for key, *fields, time in to_row_counts(
            run_sql(awkward_dir, f"SELECT * FROM {enriched(VALID_PAYMENTS)}")
        )
    )
    assert to_row_counts(topics.encode_avro_upserts(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    "publisher",
    [
        topics.encode_enriched_upserts,
        topics.encode_avro_upserts,
        topics.encode_revenue_messages,
    ],
)
def test_publisher_rerun_sends_only_new_records(spark, tmp_path, publisher):
    def publish_and_count(*numbers):
        payments = {
            number: awkward.payment(f"p{number}", f"2024-01-05 09:0{number}")
            for number in numbers
        }
        changes = [
            awkward.make_change_event(number, None, row)
            for number, row in payments.items()
        ]
        tables = {
            "source_transactions": list(payments.values()),
            "transaction_changes": changes,
        }
        data_dir = awkward.write_tables(
            tmp_path / "data", {**tables, "customers": [], "merchants": []}
        )
        return publisher(spark, data_dir, tmp_path / "work").count()

    assert [publish_and_count(1, 2), publish_and_count(), publish_and_count(3)] == [
        2,
        2,
        3,
    ]


def test_avro_upserts_are_ingested_into_serving_table_using_registered_schema(
    spark, sample_dir, tmp_path
):
    topics.encode_avro_upserts(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    topic = workspace.topic("enriched_avro", "BINARY")
    topic.publish(
        spark.sql("SELECT 'made-up' AS msg_key, X'00000000050203' AS msg_value")
    )

    feed = avro_payment_feed(
        5,
        load_writer_schemas(
            read_table(spark, sample_dir, "message_schemas"), "enriched-value"
        ),
    )
    table = workspace.keyed_table("served", SERVED_PAYMENTS)
    dlq_table = workspace.table("letters", DEAD_LETTERS)
    await_queries(
        start_serving_ingestion(
            topic.stream(), feed, table, dlq_table, workspace.progress("served")
        )
    )
    expected = run_sql(sample_dir, f"SELECT * FROM {enriched(VALID_PAYMENTS)}")
    assert_results_equal(table.current().select(expected.column_names), expected)
    assert records(dlq_table.read().select("error", "raw_message")) == [
        {"error": "value: bad_body", "raw_message": "00000000050203"}
    ]


def test_publish_is_idempotent_and_offsets_increase_across_batches(spark, tmp_path):
    topic = Workspace(spark, tmp_path).topic("notes")
    assert topic.read().isEmpty()
    for batch_id, value in ((0, "first"), (0, "repeat"), (1, "second")):
        topic.publish(
            spark.sql(f"SELECT 'k' AS msg_key, '{value}' AS msg_value"),
            BatchId("writer", batch_id),
        )
    first, second = sorted(records(topic.read()), key=lambda row: row["msg_value"])
    assert (first["msg_value"], second["msg_value"]) == ("first", "second")
    assert (
        first["msg_partition"] == second["msg_partition"]
        and first["msg_offset"] < second["msg_offset"]
    )


def test_batch_retried_after_crash_reuses_offsets(spark, tmp_path):
    topic = Workspace(spark, tmp_path).topic("notes")

    def publish(batch_id, value):
        topic.publish(
            spark.range(1).selectExpr("'k' AS msg_key", f"{value} AS msg_value"),
            BatchId("writer", batch_id),
        )

    publish(0, "'first'")
    # Simulate a crash after the files are moved into place but before the segment is marked complete.
    (success_marker,) = tmp_path.glob("topics/notes/*/_SUCCESS")
    success_marker.unlink()
    publish(0, "'first'")
    publish(1, "'second'")
    assert to_row_counts(topic.read().select("msg_offset", "msg_value")) == {
        (1, "first"): 2,
        (2, "second"): 1,
    }


def test_converts_kafka_records_to_messages_and_back(spark):
    timestamp = datetime(2024, 1, 5, tzinfo=UTC)
    rows = [
        (b"a", b"old", 0, 1, timestamp),
        (b"a", None, 0, 2, timestamp),
        (b"b", "\u00e9".encode(), 1, 1, timestamp),
    ]
    messages = from_kafka_records(
        spark.createDataFrame(
            rows,
            "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
        ),
        "STRING",
    )
    assert (1, 1, "b", "\u00e9", datetime(2024, 1, 5)) in to_row_counts(messages)
    assert to_row_counts(to_kafka_records(messages, "msg_offset")) == Counter(
        [(b"a", None), (b"b", "\u00e9".encode())]
    )

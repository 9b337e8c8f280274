"""Tests for encoding and decoding framed Avro. The corrupted messages are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests import awkward, slow_avro
from tests.comparing import records, to_row_counts
from tillstream.functions.avro_write import to_framed_avro
from tillstream.operators.avro import decode_framed
from tillstream.plans.ingestion import decode_avro_messages, ingest_avro_changes
from tillstream.sources.registry import WriterSchema
from tillstream.storage.workspace import Workspace
from tillstream.streaming.ingest import AVRO_DEAD_LETTERS


@pytest.fixture(scope="module")
def registry(large_dir):
    return pq.read_table(f"{large_dir}/message_schemas.parquet").to_pylist()


@pytest.fixture(scope="module")
def messages(large_dir):
    """Return the sample messages plus a copy of each value, truncated or with one byte changed, inserted or deleted."""
    rng = random.Random(2)
    rows = pq.read_table(f"{large_dir}/avro_changes.parquet").to_pylist()
    for row in [row for row in rows if row["msg_value"]]:
        value = row["msg_value"]
        index = rng.randrange(len(row["msg_value"]))
        corrupted = (
            value[:index]
            + rng.randbytes(rng.randint(0, 1))
            + value[index + rng.choice([0, 1, 1, 1, 10**6]) :]
        )
        rows.append(
            {**row, "msg_partition": row["msg_partition"] + 100, "msg_value": corrupted}
        )
    return rows


def reference_decode(value, registry):
    """Decode a value into (outcome, registry entry, record). For an unknown schema, the entry holds only its ID."""
    if value is None:
        return "tombstone", {}, {}
    if len(value) < 5 or value[0] != 0:
        return "bad_frame", {}, {}
    schema_id = int.from_bytes(value[1:5])
    for entry in registry:
        if (entry["schema_id"], entry["subject"]) == (schema_id, "transactions-value"):
            try:
                return (
                    "ok",
                    entry,
                    slow_avro.read(value[5:], json.loads(entry["schema_json"])),
                )
            except ValueError:
                return "bad_body", entry, {}
    return "unknown_schema", {"schema_id": schema_id}, {}


def test_decoding_matches_reference_decoder(spark, tmp_path, messages, registry):
    invalid_schemas = [
        {
            "schema_id": 90 + n,
            "subject": "transactions-value",
            "schema_version": 9,
            "schema_json": schema_json,
        }
        for n, schema_json in enumerate(["{", '"long"', '{"type": "record"}', "null"])
    ]
    messages = messages + [
        {
            **messages[0],
            "msg_offset": -n,
            "msg_value": slow_avro.frame_message(90 + n, b"\0"),
        }
        for n in range(4)
    ]
    expected = Counter()
    for message in messages:
        outcome, entry, record = reference_decode(message["msg_value"], registry)
        before, after = record.get("before") or {}, record.get("after") or {}
        position = (message["msg_partition"], message["msg_offset"])
        envelope = (
            entry.get("schema_id"),
            record.get("op"),
            record.get("seq"),
            (after or before).get("transaction_id"),
        )
        image_fields = (
            image.get(name)
            for name in ("status", "amount")
            for image in (before, after)
        )
        expected[*position, outcome, *envelope, *image_fields] += 1
    assert {row[2] for row in expected} == {
        "ok",
        "tombstone",
        "bad_frame",
        "unknown_schema",
        "bad_body",
    }

    data_dir = awkward.write_tables(
        tmp_path,
        {"avro_changes": messages, "message_schemas": registry + invalid_schemas},
    )
    assert to_row_counts(decode_avro_messages(spark, data_dir)) == expected


def test_ingest_keeps_highest_seq_across_restarts(spark, tmp_path, large_dir, registry):
    messages = pq.read_table(f"{large_dir}/avro_changes.parquet").to_pylist()
    latest_by_key = {}
    expected_dead_letters = Counter()
    for message in messages:
        outcome, entry, record = reference_decode(message["msg_value"], registry)
        if outcome == "ok":
            candidate = (
                record["seq"],
                message["msg_offset"],
                message["msg_partition"],
                entry["schema_version"],
                record["after"],
            )
            key = (record["after"] or record["before"])["transaction_id"]
            latest_by_key[key] = max(latest_by_key.get(key, ()), candidate)
        elif outcome != "tombstone":
            expected_dead_letters[
                message["msg_partition"],
                message["msg_offset"],
                outcome,
                message["msg_value"],
            ] += 1
    expected = {}
    for key, (seq, _, _, version, image) in latest_by_key.items():
        if image:
            timestamps = {
                name: image[name]
                and datetime(1970, 1, 1) + timedelta(microseconds=image[name])
                for name in ("transaction_time", "updated_at")
            }
            expected[key] = {
                "currency": "VND",
                "memo": None,
                **image,
                **timestamps,
                "seq": seq,
                "schema_version": version,
            }

    random.Random(4).shuffle(messages)
    for batch in (
        {"avro_changes": messages[::2], "message_schemas": registry},
        {"avro_changes": messages[1::2]},
    ):
        current_df = ingest_avro_changes(
            spark, awkward.write_tables(tmp_path / "data", batch), tmp_path / "work"
        )
    assert {row["transaction_id"]: row for row in records(current_df)} == expected
    dead_letters_df = (
        Workspace(spark, tmp_path / "work")
        .table("avro_dead_letters", AVRO_DEAD_LETTERS)
        .read()
    )
    assert (
        to_row_counts(
            dead_letters_df.select("msg_partition", "msg_offset", "reason", "msg_value")
        )
        == expected_dead_letters
    )


def test_skips_fields_added_by_newer_writer_schema(spark):
    field_types = {
        "flag": "boolean",
        "rate": "double",
        "blob": "bytes",
        "tier": {"type": "enum", "name": "shop.Tier", "symbols": ["A", "B"]},
        "next_tier": "shop.Tier",
        "digest": {"type": "fixed", "name": "Digest", "size": 3},
        "tags": {"type": "array", "items": "string"},
        "counts": {"type": "map", "values": ["null", "int"]},
        "id": "int",
    }
    writer_schema = {
        "type": "record",
        "name": "Row",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in field_types.items()
        ],
    }

    def encode_message(tier, *tags):
        prefix = (
            b"\1"
            + bytes(8)
            + slow_avro.write(b"\xff")
            + slow_avro.write(tier)
            + slow_avro.write(0)
            + b"abc"
        )
        return slow_avro.frame_message(
            1, prefix + b"".join(map(slow_avro.write, [*tags, 1, "k", 1, 5, 0, 42]))
        )

    values = [
        encode_message(1, 0),
        encode_message(0, 2, "a", "b", -1, 2, "c", 0),
        encode_message(2, 0),
        encode_message(0, 2**60, "a", 0),
    ]
    decoded_df = decode_framed(
        spark.createDataFrame(zip(values), "msg_value BINARY"),
        {1: WriterSchema(1, writer_schema)},
        "id BIGINT",
    )
    record_by_value = {row["msg_value"]: row["record"] for row in records(decoded_df)}
    assert [record_by_value[value] for value in values] == [
        {"id": 42},
        {"id": 42},
        None,
        None,
    ]


def test_encoding_is_byte_exact_at_every_size_boundary(spark):
    boundary_values = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ] + [2**63 - 1, -(2**63)]
    rows = [
        (
            n,
            Decimal(n).scaleb(-2) if abs(n) < 10**15 else None,
            "\u00e9" * n if 0 <= n < 10**4 else None,
        )
        for n in boundary_values
    ]
    schema = "number BIGINT, amount DECIMAL(15,2), text STRING"
    df = spark.createDataFrame(rows + [(None, None, None)], schema)
    for *values, message in to_row_counts(
        df.withColumn("message", to_framed_avro(StructType.fromDDL(schema), 2**32 - 2))
    ):
        assert message == slow_avro.frame_message(
            2**32 - 2, slow_avro.write_optional(*values)
        )

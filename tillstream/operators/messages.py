"""Encode and decode the two Kafka feeds that connect stream processing to the serving tables.

Key fields are stored only in the message key, so decoding reads both key and value.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payments import AMOUNT_TYPE
from tillstream.functions.strict_json import (
    TIMESTAMP_TEXT,
    INTEGER,
    TEXT,
    Field,
    epoch_millis,
    money,
    parse_object,
    write_object,
)
from tillstream.functions.times import SECOND, floor_timestamp
from tillstream.operators.avro import ENRICHED_SUBJECT, REVENUE_SUBJECT, AvroValueFormat
from tillstream.operators.revenue import WINDOW_KEY
from tillstream.operators.versions import (
    DELETED_COLUMN,
    HighestRankSinceDelete,
    LastWriteWins,
    get_latest_records,
)
from tillstream.schemas import (
    ENRICHED_PAYMENT_SCHEMA,
    REVENUE_MINUTE_SCHEMA,
    drop_ddl_columns,
)
from tillstream.sources.registry import WriterSchema

MESSAGE_ORDER = ("msg_offset", "msg_partition")


@dataclass(frozen=True)
class PlainKey:
    """A message key that encodes a single column as plain text."""

    name: str
    may_be_empty: bool = False

    def encode(self) -> Column:
        return F.col(self.name)

    def decode(self, messages: DataFrame) -> DataFrame:
        is_missing = (
            "msg_key IS NULL"
            if self.may_be_empty
            else "msg_key IS NULL OR length(msg_key) = 0"
        )
        error = f"CASE WHEN {is_missing} THEN 'missing' WHEN NOT is_valid_utf8(string(msg_key)) THEN 'not UTF-8' END"
        return messages.selectExpr(
            "*", f"string(msg_key) AS {self.name}", f"{error} AS key_error"
        )


@dataclass(frozen=True)
class JsonKey:
    """A message key that encodes multiple columns as a JSON object."""

    fields: tuple[Field, ...]

    def encode(self) -> Column:
        return write_object(self.fields)

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_object(messages, "msg_key", self.fields, "key_error")


@dataclass(frozen=True)
class JsonValue:
    fields: tuple[Field, ...]

    def encode(self) -> Column:
        return write_object(self.fields)

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_object(messages, "msg_value", self.fields, "value_error")


@dataclass(frozen=True)
class Feed:
    """A topic's key and value formats, with the source table and topic names recorded on its dead letters."""

    source_table: str
    topic: str
    key: PlainKey | JsonKey
    value: JsonValue | AvroValueFormat


PAYMENT_FEED = Feed(
    source_table="kafka_enriched_transactions",
    topic="processed.enriched_transactions",
    key=PlainKey("transaction_id"),
    value=JsonValue(
        (
            Field("customer_id", INTEGER),
            Field("customer_name", TEXT),
            Field("customer_city", TEXT),
            Field("merchant_id", INTEGER),
            Field("merchant_name", TEXT),
            Field("merchant_category", TEXT),
            Field("amount", money(AMOUNT_TYPE), required=True),
            Field("currency", TEXT),
            Field("status", TEXT),
            Field("payment_method", TEXT),
            Field("transaction_time", epoch_millis(), required=True),
        )
    ),
)
REVENUE_FEED = Feed(
    source_table="kafka_merchant_revenue_1min",
    topic="processed.merchant_revenue_1min",
    key=JsonKey(
        (
            Field("window_start", TIMESTAMP_TEXT, required=True),
            Field("merchant_id", INTEGER),
        )
    ),
    value=JsonValue(
        (
            Field("window_end", epoch_millis(), required=True),
            Field("merchant_name", TEXT),
            Field("merchant_category", TEXT),
            Field("total_revenue", money(AMOUNT_TYPE), required=True),
            Field("transaction_count", INTEGER, required=True),
        )
    ),
)
FEED_BY_TABLE = {"enriched_messages": PAYMENT_FEED, "revenue_messages": REVENUE_FEED}

# Settlement doesn't change `transaction_time`, so versions often tie on it. The later message breaks the tie.
PAYMENT_MERGE_RULE = HighestRankSinceDelete(
    ("transaction_id",), MESSAGE_ORDER, rank="transaction_time"
)
WINDOW_MERGE_RULE = LastWriteWins(WINDOW_KEY, ("ingested_at", *MESSAGE_ORDER))


def avro_payment_feed(
    schema_id: int,
    schemas: Mapping[int, WriterSchema] | None = None,
    required: tuple[str, ...] = (),
) -> Feed:
    """Build the payment feed with framed Avro values, written with `schema_id` and read with any of `schemas`."""
    value_ddl = drop_ddl_columns(ENRICHED_PAYMENT_SCHEMA, "transaction_id")
    return replace(
        PAYMENT_FEED,
        value=AvroValueFormat(
            ENRICHED_SUBJECT, value_ddl, schema_id, schemas, required
        ),
    )


def avro_revenue_feed(
    schema_id: int, schemas: Mapping[int, WriterSchema] | None = None
) -> Feed:
    """Build the revenue feed with a JSON key and framed Avro values."""
    value_ddl = drop_ddl_columns(REVENUE_MINUTE_SCHEMA, *WINDOW_KEY)
    return replace(
        REVENUE_FEED,
        value=AvroValueFormat(REVENUE_SUBJECT, value_ddl, schema_id, schemas),
    )


def with_registered_schema(feed: Feed, registry: DataFrame) -> Feed:
    """Return the Avro feed with its writer schema looked up in `registry`. Fails if its schema id is missing."""
    return replace(feed, value=feed.value.for_writing(registry))


def encode_messages(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Encode rows as `msg_key` and `msg_value`, plus `extra_cols`. Rows marked `is_deleted` become tombstones."""
    value = feed.value.encode()
    if DELETED_COLUMN in df.columns:
        value = F.when(~F.col(DELETED_COLUMN), value)
    return df.select(
        feed.key.encode().alias("msg_key"), value.alias("msg_value"), *extra_cols
    )


def decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns to a batch or stream of messages, without failing on malformed input.

    A malformed message has a `fault`, 'bad_key' or 'bad_value', and an `error` that describes it. `is_deleted`
    marks a null value, and `ingested_at` is `received_at` truncated to seconds.
    """
    decoded = feed.value.decode(feed.key.decode(messages))
    value_error = "if(msg_value IS NULL, NULL, value_error)"
    metadata_cols = {
        "fault": F.expr(
            f"coalesce(nvl2(key_error, 'bad_key', NULL), nvl2({value_error}, 'bad_value', NULL))"
        ),
        "error": F.expr(f"coalesce('key: ' || key_error, 'value: ' || {value_error})"),
        DELETED_COLUMN: F.isnull("msg_value"),
        "ingested_at": floor_timestamp("received_at", SECOND),
    }
    return decoded.withColumns(metadata_cols).drop("key_error", "value_error")


def drop_raw_payload(decoded: DataFrame) -> DataFrame:
    """Drop the raw key, and null out the raw value unless it is needed for a dead letter."""
    return decoded.withColumn("msg_value", F.expr("nvl2(fault, msg_value, NULL)")).drop(
        "msg_key"
    )


def filter_well_formed(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded rows and tombstones, with their partitions and offsets."""
    return decoded.where("fault IS NULL").drop(
        "msg_key", "msg_value", "received_at", "fault", "error"
    )


def filter_upserts(decoded: DataFrame) -> DataFrame:
    """Return the rows from `filter_well_formed`, excluding tombstones."""
    return (
        filter_well_formed(decoded).where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
    )


def get_latest_transactions(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the id, time and `fields` of each payment's current version in the enriched topic."""
    versions = filter_well_formed(decode_messages(messages, PAYMENT_FEED))
    return PAYMENT_MERGE_RULE.resolve(
        versions.select(
            "transaction_id",
            "transaction_time",
            *fields,
            *MESSAGE_ORDER,
            DELETED_COLUMN,
        )
    )


def get_latest_revenue(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the key and `fields` of each window's latest version in the revenue topic."""
    versions = filter_upserts(decode_messages(messages, REVENUE_FEED))
    return WINDOW_MERGE_RULE.resolve(
        versions.select(*WINDOW_KEY, *fields, *WINDOW_MERGE_RULE.order)
    )


def compact_messages(messages: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest raw message per key with its offset, omitting keys whose latest message is a tombstone."""
    latest = get_latest_records(
        messages.where("msg_key IS NOT NULL"),
        ["msg_key"],
        [*MESSAGE_ORDER, *tie_breakers],
    )
    return latest.where("msg_value IS NOT NULL")

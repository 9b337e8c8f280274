"""Consumers that ingest topics into serving tables and route malformed messages to a dead-letter table."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.dead_letters import dead_letters, union_dead_letters
from tillstream.operators.messages import (
    PAYMENT_MERGE_RULE,
    WINDOW_MERGE_RULE,
    Feed,
    decode_messages,
    filter_upserts,
    filter_well_formed,
    drop_raw_payload,
)
from tillstream.operators.revenue import WINDOW_KEY
from tillstream.schemas import ENRICHED_PAYMENT_SCHEMA, REVENUE_MINUTE_SCHEMA
from tillstream.scratch import cached
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month
from tillstream.storage.table import BatchId, Table
from tillstream.streaming.runner import start_foreach_batch

INGESTION_METADATA_SCHEMA = (
    "ingested_at TIMESTAMP, msg_partition BIGINT, msg_offset BIGINT"
)

SERVED_PAYMENTS = KeyedLayout(
    f"{ENRICHED_PAYMENT_SCHEMA}, {INGESTION_METADATA_SCHEMA}, is_deleted BOOLEAN",
    by_month("transaction_time"),
    sort_by=("transaction_id",),
    rule=PAYMENT_MERGE_RULE,
)
SERVED_REVENUE = KeyedLayout(
    f"{REVENUE_MINUTE_SCHEMA}, {INGESTION_METADATA_SCHEMA}",
    by_month("window_start"),
    sort_by=WINDOW_KEY,
    rule=WINDOW_MERGE_RULE,
)
DEAD_LETTERS = Layout(
    "ingested_at TIMESTAMP, source_table STRING, topic STRING, msg_partition BIGINT, msg_offset BIGINT, "
    "fault STRING, error STRING, raw_message STRING",
    by_month("ingested_at"),
    sort_by=("source_table", "ingested_at"),
)


def start_serving_ingestion(
    messages: DataFrame,
    feed: Feed,
    target: KeyedTable,
    dead_letter_table: Table,
    checkpoint_path: str,
    load_registry: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert well-formed messages into `target` and append malformed ones to `dead_letter_table`.

    Tombstones are ignored if the target does not support deletes. For Avro feeds, `load_registry` reloads the schema
    registry on every batch, so a new writer schema does not require a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        resolved_feed = (
            replace(feed, value=feed.value.for_reading(load_registry(), batch_df))
            if load_registry
            else feed
        )
        with cached(
            drop_raw_payload(decode_messages(batch_df, resolved_feed))
        ) as decoded:
            dead_letter_table.append(dead_letters(decoded, feed), batch_id)
            target.upsert(
                (
                    filter_well_formed(decoded)
                    if target.layout.has_deletes
                    else filter_upserts(decoded)
                ),
                batch_id,
            )

    return start_foreach_batch(messages, process_batch, checkpoint_path)


def start_dead_letter_routing(
    topics: Mapping[Feed, DataFrame], dead_letter_table: Table, checkpoint_path: str
) -> StreamingQuery:
    """Route malformed messages from multiple topics to a single dead-letter table."""
    malformed = union_dead_letters(
        dead_letters(decode_messages(messages, feed), feed)
        for feed, messages in topics.items()
    )
    return start_foreach_batch(malformed, dead_letter_table.append, checkpoint_path)

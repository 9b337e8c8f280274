"""End-to-end pipeline from payment changes to the serving tables: three queries connected only by two topics.

    changes --> publisher --+--> payment topic --> consumer --> payment table
                            +--> revenue topic --> consumer --> revenue table

Each query has its own checkpoint, so it can stop and resume independently.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import AMOUNT_TYPE, TOTAL_TYPE
from tillstream.functions.strict_json import JsonType, epoch_millis, money
from tillstream.operators.messages import (
    PAYMENT_FEED,
    REVENUE_FEED,
    Feed,
    JsonValue,
    PlainKey,
    encode_messages,
)
from tillstream.operators.revenue import WINDOW_KEY
from tillstream.operators.versions import LastWriteWins
from tillstream.schemas import REVENUE_MINUTE_SCHEMA
from tillstream.sources.files import DimensionLookup
from tillstream.sources.kafka import KafkaTopic
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.table import BatchId
from tillstream.storage.topic import Topic
from tillstream.storage.workspace import Workspace
from tillstream.streaming.bookkeeping import LEDGER, LedgerProcessor
from tillstream.streaming.revenue import RUNNING_TOTALS
from tillstream.streaming.serving import (
    DEAD_LETTERS,
    INGESTION_METADATA_SCHEMA,
    SERVED_PAYMENTS,
    SERVED_REVENUE,
    start_serving_ingestion,
)


def _widen_field_types(feed: Feed, **types: JsonType) -> Feed:
    fields = tuple(
        replace(field, type=types.get(field.name, field.type))
        for field in feed.value.fields
    )
    return replace(feed, value=JsonValue(fields))


# The pipeline consumes only its own messages, so these feeds relax the limits meant for external producers:
# any value the source table can hold is accepted, and totals keep their full precision.
_FULL_RANGE_TIMESTAMP = epoch_millis(-(2**63 // 1000), 2**63 // 1000)
LOSSLESS_PAYMENT_FEED = replace(
    _widen_field_types(PAYMENT_FEED, transaction_time=_FULL_RANGE_TIMESTAMP),
    key=PlainKey("transaction_id", may_be_empty=True),
)
LOSSLESS_REVENUE_FEED = _widen_field_types(
    REVENUE_FEED, window_end=_FULL_RANGE_TIMESTAMP, total_revenue=money(TOTAL_TYPE)
)

# The publisher never emits stale updates, so the highest offset for each key always wins.
PIPELINE_PAYMENTS = replace(
    SERVED_PAYMENTS, rule=LastWriteWins(("transaction_id",), ("msg_offset",))
)
PIPELINE_REVENUE = replace(
    SERVED_REVENUE,
    columns=f"{REVENUE_MINUTE_SCHEMA.replace(AMOUNT_TYPE, TOTAL_TYPE)}, {INGESTION_METADATA_SCHEMA}, is_deleted BOOLEAN",
    rule=LastWriteWins(WINDOW_KEY, ("msg_offset",)),
)


@dataclass(frozen=True)
class Channel:
    """A topic, its message format and, for Avro, its schema registry."""

    topic: Topic | KafkaTopic
    feed: Feed
    registry: Callable[[], DataFrame] | None = None

    def send(self, df: DataFrame, batch_id: BatchId, offset: str | None = None) -> None:
        """Publish `df`, ordered within each key by the `offset` column. Without `offset`, keys must be unique."""
        self.topic.publish(
            encode_messages(df, self.feed, *filter(None, [offset])), batch_id, offset
        )


class ServingPipeline:
    """Materializes the latest state of each valid, timestamped payment in `payments` and exact totals in `revenue`."""

    def __init__(
        self,
        workspace: Workspace,
        lookup: DimensionLookup,
        payment_channel: Channel,
        revenue_channel: Channel,
    ):
        self.workspace = workspace
        self.payment_channel = payment_channel
        self.revenue_channel = revenue_channel
        state_tables = workspace.keyed_table("ledger", LEDGER), workspace.keyed_table(
            "totals", RUNNING_TOTALS
        )
        self.publisher = LedgerProcessor(
            *state_tables, lookup, payment_channel.send, revenue_channel.send
        )
        self.payments = workspace.keyed_table(
            "enriched_transactions", PIPELINE_PAYMENTS
        )
        self.revenue = workspace.keyed_table("merchant_revenue", PIPELINE_REVENUE)

    def start_publisher(self, changes: DataFrame) -> StreamingQuery:
        return self.publisher.start(changes, self.workspace.progress("publisher"))

    def start_consumers(self) -> list[StreamingQuery]:
        return [
            self._start_consumer("payment", self.payment_channel, self.payments),
            self._start_consumer("revenue", self.revenue_channel, self.revenue),
        ]

    def _start_consumer(
        self, name: str, channel: Channel, table: KeyedTable
    ) -> StreamingQuery:
        dead_letter_table = self.workspace.table(f"{name}_dead_letters", DEAD_LETTERS)
        checkpoint_path = self.workspace.progress(f"{name}_consumer")
        return start_serving_ingestion(
            channel.topic.stream(),
            channel.feed,
            table,
            dead_letter_table,
            checkpoint_path,
            channel.registry,
        )

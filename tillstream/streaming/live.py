"""The live serving system's tables, with their streaming ingestion, retention and compaction."""

from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import TOTAL_TYPE
from tillstream.operators.dead_letters import dead_letters, union_dead_letters
from tillstream.operators.messages import (
    MESSAGE_ORDER,
    PAYMENT_FEED,
    REVENUE_FEED,
    compact_messages,
    decode_messages,
    filter_upserts,
    filter_well_formed,
    drop_raw_payload,
)
from tillstream.schemas import topic_schema
from tillstream.scratch import cached
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout, by_month
from tillstream.storage.maintenance import delete_expired_rows
from tillstream.storage.table import ROW_TAG_COLUMN, BatchId, Table
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import start_foreach_batch
from tillstream.streaming.serving import DEAD_LETTERS, SERVED_PAYMENTS, SERVED_REVENUE

MONTHLY_TOPIC = Layout(
    topic_schema("STRING"),
    by_month("received_at"),
    sort_by=("msg_partition", "msg_offset"),
)
TOPIC_RETENTION = timedelta(days=7)
DEAD_LETTER_RETENTION = timedelta(days=30)


@dataclass(frozen=True)
class LiveStores:
    enriched_topic: Table
    revenue_topic: Table
    payments: KeyedTable
    revenue: KeyedTable
    dead_letters: Table

    @classmethod
    def of(cls, workspace: Workspace) -> Self:
        """Open the stores, using the same serving and dead-letter table names as the single-feed jobs."""
        return cls(
            workspace.table("enriched_topic", MONTHLY_TOPIC),
            workspace.table("revenue_topic", MONTHLY_TOPIC),
            workspace.keyed_table("served_payments", SERVED_PAYMENTS),
            workspace.keyed_table("served_revenue", SERVED_REVENUE),
            workspace.table("routed_dead_letters", DEAD_LETTERS),
        )

    def start(
        self, enriched: DataFrame, revenue: DataFrame, checkpoint_path: str
    ) -> StreamingQuery:
        """Store and serve both topics in one query, so the dead-letter table has a single writer."""
        messages = enriched.withColumn("is_payment", F.lit(True)).union(
            revenue.withColumn("is_payment", F.lit(False))
        )
        return start_foreach_batch(messages, self._store, checkpoint_path)

    def _store(self, messages: DataFrame, batch_id: BatchId) -> None:
        enriched = messages.where("is_payment")
        revenue = messages.where("NOT is_payment")
        # Micro-batch filters aren't pushed down to the sources, so without caching each feed would fetch both topics.
        with (
            cached(messages),
            cached(
                drop_raw_payload(decode_messages(enriched, PAYMENT_FEED))
            ) as payments,
            cached(
                drop_raw_payload(decode_messages(revenue, REVENUE_FEED))
            ) as revenue_windows,
        ):
            self.enriched_topic.append(enriched, batch_id)
            self.revenue_topic.append(revenue, batch_id)
            dead_letter_dfs = dead_letters(payments, PAYMENT_FEED), dead_letters(
                revenue_windows, REVENUE_FEED
            )
            self.dead_letters.append(union_dead_letters(dead_letter_dfs), batch_id)
            self.payments.upsert(filter_well_formed(payments), batch_id)
            self.revenue.upsert(filter_upserts(revenue_windows), batch_id)

    def maintain(
        self,
        now: datetime,
        topic_retention: timedelta = TOPIC_RETENTION,
        dead_letter_retention: timedelta = DEAD_LETTER_RETENTION,
    ) -> None:
        """Expire and compact data. Run only with streams stopped; each store commits once and served data is unchanged."""
        delete_expired_rows(
            self.revenue_topic,
            F.col("received_at") < now - topic_retention,
            cutoff=now - topic_retention,
        )
        delete_expired_rows(
            self.dead_letters,
            F.col("ingested_at") <= now - dead_letter_retention,
            cutoff=now - dead_letter_retention,
        )
        # Compaction only checks whether a value is null, so truncate the values to keep them out of the shuffle.
        message_metadata = self.enriched_topic.read_tagged().withColumn(
            "msg_value", F.expr("left(msg_value, 0)")
        )
        self.enriched_topic.retain(
            compact_messages(message_metadata.drop("received_at"), ROW_TAG_COLUMN),
            MESSAGE_ORDER,
        )
        self.enriched_topic.purge()
        for table in (self.payments, self.revenue):
            table.consolidate()
            table.purge()

    def inventory(self) -> DataFrame:
        """Return row counts and total amounts per `store` and month, including old versions but not delete markers."""
        amount_columns = {"payments": "amount", "revenue": "total_revenue"}
        store_dfs = []
        for store in (field.name for field in fields(self)):
            df = (
                getattr(self, store)
                .read()
                .where("NOT is_deleted" if store == "payments" else "true")
            )
            store_dfs.append(
                df.selectExpr(
                    f"'{store}' AS store",
                    "month_key",
                    f"{amount_columns.get(store, 'NULL')} AS money",
                )
            )
        grouped = reduce(DataFrame.union, store_dfs).groupBy("store", "month_key")
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.sum("money").cast(TOTAL_TYPE).alias("total_amount"),
        )

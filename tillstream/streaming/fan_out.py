"""The main streaming job: reads the change stream once to produce enriched payments and per-minute revenue."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import is_valid
from tillstream.operators.changes import deduplicate_changes
from tillstream.operators.messages import MESSAGE_ORDER
from tillstream.schemas import TRANSACTIONS
from tillstream.scratch import cached
from tillstream.session import build_session
from tillstream.sources.files import DimensionLookup, make_file_lookup, stream_table
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.table import BatchId, Table
from tillstream.storage.workspace import Workspace
from tillstream.streaming.chain import Channel
from tillstream.streaming.enrichment import (
    ENRICHED_UPSERTS,
    enrich_batch,
    upsert_enriched,
)
from tillstream.streaming.reorder import MAX_REORDER_DELAY, ReorderBuffer
from tillstream.streaming.revenue import (
    OPEN_WINDOWS,
    REVENUE_CHANGES_SCHEMA,
    REVENUE_MINUTES,
    MinuteRevenueAggregator,
    OrderedRevenueAggregator,
    project_for_revenue,
)
from tillstream.streaming.runner import (
    TRIGGER_SETTING,
    start_stateful_foreach_batch,
    await_queries,
)


@dataclass(frozen=True)
class FanOutSettings:
    """Input, output and checkpoint locations for the job. All are required."""

    data_dir: str
    enriched_table: str
    revenue_table: str
    progress: str

    def __post_init__(self) -> None:
        missing = [
            field.name for field in fields(self) if not getattr(self, field.name)
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Self:
        """Load settings from environment variables such as TILLSTREAM_DATA_DIR."""
        return cls(
            **{
                field.name: environment.get(f"TILLSTREAM_{field.name.upper()}", "")
                for field in fields(cls)
            }
        )


def _project_changes(changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each change's revenue columns, its key and its after-image as `payment` (null if invalid)."""
    payment = F.when(is_valid("after"), F.col("after")).alias("payment")
    return project_for_revenue(
        changes, F.col("transaction_id"), payment, *map(F.expr, extra_exprs)
    )


class TableFanOut:
    """Writes two tables. A shared checkpoint and idempotent batch writes keep them in sync across restarts.

    Payments are upserted as changes arrive. Revenue is aggregated only after changes are restored to log order.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: FanOutSettings,
        lookup: DimensionLookup | None = None,
        reordering: timedelta = MAX_REORDER_DELAY,
    ):
        self.spark, self.settings = spark, settings
        self.lookup = lookup or make_file_lookup(spark, settings.data_dir)
        self.enriched = KeyedTable(spark, settings.enriched_table, ENRICHED_UPSERTS)
        self.minutes = Table(spark, settings.revenue_table, REVENUE_MINUTES)
        self.revenue = OrderedRevenueAggregator(
            Workspace(spark, settings.progress),
            self.minutes.append,
            self.lookup,
            reordering,
        )

    def start(self, changes: DataFrame | None = None) -> StreamingQuery:
        """Start the query on `changes`, which defaults to the payment change log in the data directory."""
        if changes is None:
            changes = stream_table(
                self.spark, self.settings.data_dir, "transaction_changes"
            )
        return start_stateful_foreach_batch(
            deduplicate_changes(_project_changes(changes)),
            self._apply,
            f"{self.settings.progress}/stream",
            "append",
        )

    def _apply(self, changes: DataFrame, batch_id: BatchId) -> None:
        images = changes.selectExpr("transaction_id", "seq", "payment AS after")
        upsert_enriched(self.enriched, self.lookup, images, batch_id)
        self.revenue.buffer.land(changes, batch_id)


class TopicFanOut:
    """Publishes to two topics: one message per change to a valid payment, in log order, and one per closed window.

    The input is decoded messages, which are deduplicated by seq, keeping the lowest offset, then partition.
    """

    _COLUMNS = (
        f"{REVENUE_CHANGES_SCHEMA}, transaction_id STRING, payment {TRANSACTIONS.image}, was_valid BOOLEAN, "
        "position STRUCT<msg_offset BIGINT, msg_partition BIGINT>"
    )

    def __init__(
        self,
        state: Workspace,
        lookup: DimensionLookup,
        payments: Channel,
        revenue: Channel,
        reordering: timedelta,
    ):
        self.state = state
        self.lookup = lookup
        self.payments = payments
        self.minutes = MinuteRevenueAggregator(
            revenue.send, state.table("open_windows", OPEN_WINDOWS), lookup
        )
        self.buffer = ReorderBuffer(state, self._COLUMNS, self._publish, reordering)

    def start(self, changes: DataFrame) -> StreamingQuery:
        position_expr = f"struct({', '.join(MESSAGE_ORDER)}) AS position"
        messages = _project_changes(
            changes.withColumn("was_valid", is_valid("before")),
            "was_valid",
            position_expr,
        )
        earliest_positions = messages.groupBy("seq").agg(
            F.min("position").alias("earliest")
        )

        def buffer_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            positions_to_keep = batch_df.where("earliest IS NOT NULL").selectExpr(
                "seq", "earliest AS position"
            )
            self.buffer.land(
                batch_df.join(positions_to_keep, ["seq", "position"], "left_semi"),
                batch_id,
            )

        stream = messages.unionByName(earliest_positions, allowMissingColumns=True)
        return start_stateful_foreach_batch(
            stream, buffer_batch, self.state.progress("publisher")
        )

    def catch_up(self, end_of_input: bool = False) -> None:
        """After the stream has stopped, flush the buffered changes that are due, or everything if `end_of_input`."""
        self.buffer.release(end_of_input)
        if end_of_input:
            self.minutes.finish()

    def _publish(self, released_changes: DataFrame, batch_id: BatchId) -> None:
        deduplicated = (
            released_changes.groupBy("seq")
            .agg(F.min_by(F.struct("*"), "position").alias("first"))
            .select("first.*")
        )
        with cached(deduplicated) as changes:
            images = changes.where("was_valid OR payment IS NOT NULL")
            images = images.selectExpr("transaction_id", "seq", "payment AS after")
            self.payments.send(
                enrich_batch(images, self.lookup), batch_id, offset="seq"
            )
            self.minutes.apply(changes, batch_id)


def main() -> None:
    """Run the job as a service configured by environment variables, with a ten-second trigger interval."""
    settings = FanOutSettings.from_environment(os.environ)
    reorder_seconds = float(
        os.environ.get(
            "TILLSTREAM_REORDERING_SECONDS", MAX_REORDER_DELAY.total_seconds()
        )
    )
    spark = build_session(
        "tillstream fan-out", settings={TRIGGER_SETTING: "10 seconds"}
    )
    await_queries(
        TableFanOut(
            spark, settings, reordering=timedelta(seconds=reorder_seconds)
        ).start()
    )


if __name__ == "__main__":
    main()

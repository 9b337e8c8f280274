"""Aggregate the change stream into revenue per merchant and minute, with three late-data policies.

`MinuteRevenueAggregator` drops late changes using an exact per-change event clock, `start_watermarked_revenue`
drops them using Spark's per-batch watermark, and `start_running_revenue` never drops them.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import AMOUNT_TYPE, TOTAL_TYPE, is_valid, total
from tillstream.functions.times import DAY, event_time, micros
from tillstream.operators.changes import deduplicate_changes, explode_signed_images
from tillstream.operators.revenue import (
    ALLOWED_LATENESS,
    WINDOW_KEY,
    WINDOW_TOTALS_SCHEMA,
    is_window_closed,
    to_revenue_changes,
    compute_revenue_deltas,
    build_revenue_output,
    to_signed_deltas,
    aggregate_window_totals,
    with_event_clock,
)
from tillstream.operators.versions import LastWriteWins
from tillstream.schemas import MERCHANTS, REVENUE_MINUTE_SCHEMA, TRANSACTIONS
from tillstream.scratch import cached
from tillstream.sources.files import DimensionLookup, stream_files
from tillstream.storage.folders import Folder
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month
from tillstream.storage.table import BatchId, Table
from tillstream.storage.workspace import Workspace
from tillstream.streaming.reorder import ReorderBuffer
from tillstream.streaming.runner import BatchHandler, start_stateful_foreach_batch

REVENUE_MINUTES = Layout(
    REVENUE_MINUTE_SCHEMA, by_month("window_start"), sort_by=WINDOW_KEY
)
OPEN_WINDOWS = Layout(WINDOW_TOTALS_SCHEMA)
RUNNING_TOTALS = KeyedLayout(
    f"{WINDOW_TOTALS_SCHEMA}, revision BIGINT, is_deleted BOOLEAN",
    by_month("window_start"),
    sort_by=WINDOW_KEY,
    rule=LastWriteWins(WINDOW_KEY, ("revision",)),
)
# Running totals enriched with merchant attributes for serving.
ENRICHED_TOTALS = replace(
    RUNNING_TOTALS,
    columns=f"{REVENUE_MINUTE_SCHEMA.replace(AMOUNT_TYPE, TOTAL_TYPE)}, revision BIGINT, is_deleted BOOLEAN",
)

_CONTRIBUTION_TYPE = (
    f"STRUCT<window_start TIMESTAMP, merchant_id BIGINT, amount {AMOUNT_TYPE}>"
)
# Output schema of `project_for_revenue`.
REVENUE_CHANGES_SCHEMA = f"seq BIGINT, before {_CONTRIBUTION_TYPE}, after {_CONTRIBUTION_TYPE}, latest_time BIGINT, committed_at TIMESTAMP"
_END_OF_INPUT = BatchId("end-of-input")


def project_for_revenue(changes: DataFrame, *extra_columns: Column) -> DataFrame:
    return to_revenue_changes(changes, F.col("committed_at"), *extra_columns)


@dataclass(frozen=True)
class MinuteRevenueAggregator:
    """Passes each one-minute window to `emit` once, when the event clock is `lateness` past the window's end.

    Changes must arrive in ascending seq ranges, as released by a `ReorderBuffer`; order within a range is irrelevant.
    The result does not depend on the range boundaries. The only state is the event clock and the open windows.
    """

    emit: BatchHandler
    open_windows: Table
    lookup: DimensionLookup
    lateness: timedelta = ALLOWED_LATENESS

    def apply(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Process the next range of changes, which must match `REVENUE_CHANGES_SCHEMA`."""
        if self.open_windows.has(batch_id):
            return
        prev_clock = self.open_windows.notes().get("clock")
        clock = changes.agg(
            F.greatest(F.max("latest_time"), F.lit(prev_clock))
        ).first()[0]
        deltas = to_signed_deltas(
            with_event_clock(
                changes.select("seq", "before", "after", "latest_time"), prev_clock
            ),
            "clock",
        )
        on_time_deltas = deltas.where(~is_window_closed("clock", self.lateness)).drop(
            "clock"
        )
        with cached(
            aggregate_window_totals(
                on_time_deltas.unionByName(self.open_windows.read())
            )
        ) as totals:
            is_closed = is_window_closed(clock, self.lateness)
            # Update the state last, so a range retried after a crash starts from the same state.
            self._emit(totals.where(is_closed), batch_id)
            self.open_windows.replace(
                totals.where(~is_closed), batch=batch_id, notes={"clock": clock}
            )

    def finish(self) -> None:
        """Flush the remaining open windows at the end of the input."""
        self._emit(self.open_windows.read(), _END_OF_INPUT)

    def _emit(self, totals: DataFrame, batch_id: BatchId) -> None:
        self.emit(
            build_revenue_output(totals, self.lookup(MERCHANTS, totals)), batch_id
        )


class OrderedRevenueAggregator:
    """Deduplicates out-of-order changes and feeds them through a `ReorderBuffer` to a `MinuteRevenueAggregator`."""

    def __init__(
        self,
        workspace: Workspace,
        emit: BatchHandler,
        lookup: DimensionLookup,
        max_delay: timedelta,
    ):
        self.minutes = MinuteRevenueAggregator(
            emit, workspace.table("open_windows", OPEN_WINDOWS), lookup
        )
        self.buffer = ReorderBuffer(
            workspace, REVENUE_CHANGES_SCHEMA, self.minutes.apply, max_delay
        )

    def start(self, changes: DataFrame, checkpoint_path: str) -> StreamingQuery:
        return start_stateful_foreach_batch(
            deduplicate_changes(project_for_revenue(changes)),
            self.buffer.land,
            checkpoint_path,
            "append",
        )

    def catch_up(self, end_of_input: bool = False) -> None:
        """After the stream stops, emit the windows closed by its changes, or all windows if `end_of_input` is set."""
        self.buffer.release(end_of_input)
        if end_of_input:
            self.minutes.finish()


def to_watermarked_images(
    changes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the row images that have a transaction time, watermarked on `event_time` with a delay of `lateness`.

    An image's `weight` is its sign if it counts as revenue. Other images have weight 0 and only advance the watermark.
    """
    images = explode_signed_images(changes).where("image.transaction_time IS NOT NULL")
    weight = F.when(is_valid("image"), F.col("sign")).otherwise(0).alias("weight")
    event_time_col = event_time("image.transaction_time").alias("event_time")
    weighted_images = images.select(
        "seq", "sign", weight, "image.merchant_id", "image.amount", event_time_col
    )
    return weighted_images.withWatermark(
        "event_time", f"{micros(lateness)} microseconds"
    )


class EndOfInputSignal:
    """A change stream that is empty until `announce` is called, then advances the watermark past every window."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        Folder(spark, path).create()

    def stream(self) -> DataFrame:
        return stream_files(self.spark, self.path, TRANSACTIONS.log_columns)

    def announce(self) -> None:
        """Write a sentinel row image with no revenue, dated one day before the maximum timestamp."""
        sentinel = F.struct(F.lit(2**63 - micros(DAY)).alias("transaction_time"))
        self.spark.range(1, numPartitions=1).select(
            sentinel.alias("after")
        ).write.parquet(self.path, mode="append")


def start_watermarked_revenue(
    changes: DataFrame,
    lookup: DimensionLookup,
    target: Table,
    checkpoint_path: str,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each one-minute window once the watermark passes its end. State is kept only for open windows."""
    windowed = (
        to_watermarked_images(changes, lateness)
        .withColumn("window", F.window("event_time", "1 minute"))
        .drop("event_time")
    )
    totals = (
        windowed.dropDuplicates(["seq", "sign", "window"])
        .groupBy("window", "merchant_id")
        .agg(
            total("weight * amount").alias("total_revenue"),
            F.sum("weight").alias("transaction_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "merchant_id",
            "total_revenue",
            "transaction_count",
        )
    )

    def process_batch(closed_windows: DataFrame, batch_id: BatchId) -> None:
        target.append(
            build_revenue_output(closed_windows, lookup(MERCHANTS, closed_windows)),
            batch_id,
        )

    return start_stateful_foreach_batch(
        totals, process_batch, checkpoint_path, output_mode="append"
    )


def start_running_revenue(
    changes: DataFrame, target: KeyedTable, checkpoint_path: str
) -> StreamingQuery:
    """Upsert net revenue totals per minute, applying changes regardless of lateness or arrival order."""
    return start_stateful_foreach_batch(
        aggregate_window_totals(compute_revenue_deltas(changes)),
        target.upsert,
        checkpoint_path,
    )

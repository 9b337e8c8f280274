"""Keep payments and their per-minute totals consistent, even when changes arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import is_valid
from tillstream.functions.times import MINUTE, floor_timestamp
from tillstream.operators.enrich import enrich_payments
from tillstream.operators.revenue import (
    WINDOW_KEY,
    revenue_contribution,
    enrich_windows,
    to_signed_deltas,
    aggregate_window_totals,
)
from tillstream.operators.versions import (
    DELETED_COLUMN,
    LastWriteWins,
    get_latest_records,
)
from tillstream.schemas import MERCHANTS, column_types
from tillstream.scratch import cached
from tillstream.sources.files import DimensionLookup
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, by_week
from tillstream.storage.table import INITIAL_LOAD, BatchId
from tillstream.streaming.enrichment import enrich_batch
from tillstream.streaming.lifespans import foreach_batch_with_commit_bounds
from tillstream.streaming.runner import BatchHandler

# Each payment's current revenue contribution; `after` is null if it has none. Backfilled payments have a null seq
# and use their transaction time as `committed_at`.
LEDGER = KeyedLayout(
    "transaction_id STRING, seq BIGINT, committed_at TIMESTAMP, "
    "after STRUCT<window_start TIMESTAMP, merchant_id BIGINT, amount DECIMAL(15,2)>",
    by_week("committed_at"),
    sort_by=("committed_at",),
    rule=LastWriteWins(("transaction_id",), ("seq",)),
)


@dataclass(frozen=True)
class LedgerProcessor:
    """Publishes the latest state of each valid, timestamped payment and maintains exact per-minute `totals`.

    Changes are compared with the `ledger`, which, unlike a before-image, stays correct when changes are lost. Each
    write depends only on tables written after it, so a retried batch resumes from the point of failure.
    """

    ledger: KeyedTable
    totals: KeyedTable
    lookup: DimensionLookup
    send_payments: BatchHandler
    send_revenue: BatchHandler | None = None

    def backfill(
        self, payments: DataFrame, customers: DataFrame, merchants: DataFrame
    ) -> None:
        """Load valid, timestamped `payments` as the initial state. Subsequent calls are no-ops."""
        if self.ledger.has(INITIAL_LOAD) and self.totals.has(INITIAL_LOAD):
            return
        payments = payments.withColumns(
            {
                "seq": F.lit(None),
                "window_start": floor_timestamp("transaction_time", MINUTE),
            }
        )
        self.send_payments(
            enrich_payments(payments, customers, merchants, "seq"), INITIAL_LOAD
        )
        ledger_exprs = (
            "transaction_time AS committed_at",
            "struct(window_start, merchant_id, amount) AS after",
        )
        self.ledger.upsert(
            payments.selectExpr("transaction_id", "seq", *ledger_exprs), INITIAL_LOAD
        )
        # Read from the ledger: unlike the source, it holds only contributing payments, clustered by minute.
        contributions = self.ledger.read().where("seq IS NULL").select("after.*")
        totals = aggregate_window_totals(
            contributions.selectExpr(
                *WINDOW_KEY, "amount AS total_revenue", "1L AS transaction_count"
            )
        )
        self._store_totals(totals, merchants, INITIAL_LOAD)

    def start(
        self,
        changes: DataFrame,
        checkpoint_path: str,
        backfilled: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start processing `changes`. After a backfill, `backfilled` must stream all its payments in the first batch."""
        if backfilled is not None:
            backfilled = backfilled.selectExpr(
                "transaction_id", "transaction_time AS committed_at"
            )
        # Invalid after-images are treated as deletes, so null them out to avoid caching and shuffling them.
        after_image = F.when(
            is_valid("after"), F.col("after").dropFields("transaction_id")
        )
        projected = changes.select(
            "transaction_id", "seq", "committed_at", after_image.alias("after")
        )
        return foreach_batch_with_commit_bounds(
            projected, self._book, checkpoint_path, backfilled
        )

    def _book(
        self, changes: DataFrame, commit_bounds: DataFrame, batch_id: BatchId
    ) -> None:
        hours = self.ledger.hours_spanning(commit_bounds, "first_commit", "last_commit")
        ledger_entries = self.ledger.current(
            hours, matching=commit_bounds.select("transaction_id")
        )
        new_changes = (
            get_latest_records(changes, ["transaction_id"], ["seq"])
            .withColumns(
                {"payment": F.col("after"), "after": revenue_contribution("after")}
            )
            .join(
                ledger_entries.selectExpr(
                    "transaction_id", "seq AS booked_seq", "after AS before"
                ),
                "transaction_id",
                "left",
            )
            .where("booked_seq IS NULL OR seq > booked_seq")
        )
        with cached(new_changes):
            self._book_payments(
                new_changes.where("before IS NOT NULL OR after IS NOT NULL"), batch_id
            )
            self._book_revenue(to_signed_deltas(new_changes), batch_id)
            self.ledger.upsert(new_changes, batch_id)

    def _book_payments(self, new_changes: DataFrame, batch_id: BatchId) -> None:
        images = new_changes.selectExpr(
            "transaction_id", "seq", "nvl2(after, payment, NULL) AS after"
        )
        self.send_payments(enrich_batch(images, self.lookup), batch_id)

    def _book_revenue(self, deltas: DataFrame, batch_id: BatchId) -> None:
        hours = self.totals.hours_spanning(deltas, "window_start", "window_start")
        current_totals = self.totals.current(
            hours, matching=deltas.select(*WINDOW_KEY)
        ).select(*deltas.columns)
        with cached(aggregate_window_totals(deltas.union(current_totals))) as totals:
            self._store_totals(totals, self.lookup(MERCHANTS, totals), batch_id)

    def _store_totals(
        self, totals: DataFrame, merchants: DataFrame, batch_id: BatchId
    ) -> None:
        enriched = enrich_windows(totals, merchants)
        is_empty = F.col("transaction_count") == 0
        if self.send_revenue:
            self.send_revenue(enriched.withColumn(DELETED_COLUMN, is_empty), batch_id)
        # Spark would rerun the merchant join even if the target table stores no merchant attributes.
        enrichment_columns = set(enriched.columns) - set(totals.columns)
        output_df = (
            enriched
            if enrichment_columns & column_types(self.totals.layout.columns).keys()
            else totals
        )
        self.totals.upsert(output_df.withColumn(DELETED_COLUMN, is_empty), batch_id)

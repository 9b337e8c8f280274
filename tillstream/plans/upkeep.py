"""Retention, compaction and repair jobs for tables written by streams. Run them while those streams are stopped."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.enrich import (
    apply_dimension_changes,
    with_latest_dimension_changes,
)
from tillstream.operators.revenue import WINDOW_KEY, revenue_from_changes
from tillstream.plans.dates import SNAPSHOT_TIME, NOW
from tillstream.scratch import cached
from tillstream.sources.files import read_dimension_logs, read_table, stream_table
from tillstream.storage.maintenance import get_affected_partitions
from tillstream.storage.workspace import Workspace, open_table
from tillstream.streaming.live import DEAD_LETTER_RETENTION, TOPIC_RETENTION, LiveStores
from tillstream.streaming.runner import await_queries


def serve_and_maintain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Ingest new messages from both topics into the live stores, run maintenance and return monthly stats per store."""
    workspace = Workspace(spark, work_dir)
    stores = LiveStores.of(workspace)
    topics = (
        stream_table(spark, data_dir, name)
        for name in ("enriched_messages", "revenue_messages")
    )
    await_queries(stores.start(*topics, workspace.progress("live_stores")))
    stores.maintain(now)
    return stores.inventory()


def maintain_stores(
    spark: SparkSession,
    work_dir: str,
    now: datetime = NOW,
    retention: timedelta = TOPIC_RETENTION,
    lifetime: timedelta = DEAD_LETTER_RETENTION,
) -> DataFrame:
    """Apply retention and compaction to the stored topics, serving tables and dead-letter table in `work_dir`."""
    stores = LiveStores.of(Workspace(spark, work_dir))
    stores.maintain(now, retention, lifetime)
    return stores.inventory()


def compact_tables(
    spark: SparkSession, work_dir: str, min_folders: int = 16
) -> DataFrame:
    """Compact partitions with at least `min_folders` data folders (one per write) across all tables in `work_dir`.

    Returns the folders no longer referenced by any table, for cleanup by storage lifecycle rules.
    """
    unused_folders = []
    for table in Workspace(spark, work_dir).stored_tables():
        if fragmented_partitions := table.partitions(min_folders):
            table.compact(fragmented_partitions)
        unused_folders += [(table.path, folder) for folder in table.unused_folders()]
    return spark.createDataFrame(unused_folders, "table STRING, unused_folder STRING")


def repair_revenue_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply late and out-of-order changes to the windows a revenue stream has appended at the path `table`.

    Windows after the latest stored one are left to the stream. Partitions without corrections are not rewritten.
    """
    target = open_table(spark, table)
    compare_columns = [*WINDOW_KEY, "total_revenue", "transaction_count"]
    last_window_micros = (
        target.read().agg(F.max(F.unix_micros("window_start"))).first()[0]
    )
    changes = read_table(spark, data_dir, "transaction_changes")
    merchants = read_table(spark, data_dir, "merchants")
    with cached(
        revenue_from_changes(changes, merchants).where(
            F.unix_micros("window_start") <= last_window_micros
        )
    ) as recomputed:
        combined = recomputed.select(compare_columns).union(
            target.read().select(compare_columns)
        )
        if stale_partitions := get_affected_partitions(
            target, combined.groupBy(compare_columns).count().where("count = 1")
        ):
            target.replace(
                recomputed.where(
                    target.layout.partition_of_row().isin(stale_partitions)
                ),
                stale_partitions,
            )
    return target.read().drop("month_key")


def refresh_payment_table(
    spark: SparkSession, data_dir: str, table: str, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh customer and merchant attributes in any stream's enriched payments table, located at the path `table`.

    Only partitions with stale attributes are rewritten, and version order is preserved. Returns the updated versions.
    """
    target = open_table(spark, table)
    dimension_logs = read_dimension_logs(spark, data_dir)

    def read_refreshed(partitions: set[int | None] | None = None) -> DataFrame:
        return apply_dimension_changes(
            with_latest_dimension_changes(
                target.read(partitions), *dimension_logs, since
            )
        )

    changed_rows = (
        read_refreshed()
        .where("customer_changed OR merchant_changed")
        .drop("customer", "merchant")
    )
    if stale_partitions := get_affected_partitions(target, changed_rows):
        target.replace(read_refreshed(stale_partitions), stale_partitions)
    return changed_rows

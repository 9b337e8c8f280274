"""Streaming ingestion of the payment change log into a raw archive, a deduplicated feed and a replica table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import to_utc_date
from tillstream.operators.avro import decode_changes
from tillstream.operators.changes import (
    filter_committed_since,
    build_image_select_exprs,
    deduplicate_changes,
    to_snapshot_events,
)
from tillstream.operators.messages import MESSAGE_ORDER
from tillstream.operators.versions import HighestRankSinceDelete, LastWriteWins
from tillstream.schemas import TRANSACTIONS, SourceTable, topic_schema
from tillstream.scratch import cached
from tillstream.sources.files import stream_files
from tillstream.storage.folders import Folder
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month
from tillstream.storage.table import INITIAL_LOAD, BatchId, Table
from tillstream.streaming.runner import (
    start_foreach_batch,
    start_stateful_foreach_batch,
    start,
)

ARCHIVE_SCHEMA = f"{TRANSACTIONS.log_columns}, year INT, month INT, day INT"
_DECODED_CHANGES_SCHEMA = (
    f"transaction_id STRING, seq BIGINT, before {TRANSACTIONS.image}, after {TRANSACTIONS.image}, "
    "committed_at TIMESTAMP, msg_offset BIGINT, msg_partition BIGINT"
)

REPLICA = KeyedLayout(
    f"{TRANSACTIONS.columns}, seq BIGINT, is_deleted BOOLEAN",
    by_month("transaction_time"),
    sort_by=("transaction_id",),
    rule=HighestRankSinceDelete(("transaction_id",), ("seq",), rank="updated_at"),
)
AVRO_REPLICA = KeyedLayout(
    f"{TRANSACTIONS.columns}, memo STRING, seq BIGINT, schema_version INT, "
    "msg_partition BIGINT, msg_offset BIGINT, is_deleted BOOLEAN",
    by_month("transaction_time"),
    sort_by=("transaction_id",),
    rule=LastWriteWins(("transaction_id",), ("seq", *MESSAGE_ORDER)),
)
AVRO_DEAD_LETTERS = Layout(
    f"{topic_schema('BINARY')}, reason STRING",
    by_month("received_at"),
    ("received_at",),
)


def start_snapshot_then_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    source: SourceTable,
    snapshot_time: datetime,
    feed: Table,
    checkpoint_path: str,
) -> StreamingQuery:
    """Append the initial snapshot to `feed` once, then stream the changes it does not already contain."""
    feed.append(to_snapshot_events(snapshot, source, snapshot_time), INITIAL_LOAD)
    return start_stateful_foreach_batch(
        deduplicate_changes(filter_committed_since(changes, snapshot_time)),
        feed.append,
        checkpoint_path,
        "append",
    )


def start_archive(
    changes: DataFrame, path: str, checkpoint_path: str
) -> StreamingQuery:
    """Archive every delivered record unchanged, partitioned by the year, month and day of its UTC publish date.

    Replayed records belong to old partitions. Rebalancing coalesces them, so that tasks don't each write a small
    file to every old partition, and splits the current day across as many tasks as needed.
    """
    publish_date = to_utc_date("published_at")
    partition_columns = {
        "year": F.year(publish_date),
        "month": F.month(publish_date),
        "day": F.day(publish_date),
    }
    rebalanced = changes.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    writer = (
        rebalanced.writeStream.format("parquet")
        .partitionBy(*partition_columns)
        .option("path", path)
    )
    return start(changes.sparkSession, writer, checkpoint_path)


def start_deduplication(
    changes: DataFrame, path: str, checkpoint_path: str
) -> StreamingQuery:
    """Deduplicate changes and append the first delivery of each, with all columns, to `path`."""
    return start(
        changes.sparkSession,
        deduplicate_changes(changes).writeStream.format("parquet").option("path", path),
        checkpoint_path,
    )


def start_replica(
    changes: DataFrame, replica: KeyedTable, checkpoint_path: str
) -> StreamingQuery:
    """Upsert every change into a table with the `REPLICA` layout, whose merge rule makes replays idempotent."""
    versions = changes.selectExpr(
        "transaction_id",
        *build_image_select_exprs(TRANSACTIONS),
        "seq",
        "after IS NULL AS is_deleted",
    )
    return start_foreach_batch(
        versions,
        lambda batch_df, batch_id: replica.upsert(batch_df.distinct(), batch_id),
        checkpoint_path,
    )


def start_avro_ingest(
    messages: DataFrame,
    load_registry: Callable[[], DataFrame],
    replica: KeyedTable,
    dead_letter_table: Table,
    checkpoint_path: str,
) -> StreamingQuery:
    """Upsert framed Avro changes into `replica` and route undecodable messages to `dead_letter_table`.

    The schema registry is reloaded for each batch, so new schema versions don't require a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            decode_changes(batch_df, load_registry()).drop("before")
        ) as decoded:
            dead_letter_table.append(_filter_decode_failures(decoded), batch_id)
            versions = decoded.where("transaction_id IS NOT NULL").selectExpr(
                "transaction_id",
                *build_image_select_exprs(TRANSACTIONS),
                "after.memo",
                "seq",
                "schema_version",
                *MESSAGE_ORDER,
                "after IS NULL AS is_deleted",
            )
            replica.upsert(versions, batch_id)

    return start_foreach_batch(messages, process_batch, checkpoint_path)


def start_avro_decoding(
    messages: DataFrame,
    load_registry: Callable[[], DataFrame],
    path: str,
    dead_letter_table: Table,
    checkpoint_path: str,
) -> StreamingQuery:
    """Decode the topic to Parquet under `path`, for downstream queries to read with `stream_decoded_changes`.

    Messages carry no commit time, so `received_at` is used instead.
    """
    folder = Folder(messages.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        segment = f"{batch_id.writer}-{batch_id.number}"
        with cached(decode_changes(batch_df, load_registry())) as decoded:
            dead_letter_table.append(_filter_decode_failures(decoded), batch_id)
            if not folder.exists(f"{segment}/_SUCCESS"):
                columns = (
                    "transaction_id",
                    "seq",
                    "before",
                    "after",
                    "received_at AS committed_at",
                    *MESSAGE_ORDER,
                )
                decoded.where("seq IS NOT NULL").selectExpr(*columns).write.parquet(
                    f"{path}/{segment}", mode="append"
                )

    folder.create()
    return start_foreach_batch(messages, process_batch, checkpoint_path)


def stream_decoded_changes(spark: SparkSession, path: str) -> DataFrame:
    """Stream the changes `start_avro_decoding` writes to `path`, with before/after images, offset and partition."""
    return stream_files(spark, f"{path}/*", _DECODED_CHANGES_SCHEMA)


def _filter_decode_failures(decoded: DataFrame) -> DataFrame:
    return decoded.where("outcome NOT IN ('ok', 'tombstone')").withColumnRenamed(
        "outcome", "reason"
    )

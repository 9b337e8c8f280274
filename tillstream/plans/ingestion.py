"""Ingestion jobs for payments and their change data capture (CDC) events."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payments import TOTAL_TYPE, is_valid, verdict
from tillstream.operators.avro import decode_changes
from tillstream.operators.changes import compact_changes, unwrap_changes
from tillstream.operators.defaults import union_loads
from tillstream.operators.messages import MESSAGE_ORDER
from tillstream.operators.timeline import Timeline, sum_before
from tillstream.plans.dates import SNAPSHOT_TIME, NOW
from tillstream.schemas import SOURCE_TABLES, TRANSACTIONS
from tillstream.sources.files import read_table, stream_table
from tillstream.storage.layout import Layout
from tillstream.storage.workspace import Workspace
from tillstream.streaming import ingest
from tillstream.streaming.runner import run_stages, await_queries

CLEAN_PAYMENTS = Layout(TRANSACTIONS.columns)
QUARANTINE = Layout(f"{TRANSACTIONS.columns}, verdict STRING")
LOADED_PAYMENTS = Layout(f"{TRANSACTIONS.columns}, ingested_at TIMESTAMP")


def capture_snapshot_then_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copied_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write one change feed per source table, and return all events numbered per primary key.

    The first run writes a snapshot event for every row in the snapshot. Streaming queries then append the changes
    committed since the snapshot. Subsequent runs process only new files.
    """
    workspace = Workspace(spark, work_dir)
    feeds = {
        source: workspace.table(f"{source.name}_feed", Layout(source.log_columns))
        for source in SOURCE_TABLES
    }

    def start_feeds() -> Iterator[StreamingQuery]:
        for source, feed in feeds.items():
            snapshot = read_table(spark, data_dir, source.copy)
            changes = stream_table(spark, data_dir, source.log)
            progress = workspace.progress(f"{source.name}_feed")
            yield ingest.start_snapshot_then_changes(
                snapshot, changes, source, copied_at, feed, progress
            )

    run_stages(spark, start_feeds)
    events = (
        feed.read().selectExpr(
            f"'{source.name}' AS table_name",
            f"string({source.key}) AS row_key",
            "op",
            "seq",
            "after IS NULL AS is_delete",
        )
        for source, feed in feeds.items()
    )
    timeline = Timeline.of(
        reduce(DataFrame.union, events), ["table_name", "row_key"], ["seq"]
    )
    numbered_events = timeline.scan(earlier=sum_before("1")).rows
    return numbered_events.selectExpr(
        "table_name", "row_key", "earlier + 1 AS event_number", "op", "seq", "is_delete"
    )


def archive_raw_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive raw payment changes, including duplicates, partitioned by day, and return per-partition statistics."""
    workspace = Workspace(spark, work_dir)
    path = workspace.table_path("raw_changes")
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(ingest.start_archive(changes, path, workspace.progress("archive")))
    return (
        spark.read.schema(ingest.ARCHIVE_SCHEMA)
        .parquet(path)
        .groupBy("year", "month", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("seq").alias("change_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum("after.amount").cast(TOTAL_TYPE).alias("after_amount"),
        )
    )


def stream_drop_replays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once change stream and return the resulting feed, with one row per change."""
    workspace = Workspace(spark, work_dir)
    path = workspace.table_path("clean_changes")
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(
        ingest.start_deduplication(changes, path, workspace.progress("replay_filter"))
    )
    feed = spark.read.schema(TRANSACTIONS.log_columns).parquet(path)
    return feed.selectExpr(
        "seq",
        "transaction_id",
        "op",
        "committed_at",
        "after.status AS after_status",
        "after.amount AS after_amount",
    )


def upsert_transactions_final(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert payments into a replica, keeping the version with the latest `updated_at` since the last delete."""
    workspace = Workspace(spark, work_dir)
    replica = workspace.keyed_table("payment_replica", ingest.REPLICA)
    changes = stream_table(spark, data_dir, "transaction_changes")
    await_queries(ingest.start_replica(changes, replica, workspace.progress("replica")))
    return replica.current()


def ingest_avro_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a payments replica from the Avro change topic, routing undecodable messages to a dead-letter table."""
    workspace = Workspace(spark, work_dir)
    replica = workspace.keyed_table("avro_payments", ingest.AVRO_REPLICA)
    dead_letters = workspace.table("avro_dead_letters", ingest.AVRO_DEAD_LETTERS)
    messages = stream_table(spark, data_dir, "avro_changes")
    read_schemas = partial(read_table, spark, data_dir, "message_schemas")
    await_queries(
        ingest.start_avro_ingest(
            messages,
            read_schemas,
            replica,
            dead_letters,
            workspace.progress("avro_ingest"),
        )
    )
    return replica.current().drop(*MESSAGE_ORDER)


def decode_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Avro change message, with its main fields or the reason it was not decoded."""
    decoded = decode_changes(
        read_table(spark, data_dir, "avro_changes"),
        read_table(spark, data_dir, "message_schemas"),
    )
    return decoded.selectExpr(
        "msg_partition",
        "msg_offset",
        "outcome",
        "schema_id",
        "op",
        "seq",
        "transaction_id",
        "before.status AS before_status",
        "after.status AS after_status",
        "before.amount AS before_amount",
        "after.amount AS after_amount",
    )


def unwrap_signed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payment change log into signed rows: -1 for each before-image and 1 for each after-image."""
    return unwrap_changes(read_table(spark, data_dir, "transaction_changes"))


def validate_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split payments into clean and quarantine tables, and return each payment's validation result."""
    workspace = Workspace(spark, work_dir)
    clean = workspace.table("clean_payments", CLEAN_PAYMENTS)
    quarantine = workspace.table("quarantine", QUARANTINE)
    payments = read_table(spark, data_dir, "source_transactions")
    clean.replace(payments.where(is_valid()))
    quarantine.replace(payments.where(~is_valid()).withColumn("verdict", verdict()))
    validation_results = (
        clean.read()
        .withColumn("verdict", F.lit("valid"))
        .unionByName(quarantine.read())
    )
    return validation_results.select("transaction_id", "status", "amount", "verdict")


def load_payment_files(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[str],
    work_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Append the Parquet `loads` (paths relative to `data_dir`) to one table, filling missing columns with defaults.

    Loading is idempotent: paths already recorded in the table's metadata are skipped.
    """
    table = Workspace(spark, work_dir).table("loaded_payments", LOADED_PAYMENTS)
    processed_loads = table.notes().get("loads", [])
    if new_loads := sorted(set(loads) - set(processed_loads)):
        payments = union_loads(
            (spark.read.parquet(f"{data_dir}/{load}") for load in new_loads), now
        )
        table.append(payments, notes={"loads": processed_loads + new_loads})
    return table.read()


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest after-image per payment, excluding deleted payments."""
    return compact_changes(
        read_table(spark, data_dir, "transaction_changes"), TRANSACTIONS
    )

"""Jobs that publish to topics and maintain stored topics. Publishers are incremental: reruns send only new messages."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payments import is_valid
from tillstream.operators.avro import ENRICHED_SCHEMA_ID, REVENUE_SCHEMA_ID
from tillstream.operators.changes import deduplicate_changes
from tillstream.operators.enrich import enrich_payments, filter_valid_transactions
from tillstream.operators.messages import (
    PAYMENT_FEED,
    REVENUE_FEED,
    with_registered_schema,
    avro_payment_feed,
    avro_revenue_feed,
    compact_messages,
    encode_messages,
)
from tillstream.plans.dates import NOW
from tillstream.plans.processing import merchant_revenue_per_minute
from tillstream.schemas import topic_schema
from tillstream.sources.files import (
    make_file_lookup,
    read_dimensions,
    read_table,
    stream_table,
)
from tillstream.storage.layout import Layout, by_week
from tillstream.storage.maintenance import delete_expired_rows
from tillstream.storage.table import BatchId
from tillstream.storage.workspace import Workspace
from tillstream.streaming.enrichment import enrich_batch
from tillstream.streaming.live import TOPIC_RETENTION
from tillstream.streaming.runner import (
    append_available_rows,
    start_stateful_foreach_batch,
    await_queries,
)

STORED_TOPIC = Layout(topic_schema("STRING"), sort_by=("msg_partition", "msg_offset"))
RETAINED_TOPIC = replace(STORED_TOPIC, partitioning=by_week("received_at"))


def encode_enriched_upserts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each change to a valid payment as a JSON upsert, or as a tombstone when it becomes invalid."""
    workspace = Workspace(spark, work_dir)
    lookup = make_file_lookup(spark, data_dir)
    topic = workspace.topic("enriched_upserts")

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        topic.publish(
            encode_messages(enrich_batch(batch_df, lookup), PAYMENT_FEED, "seq"),
            batch_id,
            offset="seq",
        )

    changes = stream_table(spark, data_dir, "transaction_changes").where(
        is_valid("before") | is_valid("after")
    )
    deduplicated = deduplicate_changes(changes, "transaction_id", "after")
    await_queries(
        start_stateful_foreach_batch(
            deduplicated,
            publish_batch,
            workspace.progress("upsert_publisher"),
            "append",
        )
    )
    return topic.read().selectExpr(
        "msg_offset AS seq", "msg_key", "msg_value IS NULL AS is_tombstone", "msg_value"
    )


def encode_avro_upserts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema_id: int = ENRICHED_SCHEMA_ID,
) -> DataFrame:
    """Publish enriched payments keyed by raw ID, with the other fields as Avro in the Schema Registry wire format."""
    payments = filter_valid_transactions(
        read_table(spark, data_dir, "source_transactions")
    )
    enriched = enrich_payments(payments, *read_dimensions(spark, data_dir))
    topic = Workspace(spark, work_dir).topic("enriched_avro", payload="BINARY")
    topic.publish_news(encode_messages(enriched, avro_payment_feed(schema_id)))
    return topic.read().selectExpr(
        "string(msg_key) AS transaction_id", "msg_key", "msg_value"
    )


def encode_revenue_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish per-minute merchant revenue with a composite JSON key and return the messages with decoded fields."""
    topic = Workspace(spark, work_dir).topic("revenue_minutes")
    topic.publish_news(
        encode_messages(merchant_revenue_per_minute(spark, data_dir), REVENUE_FEED)
    )
    parsed = REVENUE_FEED.value.decode(topic.read())
    return parsed.select(
        "msg_key", "msg_value", "merchant_name", "total_revenue", "transaction_count"
    )


def encode_avro_revenue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema_id: int = REVENUE_SCHEMA_ID,
) -> DataFrame:
    """Publish per-minute merchant revenue with a JSON key and an Avro value encoded with the registered schema."""
    feed = with_registered_schema(
        avro_revenue_feed(schema_id), read_table(spark, data_dir, "output_schemas")
    )
    topic = Workspace(spark, work_dir).topic("revenue_avro", payload="BINARY")
    topic.publish_news(
        encode_messages(merchant_revenue_per_minute(spark, data_dir), feed)
    )
    return topic.read().selectExpr("string(msg_key) AS msg_key", "msg_value")


def compact_upsert_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a compacted copy of the enriched topic, keeping the latest message per key unless it is a tombstone."""
    compacted = Workspace(spark, work_dir).table(
        "compacted_enriched_messages", STORED_TOPIC
    )
    compacted.replace(
        compact_messages(read_table(spark, data_dir, "enriched_messages"))
    )
    return compacted.read()


def expire_revenue_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = NOW,
    retention: timedelta = TOPIC_RETENTION,
) -> DataFrame:
    """Delete messages older than `retention` from a stored copy of the revenue topic; return per-partition stats."""
    workspace = Workspace(spark, work_dir)
    table = workspace.table("retained_revenue_topic", RETAINED_TOPIC)
    messages = read_table(spark, data_dir, "revenue_messages")
    append_available_rows(
        stream_table(spark, data_dir, "revenue_messages"),
        table,
        workspace.progress("retained_revenue_topic"),
    )
    delete_expired_rows(table, F.col("received_at") < now - retention)

    size_expr = "coalesce(octet_length(msg_key), 0L) + coalesce(octet_length(msg_value), 0L) AS size"
    received = messages.selectExpr(
        "msg_partition", "bigint(NULL) AS kept_offset", "1 AS sign", size_expr
    )
    retained = table.read().selectExpr(
        "msg_partition", "msg_offset AS kept_offset", "-1 AS sign", size_expr
    )
    return (
        received.union(retained)
        .groupBy("msg_partition")
        .agg(
            F.count("kept_offset").alias("kept_count"),
            F.sum("sign").alias("removed_count"),
            F.min("kept_offset").alias("first_offset"),
            F.max("kept_offset").alias("last_offset"),
            F.expr("sum(sign * size) AS removed_bytes"),
        )
    )

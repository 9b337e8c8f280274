"""Kafka source and sink using the library's message schema. Both require Spark's Kafka connector package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.versions import get_latest_records
from tillstream.storage.table import BatchId


def from_kafka_records(records_df: DataFrame, payload: str) -> DataFrame:
    """Convert Kafka source records to the message schema, casting keys and values to the type `payload`."""
    return records_df.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        f"CAST(key AS {payload}) AS msg_key",
        f"CAST(value AS {payload}) AS msg_value",
        "timestamp AS received_at",
    )


def to_kafka_records(messages_df: DataFrame, offset: str | None = None) -> DataFrame:
    """Convert messages to Kafka sink records, keeping the latest per key by the column `offset`, if given.

    Tasks send in parallel and may be retried, so messages with the same key in one batch could be reordered.
    Sending only the latest leaves consumers of the upsert topic in the correct state.
    """
    if offset:
        messages_df = get_latest_records(messages_df, ["msg_key"], [offset])
    return messages_df.selectExpr(
        "binary(msg_key) AS key", "binary(msg_value) AS value"
    )


class KafkaTopic:
    """A Kafka-backed drop-in replacement for the file-based `Topic`."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        payload: str = "STRING",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.payload = payload
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(
        self,
        messages_df: DataFrame,
        batch: BatchId | None = None,
        offset: str | None = None,
    ) -> None:
        """Publish `messages_df`. A replayed `batch` is sent again, which keyed consumers handle idempotently."""
        to_kafka_records(messages_df, offset).write.save(
            format="kafka", topic=self.name, **self._options
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", subscribe=self.name, **self._options),
            self.payload,
        )

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._options,
        }
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **options), self.payload
        )

"""File-based topics, stored as folders of Parquet segments, for passing keyed messages between jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.joins import join_null_safe
from tillstream.operators.versions import get_latest_records
from tillstream.schemas import topic_schema
from tillstream.storage.folders import Folder
from tillstream.storage.table import BatchId


class Topic:
    """An append-only log with one publisher at a time. Messages are hash-partitioned by key into `partitions`.

    Delivery is at least once: a crash during a commit can produce duplicate messages with the same offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        payload: str = "STRING",
        partitions: int = 64,
    ):
        self.spark = spark
        self.payload = payload
        self.partitions = partitions
        self._columns = topic_schema(payload)
        self._root = Folder(spark, path)
        self._root.create()

    def publish(
        self,
        messages_df: DataFrame,
        batch: BatchId | None = None,
        offset: str | None = None,
    ) -> None:
        """Append the `msg_key` and `msg_value` of `messages_df`, unless `batch` is already published.

        Offsets order the messages within a key and come from the column `offset`. If it is omitted, keys must
        be unique in `messages_df`, and the segment number is used as the offset.
        """
        segment_number, segment_name = self._segment_for(batch)
        if self._root.exists(f"{segment_name}/_SUCCESS"):
            return
        (
            messages_df.selectExpr(
                f"pmod(xxhash64(msg_key), {self.partitions}) AS msg_partition",
                f"bigint({offset or segment_number}) AS msg_offset",
                f"CAST(msg_key AS {self.payload})",
                f"CAST(msg_value AS {self.payload})",
                "current_timestamp() AS received_at",
            )
            .hint("rebalance", "msg_partition")
            .sortWithinPartitions("msg_partition", "msg_offset")
            .write.parquet(f"{self._root.path}/{segment_name}", mode="append")
        )

    def publish_news(self, messages_df: DataFrame) -> None:
        """Publish only messages (one per key) that differ from the key's latest value, so reruns are idempotent."""
        if self._root.names():
            latest_df = get_latest_records(
                self.read().select("msg_key", "msg_value", "msg_offset"),
                ["msg_key"],
                ["msg_offset"],
            )
            messages_df = messages_df.withColumn(
                "msg_key", messages_df["msg_key"].cast(self.payload)
            )
            messages_df = join_null_safe(
                messages_df, latest_df, ["msg_key", "msg_value"], "left_anti"
            )
        self.publish(messages_df)

    def _segment_for(self, batch: BatchId | None) -> tuple[int, str]:
        """Return the number and name of the existing segment for `batch`, or of the next segment if there is none."""
        label = f"{batch.writer}-{batch.number}" if batch else uuid.uuid4().hex
        segment_numbers = {
            name.partition("-")[2]: int(name.partition("-")[0])
            for name in self._root.names()
        }
        segment_number = segment_numbers.get(
            label, max(segment_numbers.values(), default=0) + 1
        )
        return segment_number, f"{segment_number:012d}-{label}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._columns).parquet(
            self._root.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._columns).parquet(
            self._root.path, recursiveFileLookup=True
        )

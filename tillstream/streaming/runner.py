"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.scratch import cached
from tillstream.session import is_single_machine
from tillstream.storage.table import BatchId, Table

# An interval such as "10 seconds" keeps queries running. If unset, they process the available data and stop.
TRIGGER_SETTING = "spark.tillstream.triggerInterval"

# RocksDB keeps state on disk, and changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, BatchId], None]

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_continuous_mode(spark: SparkSession) -> bool:
    """Return whether queries wait for new input instead of stopping after processing the available data."""
    return bool(spark.conf.get(TRIGGER_SETTING, None))


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query that checkpoints to and resumes from `checkpoint_path`."""
    interval = spark.conf.get(TRIGGER_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(STATE_DEFAULTS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the defaults only need to be set during this call.
    with _QUERY_START_LOCK:
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with _temporary_spark_conf(spark, missing_settings):
            return writer.option("checkpointLocation", checkpoint_path).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and a batch ID that is stable across retries."""
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        handler(
            batch_df,
            BatchId(spark_context.getLocalProperty("sql.streaming.queryId"), epoch_id),
        )

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_path,
    )


def start_stateful_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    output_mode: str = "update",
) -> StreamingQuery:
    """Variant of `start_foreach_batch` for streams with stateful operators.

    State is committed only if the batch is computed, so every batch is materialized, even when `handler` skips a retry.
    Spark disables adaptive query execution for stateful streams; it is re-enabled for the writes in `handler`.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with _temporary_spark_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    return start_foreach_batch(stream, process_batch, checkpoint_path, output_mode)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_stages(
    spark: SparkSession, *stages: Callable[[], Iterable[StreamingQuery]]
) -> None:
    """Run dependent pipeline stages concurrently in continuous mode, and sequentially otherwise."""
    queries = []
    try:
        for start_stage in stages:
            queries += start_stage()
            if not is_continuous_mode(spark):
                await_queries(*queries)
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def append_available_rows(
    stream: DataFrame, table: Table, checkpoint_path: str
) -> None:
    """Append the rows that arrived since the last call to `table`, blocking until done."""
    if is_continuous_mode(stream.sparkSession):
        raise ValueError(
            f"this job runs once per start; schedule it instead of setting {TRIGGER_SETTING}"
        )
    await_queries(start_foreach_batch(stream, table.append, checkpoint_path))

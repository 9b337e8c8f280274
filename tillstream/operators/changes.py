"""Operators for CDC events: change log rows with a `seq`, an `op`, and `before` and `after` row images."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import event_time
from tillstream.operators.versions import get_latest_records
from tillstream.schemas import SourceTable

# If greater than 1, streaming deduplication first salts duplicates across this many buckets, which doubles the state.
DEDUP_BUCKETS_SETTING = "spark.tillstream.replayLanes"


def deduplicate_changes(changes: DataFrame, *exprs: str) -> DataFrame:
    """Deduplicate redelivered changes, selecting `seq` and the SQL `exprs`, or all columns if none are given.

    Batch input is partially deduplicated within each task before the shuffle. Streaming state stores only the seqs
    seen so far, and never expires because a replay can arrive at any time.
    """
    projected = changes.selectExpr("seq", *exprs) if exprs else changes
    if not changes.isStreaming:
        return projected.distinct()
    num_buckets = int(changes.sparkSession.conf.get(DEDUP_BUCKETS_SETTING, "1"))
    if num_buckets > 1:
        salted = projected.withColumn("_lane", F.spark_partition_id() % num_buckets)
        projected = salted.dropDuplicates(["seq", "_lane"]).drop("_lane")
    return projected.dropDuplicates(["seq"])


def filter_committed_since(changes: DataFrame, start_time: datetime) -> DataFrame:
    return changes.where(F.col("committed_at") >= start_time)


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the highest `seq` for each key and its `after` image, which is null if the row was deleted."""
    return get_latest_records(changes.select(key, "seq", "after"), [key], ["seq"])


def build_image_select_exprs(
    source: SourceTable, image_col: str = "after"
) -> list[str]:
    """Build SQL expressions that select the non-key columns from a row image, converting epoch micros to timestamps."""
    return [
        (
            f"timestamp_micros({image_col}.{name}) AS {name}"
            if dtype == "TIMESTAMP"
            else f"{image_col}.{name}"
        )
        for name, dtype in source.types.items()
        if name != source.key
    ]


def compact_changes(changes: DataFrame, source: SourceTable) -> DataFrame:
    """Compact a change log into the current table state: the latest image and `seq` of each non-deleted key."""
    return (
        get_latest_changes(changes, source.key)
        .where("after IS NOT NULL")
        .selectExpr(source.key, *build_image_select_exprs(source), "seq")
    )


def to_snapshot_events(
    df: DataFrame, source: SourceTable, snapshot_time: datetime
) -> DataFrame:
    """Convert each table row to a snapshot event (op 'r', null `seq`) in the table's change log schema."""
    fields = (
        f"unix_micros({name}) AS {name}" if dtype == "TIMESTAMP" else name
        for name, dtype in source.types.items()
    )
    events = df.selectExpr(
        "CAST(NULL AS BIGINT) AS seq",
        source.key,
        "'r' AS op",
        f"CAST(NULL AS {source.image}) AS before",
        f"struct({', '.join(fields)}) AS after",
    )
    return events.withColumns(
        {"committed_at": F.lit(snapshot_time), "published_at": F.lit(snapshot_time)}
    )


def explode_signed_images(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per `image`, with `sign` -1 for the before-image and 1 for the after-image."""
    return changes.selectExpr(
        "*", "stack(2, -1, before, 1, after) AS (sign, image)"
    ).where("image IS NOT NULL")


def unwrap_changes(changes: DataFrame) -> DataFrame:
    """Flatten payment changes into signed rows, so that `sum(sign * amount)` accounts for updates and deletes."""
    signed_images = explode_signed_images(
        deduplicate_changes(changes, "transaction_id", "before", "after")
    )
    return signed_images.withColumn(
        "event_time", event_time("image.transaction_time")
    ).selectExpr(
        "seq",
        "sign",
        """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
                WHEN sign < 0 THEN 'update_before' ELSE 'update_after' END AS row_kind""",
        "transaction_id",
        "image.customer_id",
        "image.merchant_id",
        "image.amount",
        "image.currency",
        "image.status",
        "image.payment_method",
        "event_time",
    )

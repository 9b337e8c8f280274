"""Dead-letter queue (DLQ) handling for messages that a consumer failed to process."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.messages import Feed, decode_messages

MESSAGE_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")


def dead_letters(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Build one DLQ record per malformed message, with its position and full value. Binary values are hex-encoded."""
    value_expr = (
        "hex(msg_value)"
        if dict(decoded.dtypes)["msg_value"] == "binary"
        else "msg_value"
    )
    return decoded.where("fault IS NOT NULL").select(
        "ingested_at",
        F.lit(feed.source_table).alias("source_table"),
        F.lit(feed.topic).alias("topic"),
        "msg_partition",
        "msg_offset",
        "fault",
        "error",
        F.expr(f"coalesce({value_expr}, '') AS raw_message"),
    )


def union_dead_letters(dlq_dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dlq_dfs)


def retry_dead_letters(
    dlq_df: DataFrame, messages_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Reparse each dead-lettered message from the current contents of its topic.

    The `outcome` is 'recovered', 'still_bad', or 'gone' if the message is no longer in its topic. Only recovered
    rows have a key and value. Only messages referenced by a DLQ record are parsed.
    """
    failed = dlq_df.groupBy(*MESSAGE_POSITION_COLUMNS).agg(
        F.count("*").alias("letter_count"),
        F.min("ingested_at").alias("first_failed_at"),
    )
    retried = []
    for feed, messages in messages_by_feed.items():
        matched = messages.withColumn("topic", F.lit(feed.topic)).join(
            failed, list(MESSAGE_POSITION_COLUMNS), "left_semi"
        )
        retried.append(
            decode_messages(matched, feed).selectExpr(
                *MESSAGE_POSITION_COLUMNS,
                "fault IS NULL AS parses",
                "msg_key",
                "msg_value",
            )
        )
    return failed.join(
        reduce(DataFrame.unionByName, retried), list(MESSAGE_POSITION_COLUMNS), "left"
    ).selectExpr(
        *failed.columns,
        "CASE WHEN parses THEN 'recovered' WHEN NOT parses THEN 'still_bad' ELSE 'gone' END AS outcome",
        "if(parses, msg_key, NULL) AS msg_key",
        "if(parses, msg_value, NULL) AS msg_value",
    )

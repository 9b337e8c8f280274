"""Jobs that route, expire, retry and summarise dead letters."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import to_utc_date
from tillstream.operators.dead_letters import (
    MESSAGE_POSITION_COLUMNS,
    retry_dead_letters,
)
from tillstream.operators.messages import FEED_BY_TABLE
from tillstream.plans.dates import NOW
from tillstream.schemas import INPUT_TABLES
from tillstream.sources.files import read_table, stream_table
from tillstream.storage.layout import Layout, by_month
from tillstream.storage.maintenance import delete_expired_rows
from tillstream.storage.workspace import Workspace
from tillstream.streaming.live import DEAD_LETTER_RETENTION
from tillstream.streaming.runner import append_available_rows, await_queries
from tillstream.streaming.serving import DEAD_LETTERS, start_dead_letter_routing

_POSITION = "topic STRING, msg_partition BIGINT, msg_offset BIGINT"

STORED_LETTERS = Layout(
    INPUT_TABLES["dead_letters"],
    by_month("ingested_at"),
    sort_by=("source_table", "ingested_at"),
)
RETRY_FEED = Layout(
    f"{_POSITION}, msg_key STRING, msg_value STRING", sort_by=MESSAGE_POSITION_COLUMNS
)
LAST_REPLAY = Layout(
    f"{_POSITION}, letter_count BIGINT, first_failed_at TIMESTAMP, outcome STRING, msg_key STRING, msg_value STRING"
)


def route_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route malformed messages from both serving feeds to one dead-letter table, tagged with their source."""
    workspace = Workspace(spark, work_dir)
    dead_letter_table = workspace.table("routed_dead_letters", DEAD_LETTERS)
    topics = {
        feed: stream_table(spark, data_dir, name)
        for name, feed in FEED_BY_TABLE.items()
    }
    await_queries(
        start_dead_letter_routing(
            topics, dead_letter_table, workspace.progress("dead_letter_routing")
        )
    )
    return dead_letter_table.read().drop("month_key")


def expire_dead_letters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = NOW,
    lifetime: timedelta = DEAD_LETTER_RETENTION,
) -> DataFrame:
    """Append new dead letters to monthly partitions, delete those at least `lifetime` old, and return the rest."""
    workspace = Workspace(spark, work_dir)
    retained_table = workspace.table("retained_dead_letters", STORED_LETTERS)
    append_available_rows(
        stream_table(spark, data_dir, "dead_letters"),
        retained_table,
        workspace.progress("retained_dead_letters"),
    )
    delete_expired_rows(retained_table, F.col("ingested_at") <= now - lifetime)
    return retained_table.read()


def replay_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retry every dead-lettered message and return the outcomes.

    Recovered messages are appended idempotently to a retry feed. The remaining dead letters are stored as unresolved.
    """
    workspace = Workspace(spark, work_dir)
    dead_letters = read_table(spark, data_dir, "dead_letters")
    topics = {
        feed: read_table(spark, data_dir, name) for name, feed in FEED_BY_TABLE.items()
    }
    outcome_table = workspace.table("last_replay", LAST_REPLAY)
    outcome_table.replace(retry_dead_letters(dead_letters, topics))

    recovered = outcome_table.read().where("outcome = 'recovered'")
    retry_table = workspace.table("retry_feed", RETRY_FEED)
    retry_table.append(
        recovered.join(retry_table.read(), list(MESSAGE_POSITION_COLUMNS), "left_anti")
    )
    workspace.table("unresolved_letters", STORED_LETTERS).replace(
        dead_letters.join(recovered, list(MESSAGE_POSITION_COLUMNS), "left_anti")
    )
    return outcome_table.read()


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dead letters by feed, day and error pattern (the error's first line, with numbers replaced by '#')."""
    pattern = F.regexp_replace(F.substring_index("error", "\n", 1), "[0-9]+", "#")
    return (
        read_table(spark, data_dir, "dead_letters")
        .groupBy(
            "source_table",
            to_utc_date("ingested_at").alias("failed_on"),
            pattern.alias("error_pattern"),
        )
        .agg(
            F.count("*").alias("letter_count"),
            F.count_distinct(*MESSAGE_POSITION_COLUMNS).alias("message_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            F.expr("bigint(max(octet_length(raw_message))) AS largest_bytes"),
        )
    )

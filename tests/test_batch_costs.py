"""Tests that the I/O cost of a small batch scales with the batch size, not with the data already stored."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime

import pytest

from tests import awkward
from tests.awkward import make_change_event, payment
from tests.comparing import to_row_counts
from tillstream.operators.versions import HighestRankSinceDelete, LastWriteWins
from tillstream.plans import replicas
from tillstream.sources.files import read_table, stream_table
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, by_month
from tillstream.storage.table import ROW_TAG_COLUMN
from tillstream.storage.workspace import Workspace
from tillstream.streaming.live import LiveStores
from tillstream.streaming.runner import await_queries


@contextmanager
def measured(spark):
    """Yield a dict that, on exit, holds the counts of records `read` from files and `shuffled` within the block."""

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    context = spark.sparkContext._jsc.sc()
    metrics = {"read": 0, "shuffled": 0}
    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()


def make_insert_event(seq, time):
    return make_change_event(seq, None, payment(f"p{seq}", time, merchant_id=seq), time)


def test_merge_shuffles_only_rewritten_month_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing = [payment(f"old{i}", "2023-10-05") for i in range(5_000)] + [
        payment("p1", "2024-02-05")
    ]
    data_dir = awkward.write_tables(
        tmp_path / "data", {"source_transactions": existing, "transaction_changes": []}
    )
    replicas.merge_transaction_changes(session, data_dir, tmp_path / "work")
    awkward.write_tables(
        data_dir,
        {
            "transaction_changes": [
                make_insert_event(1, "2024-02-24"),
                make_insert_event(2, "2024-02-24"),
            ]
        },
    )
    with measured(session) as metrics:
        merged_df = replicas.merge_transaction_changes(
            session, data_dir, tmp_path / "work"
        )
    assert 0 < metrics["shuffled"] < 100 and merged_df.count() == 5_002


def test_live_stores_read_each_message_once_and_preserve_malformed_messages(
    spark, tmp_path
):
    # All messages, including the corrupted ones, are synthetic.
    valid_json = '{"amount":1.50,"transaction_time":0}'
    messages_by_topic = {
        "enriched_messages": [
            ("a", valid_json),
            ("a", valid_json),
            ("b", None),
            (None, valid_json),
            ("c", "{"),
            ("", None),
        ],
        "revenue_messages": [(None, None), ("{}", "")],
    }
    topics = {
        name: [
            {
                "msg_partition": 0,
                "msg_offset": offset,
                "msg_key": key,
                "msg_value": value,
                "received_at": 0,
            }
            for offset, (key, value) in enumerate(messages)
        ]
        for name, messages in messages_by_topic.items()
    }
    data_dir = awkward.write_tables(tmp_path, topics)
    stores = LiveStores.of(Workspace(spark, tmp_path / "work"))
    query = stores.start(
        *(stream_table(spark, data_dir, name) for name in topics),
        f"{tmp_path}/progress",
    )
    await_queries(query)
    for table, messages in zip(
        (stores.enriched_topic, stores.revenue_topic), messages_by_topic.values()
    ):
        assert to_row_counts(table.read().select("msg_key", "msg_value")) == Counter(
            messages
        )
    assert to_row_counts(stores.dead_letters.read().select("raw_message")) == {
        (valid_json,): 1,
        ("{",): 1,
        ("",): 3,
    }
    assert to_row_counts(
        stores.payments.read().select("transaction_id", "is_deleted")
    ) == {("a", False): 2, ("b", True): 1}
    assert sum(progress.numInputRows for progress in query.recentProgress) == 8


def test_expiry_reads_only_cutoff_month_partition(spark, tmp_path):
    stores = LiveStores.of(Workspace(spark, tmp_path))
    cutoff = awkward.at("2024-02-01 00:30")
    expired = [awkward.at("2024-02-01") - 1] * 1_000
    retained = [cutoff, cutoff, None, *[awkward.at("2024-03-01")] * 1_000]
    timestamps_df = spark.createDataFrame(
        [(time,) for time in (*expired, cutoff - 1, *retained)], "time BIGINT"
    )
    message_exprs = (
        "0L AS msg_partition",
        "time AS msg_offset",
        "'' AS msg_key",
        "'' AS msg_value",
    )
    stores.revenue_topic.append(
        timestamps_df.selectExpr(
            *message_exprs, "timestamp_micros(time) AS received_at"
        )
    )
    with measured(spark) as metrics:
        for _ in range(2):
            stores.maintain(datetime(2024, 2, 8, 0, 30, tzinfo=UTC))
    assert to_row_counts(stores.revenue_topic.read().select("msg_offset")) == Counter(
        (time,) for time in retained
    )
    assert stores.revenue_topic.version() == 2 and stores.dead_letters.version() == 0
    assert 0 < metrics["read"] < 10


@pytest.mark.parametrize(
    ("rule", "shuffles"),
    [
        (LastWriteWins(("id",), ("seq",)), 4),
        (HighestRankSinceDelete(("id",), ("seq",), rank="time"), 5),
    ],
)
def test_consolidation_deduplicates_without_extra_shuffle(
    spark, tmp_path, rule, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    time_expr = "timestamp_seconds(nullif(id % 3, 0) * 2000000) AS time"
    versions_df = session.range(1_000).selectExpr(
        "nullif(id, 1) id", "nullif(id, 2) seq", time_expr, "id < 1 is_deleted"
    )
    layout = KeyedLayout(
        "id BIGINT, seq BIGINT, time TIMESTAMP, is_deleted BOOLEAN",
        by_month("time"),
        rule=rule,
    )
    table = KeyedTable(session, tmp_path, layout)
    duplicates_df = versions_df.where("id IS NULL OR id < 5")
    table.upsert(versions_df.union(duplicates_df))
    table.upsert(duplicates_df)
    asc_df, desc_df = (
        table.read_tagged().orderBy(ROW_TAG_COLUMN, ascending=ascending).limit(2_000)
        for ascending in (True, False)
    )
    assert to_row_counts(rule.deciding(asc_df, ROW_TAG_COLUMN)) == to_row_counts(
        rule.deciding(desc_df, ROW_TAG_COLUMN)
    )
    with measured(session) as metrics:
        table.consolidate()
    assert to_row_counts(table.read().drop("month_key")) == to_row_counts(versions_df)
    assert metrics["shuffled"] == pytest.approx(shuffles * 1_000, abs=100)


def test_topic_compaction_deduplicates_messages(spark, tmp_path):
    # The messages are synthetic.
    rows = [
        (0, "a", "old"),
        (1, "a", "new"),
        (2, None, "keyless"),
        (3, "", ""),
        (4, "b", "old"),
        (5, "b", None),
    ]
    messages_df = spark.createDataFrame(
        rows * 2, "msg_offset BIGINT, msg_key STRING, msg_value STRING"
    )
    stores = LiveStores.of(Workspace(spark, tmp_path))
    for _ in range(2):
        stores.enriched_topic.append(
            messages_df.selectExpr(
                "*", "0L msg_partition", "timestamp_micros(0) received_at"
            )
        )
    stores.maintain(datetime(2024, 3, 1, tzinfo=UTC))
    assert to_row_counts(stores.enriched_topic.read().select(*messages_df.columns)) == {
        (1, "a", "new"): 1,
        (3, "", ""): 1,
    }

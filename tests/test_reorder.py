"""Tests for which changes the reorder buffer releases, when it releases them, and when it rewrites its files."""

from datetime import timedelta
from itertools import count

import pytest

from tillstream.storage.table import BatchId
from tillstream.storage.workspace import Workspace
from tillstream.streaming.reorder import ReorderBuffer

CENTURY_MINUTES = 100 * 365 * 24 * 60


@pytest.fixture
def released():
    return []


@pytest.fixture
def buffer(spark, tmp_path, released):
    def consume(changes_df, batch_id):
        released.extend(row.seq for row in changes_df.collect())

    schema = "seq BIGINT, committed_at TIMESTAMP"
    return ReorderBuffer(
        Workspace(spark, tmp_path), schema, consume, timedelta(minutes=10)
    )


@pytest.fixture
def deliver(spark, buffer, released):
    """Return a function that buffers a batch of changes, given as {seq: commit minute}, and lists the released seqs."""
    batch_ids = count()

    def process_batch(commit_minutes, end_of_input=False):
        values = ", ".join(
            f"({seq}L, timestamp_seconds({60 * minute}L))"
            for seq, minute in commit_minutes.items()
        )
        released.clear()
        buffer.land(
            spark.sql(f"VALUES {values} AS log(seq, committed_at)"),
            BatchId("log", next(batch_ids)),
        )
        buffer.release(end_of_input)
        return sorted(released)

    return process_batch


def test_far_future_timestamp_does_not_affect_release_of_other_changes(deliver):
    assert deliver({1: 0, 2: CENTURY_MINUTES, 4: 2}) == []
    assert deliver({3: 1, 5: 12}) == [1, 2, 3, 4]


def test_buffer_advances_after_latest_change_has_far_future_timestamp(deliver):
    assert deliver({1: 0, 2: CENTURY_MINUTES}) == [1]
    assert deliver({3: 1, 4: 11}) == [2, 3]


def test_far_past_timestamp_does_not_trigger_early_release(deliver):
    assert deliver({1: 0, 3: -CENTURY_MINUTES}) == []
    assert deliver({4: 2}) == []
    assert deliver({2: 1, 5: 11}) == [1, 2, 3]


def test_buffer_is_compacted_only_when_half_of_changes_are_released(buffer, deliver):
    assert deliver({seq: seq for seq in range(11)}) == [0]
    initial_files = set(buffer.waiting.read().inputFiles())
    assert deliver({11: 11}) == [1]
    assert initial_files < set(buffer.waiting.read().inputFiles())
    assert deliver({12: 16}) == [2, 3, 4, 5, 6]
    assert buffer.waiting.read().count() == 6
    assert deliver({13: 16}, end_of_input=True) == [*range(7, 14)]


def test_failed_release_is_retried_without_replaying_earlier_changes(
    buffer, deliver, released, monkeypatch
):
    def crash(changes_df, batch_id):
        raise OSError

    assert deliver({seq: seq for seq in range(11)}) == [0]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(buffer, "consume", crash)
        deliver({11: 11})
    buffer.release()
    assert released == [1]

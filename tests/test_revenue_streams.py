"""Tests for when one-minute revenue windows close, using hand-written change events."""

import time
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.awkward import make_change_event, payment
from tests.comparing import to_row_counts
from tillstream.plans.monitors import stream_failure_spikes
from tillstream.streaming.fan_out import TableFanOut, FanOutSettings
from tillstream.streaming.runner import TRIGGER_SETTING

NO_DELAY = timedelta(0)


@pytest.fixture
def deliver(tmp_path):
    awkward.write_tables(tmp_path / "data", {"customers": [], "merchants": []})
    return lambda *changes: awkward.write_tables(
        tmp_path / "data", {"transaction_changes": list(changes)}
    )


def make_payment_insert(seq, time_of_day, amount, status="SUCCESS"):
    return make_change_event(
        seq,
        None,
        payment(f"p{seq}", f"2024-01-05 {time_of_day}", amount, status),
        f"2024-01-05 {time_of_day}",
    )


def minutes(df):
    return {
        f"{start:%H:%M}": revenue
        for start, revenue in to_row_counts(df.select("window_start", "total_revenue"))
    }


def test_from_environment_reports_all_missing_settings():
    with pytest.raises(ValueError, match="missing settings: enriched_table, progress"):
        FanOutSettings.from_environment(
            {"TILLSTREAM_DATA_DIR": "in", "TILLSTREAM_REVENUE_TABLE": "out"}
        )


def test_running_job_picks_up_new_changes_and_new_merchants(spark, tmp_path, deliver):
    session = spark.newSession()
    session.conf.set(TRIGGER_SETTING, "200 milliseconds")
    settings = FanOutSettings(
        deliver(make_payment_insert(1, "09:00:10", "1")),
        *(f"{tmp_path}/{name}" for name in "abc"),
    )
    job = TableFanOut(session, settings, reordering=NO_DELAY)

    def wait_until_applied(range_count):
        deadline = time.monotonic() + 300
        while job.revenue.buffer.waiting.notes().get("ranges") != range_count:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    query = job.start()
    try:
        wait_until_applied(1)
        awkward.write_tables(
            tmp_path / "data",
            {"merchants": [{"merchant_id": 1, "merchant_name": "New"}]},
        )
        deliver(make_payment_insert(2, "09:05:00", "2"))
        wait_until_applied(2)
    finally:
        query.stop()
    assert to_row_counts(
        job.enriched.current().select("transaction_id", "merchant_name")
    ) == Counter([("p1", None), ("p2", "New")])
    assert minutes(job.minutes.read()) == {"09:00": 1}


def test_late_event_reclassifies_later_hour_as_spike(spark, tmp_path, deliver):
    def make_status_updates(first_seq, committed_at, statuses):
        pending = payment("p", committed_at, status="PENDING")
        return [
            make_change_event(seq, pending, {**pending, "status": status}, committed_at)
            for seq, status in enumerate(statuses, first_seq)
        ]

    def ingest_and_count_spikes(*changes):
        return (
            stream_failure_spikes(spark, deliver(*changes), tmp_path / "work")
            .where("is_spike")
            .count()
        )

    baseline_changes = make_status_updates(
        0, "2024-01-31 10:59", ["FAILED", "SUCCESS", "SUCCESS"]
    )
    assert (
        ingest_and_count_spikes(
            *baseline_changes,
            *make_status_updates(10, "2024-02-01 10:00", ["FAILED"] * 5),
        )
        == 0
    )
    assert (
        ingest_and_count_spikes(
            *make_status_updates(20, "2024-01-31 10:00", ["SUCCESS"])
        )
        == 1
    )

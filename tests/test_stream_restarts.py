"""Tests that streaming results are independent of input batch boundaries and crash points."""

import pytest

from tests import awkward
from tests.comparing import assert_results_equal, run_sql
from tests.statements import JOBS, STATEMENTS
from tillstream.operators.changes import DEDUP_BUCKETS_SETTING
from tillstream.sources.files import BATCH_BYTES_SETTING
from tillstream.storage.table import Table

SIMULATED_CRASH_MESSAGE = "crash staged by the test"


@pytest.fixture(scope="module")
def crashing_folders():
    """Yield a mutable set of directories; every commit to a table under one of them is followed by a crash."""
    crash_dirs, original_commit = set(), Table._commit

    def commit_and_crash(table, *args, **kwargs):
        result = original_commit(table, *args, **kwargs)
        if table.path.startswith(tuple(crash_dirs)):
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_and_crash)
        yield crash_dirs


def test_backlog_is_read_in_bounded_batches_with_bucketed_deduplication(
    spark, tmp_path, awkward_dir
):
    session = spark.newSession()
    for batch in awkward.deliveries(in_log_order=False):
        data_dir = awkward.write_tables(tmp_path / "data", batch)
    backlog_bytes = sum(
        file.stat().st_size
        for file in tmp_path.glob("data/transaction_changes.parquet/*")
    )
    session.conf.set(BATCH_BYTES_SETTING, backlog_bytes - 1)
    session.conf.set(DEDUP_BUCKETS_SETTING, 4)
    deduplicated_df = JOBS["stream_drop_replays"](session, data_dir, tmp_path / "work")
    assert_results_equal(
        deduplicated_df, run_sql(awkward_dir, STATEMENTS["stream_drop_replays"])
    )
    assert len(list(tmp_path.glob("work/progress/*/commits/[0-9]"))) == 2

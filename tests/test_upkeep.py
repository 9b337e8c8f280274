"""Tests for maintenance of the tables written by streaming queries."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests import awkward
from tests.comparing import assert_results_equal, run_sql
from tests.statements import STATEMENTS
from tillstream.plans import dead_letters, serving, upkeep
from tillstream.plans.dates import NOW
from tillstream.sources.files import stream_table
from tillstream.storage.workspace import Workspace
from tillstream.streaming.live import LiveStores
from tillstream.streaming.runner import await_queries

TOPICS = ("enriched_messages", "revenue_messages")


def test_streams_resume_after_maintenance_and_replaced_files_are_deleted(
    spark, awkward_dir, tmp_path
):
    stores = LiveStores.of(Workspace(spark, tmp_path / "work"))
    tables = awkward.tables()
    for row_slice, now in (
        (slice(170), datetime(2024, 2, 15, tzinfo=UTC)),
        (slice(170, None), NOW),
    ):
        data_dir = awkward.write_tables(
            tmp_path / "data", {name: tables[name][row_slice] for name in TOPICS}
        )
        await_queries(
            stores.start(
                *(stream_table(spark, data_dir, name) for name in TOPICS),
                f"{tmp_path}/progress",
            )
        )
        stores.maintain(now)
    assert_results_equal(
        stores.inventory(), run_sql(awkward_dir, STATEMENTS["serve_and_maintain"])
    )
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("work/**/*.parquet")
    )
    assert rows_on_disk == sum(table.read().count() for table in vars(stores).values())

    files_before = set(tmp_path.glob("work/**/*"))
    upkeep.maintain_stores(spark, tmp_path / "work")
    assert set(tmp_path.glob("work/**/*")) == files_before


def test_maintenance_supports_tables_written_by_single_feed_jobs(
    spark, awkward_dir, tmp_path
):
    serving.serve_enriched_transactions(spark, awkward_dir, tmp_path)
    dead_letters.route_dead_letters(spark, awkward_dir, tmp_path)
    inventory_sql = f"FROM ({STATEMENTS['serve_and_maintain']}) WHERE store IN ('payments', 'dead_letters')"
    assert_results_equal(
        upkeep.maintain_stores(spark, tmp_path), run_sql(awkward_dir, inventory_sql)
    )
    january_sql = f"FROM ({STATEMENTS['serve_enriched_transactions']}) WHERE month(transaction_time) = 1"
    assert_results_equal(
        serving.served_payments_of_month(spark, tmp_path, 202401),
        run_sql(awkward_dir, january_sql),
    )

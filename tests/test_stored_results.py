"""Tests for the persisted output and idempotency of batch jobs."""

from collections import Counter
from datetime import datetime
from fractions import Fraction

from tests import awkward
from tests.awkward import make_change_event, payment
from tests.comparing import assert_results_equal, records, run_sql, to_row_counts
from tests.statements import STATEMENTS
from tillstream.operators import settlement
from tillstream.plans import dead_letters, ingestion, replicas, serving
from tillstream.plans.common_sql import TIMED_IMAGES, VALID_PAYMENTS, enriched
from tillstream.sources.files import BATCH_BYTES_SETTING
from tillstream.storage.workspace import Workspace
from tillstream.streaming.revenue import RUNNING_TOTALS


def get_written_partitions(table_dir, commit):
    return {
        path.name.partition("=")[2]
        for path in table_dir.glob(f"data/commit={commit}-*/month_key=*")
    }


def test_cdc_snapshots_once_then_captures_only_new_changes(spark, tmp_path):
    tables = awkward.tables()
    change_logs = {
        name: rows for name, rows in tables.items() if name.endswith("_changes")
    }
    for batch in (
        {**tables, **{name: rows[::2] for name, rows in change_logs.items()}},
        change_logs,
    ):
        data_dir = awkward.write_tables(tmp_path / "data", batch)
        events_df = ingestion.capture_snapshot_then_changes(
            spark, data_dir, tmp_path / "work"
        )
    assert_results_equal(
        events_df, run_sql(data_dir, STATEMENTS["capture_snapshot_then_changes"])
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    unchanged = payment("still", "2023-10-05")
    updated = payment("moved", "2023-11-05")
    deleted = payment("gone", "2023-12-05")
    changes = [
        make_change_event(1, updated, payment("moved", "2024-01-05")),
        make_change_event(2, deleted, None),
    ]
    data_dir = awkward.write_tables(
        tmp_path / "data",
        {
            "source_transactions": [unchanged, updated, deleted],
            "transaction_changes": changes,
        },
    )
    for _ in range(2):
        merged_df = replicas.merge_transaction_changes(
            spark, data_dir, tmp_path / "work"
        )
    assert to_row_counts(
        merged_df.select("transaction_id", "transaction_time", "last_seq")
    ) == Counter(
        [("still", datetime(2023, 10, 5), None), ("moved", datetime(2024, 1, 5), 1)]
    )
    table_dir = tmp_path / "work/tables/merged_transactions"
    assert get_written_partitions(table_dir, 2) == {"202401"}
    assert len(list(table_dir.glob("commits/*.json"))) == 2


def test_expiry_deletes_files_and_skips_recent_partitions(spark, awkward_dir, tmp_path):
    for _ in range(2):
        retained_df = dead_letters.expire_dead_letters(spark, awkward_dir, tmp_path)
    assert_results_equal(
        retained_df, run_sql(awkward_dir, STATEMENTS["expire_dead_letters"])
    )
    table_dir = tmp_path / "tables/retained_dead_letters"
    assert [get_written_partitions(table_dir, commit) for commit in (1, 2, 3)] == [
        {"202402", "202403"},
        {"202401"},
        set(),
    ]


def test_compaction_counts_all_appended_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    for batch in awkward.deliveries(in_log_order=False):
        data_dir = awkward.write_tables(tmp_path / "data", batch)
    first_run_df = serving.compact_serving_months(session, data_dir, tmp_path / "work")
    assert_results_equal(
        first_run_df, run_sql(awkward_dir, STATEMENTS["compact_serving_months"])
    )
    second_run_df = serving.compact_serving_months(session, data_dir, tmp_path / "work")
    assert_results_equal(
        second_run_df, first_run_df.withColumn("rows_before", first_run_df.rows_after)
    )


def test_backfill_rerun_overwrites_previous_output(spark, awkward_dir, tmp_path):
    for _ in range(2):
        payments_df = serving.backfill_enriched_transactions(
            spark, awkward_dir, tmp_path
        )
    assert_results_equal(
        payments_df, run_sql(awkward_dir, STATEMENTS["backfill_enriched_transactions"])
    )


def test_late_window_repair_restores_full_revenue_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        serving.repair_late_windows(spark, awkward_dir, tmp_path)
    expected_sql = f"""
        SELECT window_start, merchant_id, sum(sign * amount)::DECIMAL(25,2) AS total_revenue,
               sum(sign)::BIGINT AS transaction_count
        FROM {TIMED_IMAGES} GROUP BY ALL HAVING sum(sign) > 0"""
    assert_results_equal(
        Workspace(spark, tmp_path)
        .keyed_table("repaired_revenue", RUNNING_TOTALS)
        .current(),
        run_sql(awkward_dir, expected_sql),
    )


def test_refresh_writes_only_changed_payments(spark, awkward_dir, tmp_path):
    changed_count = serving.refresh_served_names(spark, awkward_dir, tmp_path).count()
    assert serving.refresh_served_names(spark, awkward_dir, tmp_path).isEmpty()
    table = Workspace(spark, tmp_path).keyed_table(
        "refreshed_payments", serving.REFRESHED_PAYMENTS
    )
    assert (
        table.read().count()
        == run_sql(awkward_dir, f"SELECT * FROM {VALID_PAYMENTS}").num_rows
        + changed_count
    )


def test_dead_letter_replay_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        outcomes = records(
            dead_letters.replay_dead_letters(spark, awkward_dir, tmp_path)
        )
    workspace = Workspace(spark, tmp_path)
    recovered = [row for row in outcomes if row["outcome"] == "recovered"]
    assert (
        workspace.table("retry_feed", dead_letters.RETRY_FEED).read().count()
        == len(recovered)
        > 0
    )
    unresolved_df = workspace.table(
        "unresolved_letters", dead_letters.STORED_LETTERS
    ).read()
    assert unresolved_df.count() == sum(
        row["letter_count"] for row in outcomes if row not in recovered
    )


def test_files_are_loaded_once_and_defaults_fill_missing_columns_but_not_nulls(
    spark, tmp_path
):
    loads = {
        "short": "5 AS amount",
        "nulls": "string(NULL) AS currency, timestamp(NULL) AS updated_at",
        "zoneless": "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS updated_at",
    }
    for name, columns in loads.items():
        spark.sql(f"SELECT '{name}' AS transaction_id, {columns}").write.parquet(
            f"{tmp_path}/{name}"
        )
    for names in (["short"], list(loads), list(loads)):
        loaded_df = ingestion.load_payment_files(
            spark, str(tmp_path), names, tmp_path / "work"
        )
    now = datetime(2024, 3, 1)
    assert sorted(
        to_row_counts(
            loaded_df.select(
                "transaction_id", "amount", "currency", "updated_at", "ingested_at"
            )
        )
    ) == [
        ("nulls", None, None, None, now),
        ("short", 5, "VND", now, now),
        ("zoneless", None, "VND", datetime(2024, 3, 10, 2, 30), now),
    ]


def test_settlement_updates_only_exact_fraction_of_pending_payments(
    spark, awkward_dir, tmp_path
):
    candidates = records(replicas.settle_pending(spark, awkward_dir, tmp_path))
    source = records(run_sql(awkward_dir, "SELECT * FROM source_transactions"))
    settled_ids = {row["transaction_id"] for row in candidates if row["settled"]}
    assert Counter(row["transaction_id"] for row in candidates) == Counter(
        row["transaction_id"] for row in source if row["status"] == "PENDING"
    )
    assert len(settled_ids) == len(candidates) * 15 // 65

    updates = {"status": "SUCCESS", "updated_at": datetime(2024, 3, 1)}
    expected = Counter(
        tuple((row | updates if row["transaction_id"] in settled_ids else row).values())
        for row in source
    )
    assert (
        to_row_counts(
            Workspace(spark, tmp_path)
            .table("settled_payments", replicas.SETTLED_PAYMENTS)
            .read()
            .drop("settled")
        )
        == expected
    )


def test_sampling_is_exact_uniform_and_independent_of_row_order(spark, monkeypatch):
    def sample_ids(df, sample_size):
        return {
            row["id"]
            for row in records(
                df.where(settlement.exact_sample_condition(df, "id", sample_size))
            )
        }

    df = spark.range(30_000)
    sample = sample_ids(df, Fraction(1, 3))
    assert len(sample) == 10_000 and 4_800 < sum(id_ < 15_000 for id_ in sample) < 5_200
    assert (
        sample_ids(spark.range(5), 0) == set()
        and len(sample_ids(spark.range(5), 9)) == 5
    )
    monkeypatch.setattr(settlement, "SORTABLE_ROWS", 1)
    assert sample_ids(df.repartition(3), 10_000) == sample


def test_preview_returns_distinct_source_payments_up_to_limit(spark, awkward_dir):
    all_payments = run_sql(awkward_dir, f"SELECT * FROM {enriched(VALID_PAYMENTS)}")
    preview_rows = to_row_counts(serving.preview_enriched(spark, awkward_dir))
    assert len(preview_rows) == 10 and preview_rows <= to_row_counts(all_payments)
    assert_results_equal(
        serving.preview_enriched(spark, awkward_dir, rows=1_000), all_payments
    )

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_results_equal, to_row_counts
from tillstream import scratch
from tillstream.operators.versions import HighestRankSinceDelete, LastWriteWins
from tillstream.plans.upkeep import compact_tables
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout, by_month
from tillstream.storage.table import BatchId, Table
from tillstream.storage.workspace import Workspace

MONTHLY_LAYOUT = Layout("id BIGINT, time TIMESTAMP", by_month("time"), sort_by=("id",))


def rows(spark, *pairs):
    """Build a DataFrame from (id, month) pairs, where month is a month of 2024 or None."""
    values = ", ".join(
        f"({id_}, make_timestamp(2024, {month or 'NULL'}, 1, 0, 0, 0, 'UTC'))"
        for id_, month in pairs
    )
    return spark.sql(f"VALUES {values} AS given(id, time)")


def read_row_counts(table):
    return to_row_counts(table.read().select("id", "month_key"))


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, tmp_path / "new", MONTHLY_LAYOUT)
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("time", "timestamp"),
        ("month_key", "int"),
    ]
    assert table.read().isEmpty()


def test_append_writes_sorted_monthly_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, MONTHLY_LAYOUT)
    table.append(rows(spark, (3, 1), (1, 1), (9, None), (2, 1), (5, 2)))
    assert table.partitions() == {202401, 202402, None}
    (january_file,) = tmp_path.glob("data/*/month_key=202401/*.parquet")
    assert pq.ParquetFile(january_file).read()["id"].to_pylist() == [1, 2, 3]
    assert to_row_counts(table.read([None, 202402]).select("id")) == Counter(
        [(9,), (5,)]
    )


def test_replayed_batch_is_ignored_after_restart(spark, tmp_path):
    for batch, id_ in (
        (BatchId("a", 0), 1),
        (BatchId("a", 1), 2),
        (BatchId("a", 1), 3),
        (BatchId("b", 0), 4),
    ):
        Table(spark, tmp_path, MONTHLY_LAYOUT).append(
            rows(spark, (id_, 1)), batch, notes={batch.writer: id_}
        )
    table = Table(spark, tmp_path, MONTHLY_LAYOUT)
    assert read_row_counts(table) == Counter([(1, 202401), (2, 202401), (4, 202401)])
    assert table.notes() == {"a": 2, "b": 4}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, MONTHLY_LAYOUT)
    table.append(rows(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('staged'), id) AS id", "now() AS time"
            )
        )
    assert read_row_counts(table) == Counter([(1, 202401)])


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    slow_writer = Table(spark, tmp_path, MONTHLY_LAYOUT)
    fast_writer = Table(spark, tmp_path, MONTHLY_LAYOUT)
    stale_head = slow_writer._head()
    fast_writer.append(rows(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        slow_writer._commit(stale_head, rows(spark, (2, 1)))
    assert read_row_counts(slow_writer) == Counter([(1, 202401)])


def test_purge_deletes_only_files_written_by_same_instance(spark, tmp_path):
    Table(spark, tmp_path, MONTHLY_LAYOUT).append(rows(spark, (1, 1)))
    table = Table(spark, tmp_path, MONTHLY_LAYOUT)
    table.append(rows(spark, (2, 1), (3, 2)))
    snapshot_df = table.read()
    table.replace(rows(spark, (4, 1)), partitions=[202401])
    assert snapshot_df.count() == 3 and len(table.unused_folders()) == 2

    table.purge()
    (remaining_dir,) = table.unused_folders()
    assert "commit=1-" in remaining_dir and Path(remaining_dir).exists()
    assert read_row_counts(table) == Counter([(4, 202401), (3, 202402)])


def test_writer_avoids_listing_commit_log_but_detects_external_commits_after_purge(
    spark, tmp_path, monkeypatch
):
    writer = Table(spark, tmp_path, MONTHLY_LAYOUT)
    other_writer = Table(spark, tmp_path, MONTHLY_LAYOUT)
    writer.annotate({"step": 0})
    with monkeypatch.context() as patch:
        patch.delattr("tillstream.storage.folders.Folder.names")
        writer.annotate({"step": 1})
        assert writer.notes() == {"step": 1}
    for step in range(2, 9):
        other_writer.annotate({"step": step})
    other_writer.purge()
    assert (writer.version(), writer.notes()) == (9, {"step": 8})
    assert sorted(int(file.stem) for file in tmp_path.glob("commits/*.json")) == [
        1,
        2,
        3,
        9,
    ]


def test_compaction_job_merges_fragmented_partitions_of_keyed_and_unkeyed_tables(
    spark, tmp_path
):
    layout = KeyedLayout(
        "id BIGINT, value INT, revision BIGINT, is_deleted BOOLEAN",
        rule=LastWriteWins(("id",), ("revision",)),
    )
    workspace = Workspace(spark, tmp_path)
    keyed = workspace.inside("job").keyed_table("keyed", layout)
    monthly = workspace.table("monthly", MONTHLY_LAYOUT)
    for value in range(5):
        keyed.upsert(
            spark.sql(
                f"SELECT {value % 2} AS id, {value} AS value, {value == 3} AS is_deleted"
            ),
            BatchId("w", value),
        )
        monthly.append(rows(spark, (value, 1 + (value == 4))))
    assert compact_tables(spark, tmp_path, min_folders=4).count() == 9
    assert keyed.read().count() == 2 and keyed.has(BatchId("w", 4))
    assert to_row_counts(keyed.current()) == Counter([(0, 4)])
    assert sorted(Path(file).parts[-3][:8] for file in monthly.read().inputFiles()) == [
        "commit=5",
        "commit=6",
    ]
    assert len(read_row_counts(monthly)) == 5


def test_hour_pruning_keeps_all_rows_in_time_ranges(spark, tmp_path):
    table = Table(spark, tmp_path, MONTHLY_LAYOUT)
    table.append(
        spark.range(4_000).selectExpr("id", "timestamp_seconds(id * 1800) AS time")
    )
    ranges = spark.range(40).selectExpr(
        "timestamp_seconds(id * id * 3600) AS start", "if(id < 39, start, NULL) AS end"
    )
    ids = {
        id_
        for (id_,) in to_row_counts(
            table.read(table.hours_spanning(ranges, "start", "end")).select("id")
        )
    }
    assert ids >= {2 * n * n + half for n in range(40) for half in (0, 1)} | set(
        range(2 * 39 * 39, 4_000)
    )
    assert len(ids) < 1_600


@pytest.mark.parametrize(
    "rule",
    [
        LastWriteWins(("id",), ("seq",)),
        HighestRankSinceDelete(("id",), ("seq",), rank="time"),
    ],
    ids=repr,
)
def test_partition_read_handles_deleted_and_moved_rows_and_prunes_other_partitions(
    spark, tmp_path, rule
):
    def upsert(*versions):
        versions_df = spark.createDataFrame(
            versions, "id BIGINT, seq BIGINT, month INT"
        )
        time_expr = "make_timestamp(2024, month, 9, 0, 0, 0, 'UTC') AS time"
        table.upsert(
            versions_df.selectExpr(
                "id", "seq", time_expr, "month IS NULL AS is_deleted"
            )
        )

    def read_ids(month):
        return sorted(row.id for row in table.current_in([month]).collect())

    schema = "id BIGINT, seq BIGINT, time TIMESTAMP, is_deleted BOOLEAN"
    table = KeyedTable(
        spark, tmp_path, KeyedLayout(schema, by_month("time"), rule=rule)
    )
    upsert(
        *((id_, 1, 1) for id_ in (1, 1, 2, 3, 4, 5)), (2, 2, None), (3, 2, 2), (6, 1, 3)
    )
    assert read_ids(202401) == [1, 4, 5]
    for _ in range(2):
        table.consolidate()
    assert table.version() == 2 and table.read().count() == 6
    assert [path.name for path in tmp_path.glob("data/commit=2-*/month_key=*")] == [
        "month_key=202401"
    ]

    upsert((4, 3, None), (5, 3, 2))
    assert read_ids(202401) == [1] and read_ids(202402) == [3, 5]
    assert not any(
        "commit=1-" in file for file in table.current_in([202401]).inputFiles()
    )
    upsert((2, 1, 1), (3, 1, 1), (7, 4, 1))
    assert read_ids(202401) == [1, 7]


@pytest.mark.parametrize(
    "rule",
    [
        LastWriteWins(("id",), ("seq",)),
        HighestRankSinceDelete(("id",), ("seq",), rank="time"),
    ],
    ids=repr,
)
def test_compaction_does_not_affect_result_of_later_upserts(spark, tmp_path, rule):
    rng = random.Random(8)
    data = [
        (
            rng.choice([0, rng.randint(0, 60)]),
            seq,
            rng.choice([None, 1, 2, 3, 40]),
            rng.random() < 0.2,
        )
        for seq in range(600)
    ]
    versions_df = spark.createDataFrame(
        data * 2, "id BIGINT, seq BIGINT, day INT, is_deleted BOOLEAN"
    )
    versions_df = versions_df.selectExpr(
        "id", "seq", "timestamp_seconds(day * 86400) AS time", "is_deleted"
    )
    table = KeyedTable(
        spark,
        tmp_path,
        KeyedLayout(versions_df.schema.toDDL(), by_month("time"), rule=rule),
    )
    table.upsert(versions_df.where("seq % 4 > 0"))
    table.compact()
    assert table.read().count() < 200
    table.upsert(versions_df.where("seq % 4 = 0"))
    assert_results_equal(table.current(), rule.resolve(versions_df))


@pytest.mark.parametrize(
    "rule",
    [
        LastWriteWins(("id",), ("seq",)),
        HighestRankSinceDelete(("id",), ("seq",), rank="time"),
    ],
    ids=repr,
)
def test_column_pruned_read_matches_projection_of_full_read(spark, tmp_path, rule):
    rng = random.Random(9)
    data = [
        (
            rng.choice([None, rng.randint(0, 60)]),
            seq,
            rng.choice([None, 1, 40]),
            rng.random() < 0.2,
        )
        for seq in range(200)
    ]
    data += [(id_, None, 1, False) for id_ in range(70)]
    versions_df = spark.createDataFrame(
        data * 2, "id BIGINT, seq BIGINT, day INT, is_deleted BOOLEAN"
    )
    versions_df = versions_df.selectExpr("*", "timestamp_seconds(day * 86400) AS time")
    table = KeyedTable(
        spark,
        tmp_path,
        KeyedLayout(versions_df.schema.toDDL(), by_month("time"), rule=rule),
    )
    assert table.current(columns=["day"]).isEmpty()
    table.upsert(versions_df)
    for columns in (["day"], ["seq", "id"]):
        assert_results_equal(
            table.current(columns=columns), table.current().select(columns)
        )


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    assert scratch.shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(scratch, "is_single_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        scratch.shared_folder(spark)

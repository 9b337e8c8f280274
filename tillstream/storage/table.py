"""Parquet tables with atomic, idempotent writes.

Spark's overwrite modes delete before they commit, can't empty a partition and can't read the table they
replace. So every write goes to a new folder, and one small commit file then lists the folders that make up
the table. A crash before that file is written leaves the table unchanged. A table has one writer at a time.

    <table>/commits/000000000002.json
    <table>/data/commit=2-9f1c.../month_key=202401/part-*.parquet
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.joins import join_null_safe, filter_by_keys
from tillstream.scratch import cached
from tillstream.storage.folders import Folder
from tillstream.storage.hours import HourRanges
from tillstream.storage.layout import Layout, layout_from_dict

# How long replaced folders are retained for readers that started before the replacement.
READER_GRACE_PERIOD = timedelta(hours=6)

# Selects partitions by number or by hour range. None selects all partitions.
PartitionFilter = Collection[int | None] | HourRanges | None


class BatchId(NamedTuple):
    """Idempotency key that lets a table skip a replayed write. Numbers increase monotonically per writer."""

    writer: str
    number: int = 0


INITIAL_LOAD = BatchId("initial-load")
ROW_TAG_COLUMN = "_row_tag"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _DataFolder(NamedTuple):
    folder: str
    partition: int | None

    @property
    def version(self) -> int:
        """The version of the commit that added this folder."""
        return int(self.folder.removeprefix("data/commit=").partition("-")[0])


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    parts: list[_DataFolder] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    layout: dict | None = None

    @classmethod
    def from_json(cls, text: str) -> "_Commit":
        data = json.loads(text)
        return cls(
            **{**data, "parts": [_DataFolder(*part[:2]) for part in data["parts"]]}
        )

    @property
    def file(self) -> str:
        return f"commits/{self.version:012d}.json"

    def has(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def parts_in(self, partitions: PartitionFilter) -> list[_DataFolder]:
        return [
            part
            for part in self.parts
            if partitions is None or part.partition in partitions
        ]


def _read_latest_commit(root: Folder) -> _Commit:
    commit_files = root.names("commits")
    return (
        _Commit.from_json(root.read_text(f"commits/{commit_files[-1]}"))
        if commit_files
        else _Commit()
    )


def read_stored_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return the layout from the latest commit of the table at `path`, or None if the table doesn't exist."""
    layout_dict = _read_latest_commit(Folder(spark, path)).layout
    return layout_dict and layout_from_dict(layout_dict)


class Table:
    """A Parquet table backed by a commit log. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark, self.layout = spark, layout
        self._root = Folder(spark, path)
        self._own: set[str] = set()
        self._own_replaced_at: dict[str, float] = {}
        self._own_last: _Commit | None = None

    @property
    def path(self) -> str:
        return self._root.path

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._head().version

    def notes(self) -> dict:
        """Return the commit metadata: small values that writers committed together with their rows."""
        return self._head().notes

    def has(self, batch: BatchId) -> bool:
        return self._head().has(batch)

    def partitions(self, min_folders: int = 1) -> set[int | None]:
        """Return the partitions that have at least `min_folders` data folders (one per write)."""
        folder_counts = Counter(part.partition for part in self._head().parts)
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }

    def hours_spanning(
        self, df: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> HourRanges:
        """Build a `read` filter covering each row's `start` through its `end`, open-ended if there is no `end`."""
        if not self.partitions() - {None}:
            return HourRanges([], set())
        end_column = F.lit(None).cast("timestamp") if end is None else end
        return HourRanges.spanning(df, start, end_column, self.layout.partitioning)

    def read(
        self, partitions: PartitionFilter = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, with the partition column last. Later writes don't affect the result.

        `partitions` limits which partitions or hours are scanned, and `matching` filters the rows with a semi join
        on its columns.
        """
        parts = self._head().parts_in(partitions)
        df = self._load(parts)
        if parts and isinstance(partitions, HourRanges):
            df = df.where(partitions.hold(self.layout.partitioning.column))
        return filter_by_keys(df, matching) if parts and matching is not None else df

    def read_tagged(self, partitions: PartitionFilter = None) -> DataFrame:
        """Like `read`, but add `ROW_TAG_COLUMN`, a hash of file path and row index that distinguishes duplicates."""
        row_tag = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        return self.read(partitions).withColumn(
            ROW_TAG_COLUMN, row_tag if self._head().parts_in(partitions) else F.lit(0)
        )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, notes: Mapping | None = None
    ) -> None:
        """Append `df`, unless `batch` is already committed."""
        head = self._head()
        if not head.has(batch):
            self._commit(head, df, batch=batch, notes=notes)

    def annotate(self, notes: Mapping) -> None:
        """Write `notes` in a metadata-only commit."""
        self._commit(self._head(), None, notes=notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int | None] | None = None,
        batch: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite `partitions`, or the whole table, with `df`, unless `batch` is already committed."""
        head = self._head()
        if not head.has(batch):
            self._commit(head, df, head.parts_in(partitions), batch, notes)

    def retain(
        self,
        retained_df: DataFrame,
        id_columns: Sequence[str],
        notes: Mapping | None = None,
    ) -> None:
        """Keep only the `read_tagged` rows found in `retained_df`, rewriting just the partitions that lose rows.

        `retained_df` needs only the partition column, `id_columns` and the row tag, which together identify a row.
        It must break ties between duplicates by the row tag, so that it is deterministic if partly recomputed.
        """
        (partition_column,) = self.layout.partition_columns
        join_keys = [partition_column, *id_columns, ROW_TAG_COLUMN]
        with cached(retained_df.select(join_keys)) as keys_df:
            deltas_df = (
                self.read()
                .selectExpr(partition_column, "1 AS sign")
                .union(keys_df.selectExpr(partition_column, "-1"))
            )
            affected_partitions = {
                partition
                for partition, num_dropped in deltas_df.groupBy(partition_column)
                .sum("sign")
                .collect()
                if num_dropped
            }
            if affected_partitions:
                df = join_null_safe(
                    self.read_tagged(affected_partitions),
                    keys_df,
                    join_keys,
                    "left_semi",
                )
                self.replace(df, affected_partitions, notes=notes)
            elif notes:
                self.annotate(notes)

    def compact(self, partitions: Collection[int | None] | None = None) -> None:
        """Compact each partition independently into a single folder. Keyed tables also drop obsolete versions."""
        df = self._fold(self.read(partitions))
        self.replace(
            df if self.layout.partitioning else df.hint("rebalance"), partitions
        )

    def purge(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete the files that this instance wrote and then replaced at least `grace_period` ago."""
        cutoff = time.monotonic() - grace_period.total_seconds()
        for name in [
            name
            for name, replaced_at in self._own_replaced_at.items()
            if replaced_at <= cutoff
        ]:
            self._root.remove(name)
            del self._own_replaced_at[name]

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by earlier or crashed runs. They are safe to delete while no job is running."""
        referenced_folders = {part.folder for part in self._head().parts}
        all_folders = (
            part.folder
            for name in self._root.names("data")
            for part in self._parts_under(f"data/{name}")
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _fold(self, df: DataFrame) -> DataFrame:
        """Compaction hook for reducing `df` to fewer rows that are equivalent regardless of the table's other rows."""
        return df

    def _head(self) -> _Commit:
        """Return the latest commit. If this instance wrote it, skip listing the potentially long commit log."""
        if self._own_last and not self._root.exists(
            _Commit(self._own_last.version + 1).file
        ):
            return self._own_last
        return _read_latest_commit(self._root)

    def _load(self, parts: Collection[_DataFolder]) -> DataFrame:
        schema = ", ".join(
            [
                self.layout.columns,
                *(f"{name} INT" for name in self.layout.partition_columns),
            ]
        )
        if not parts:
            return self.spark.sql(
                f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS empty) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/{part.folder}" for part in parts)).drop(
            "commit"
        )

    def _parts_under(self, folder: str) -> list[_DataFolder]:
        if not self.layout.partitioning:
            return [_DataFolder(folder, None)]
        partition_values = {
            f"{folder}/{name}": name.partition("=")[2]
            for name in self._root.names(folder)
        }
        return [
            _DataFolder(name, None if value == _NULL_PARTITION else int(value))
            for name, value in partition_values.items()
        ]

    def _write(self, df: DataFrame, folder: str) -> list[_DataFolder]:
        schema = StructType.fromDDL(self.layout.columns)
        df = df.selectExpr(*schema.names).to(schema)
        partition_columns = self.layout.partition_columns
        if partition_columns:
            # Rebalancing spreads a large partition over many tasks and keeps a small one in a single file.
            df = df.withColumn(*partition_columns, self.layout.partition_of_row()).hint(
                "rebalance", *partition_columns
            )
        if self.layout.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.layout.sort_by)
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_columns or None)
        return self._parts_under(folder)

    def _commit(
        self,
        head: _Commit,
        df: DataFrame | None,
        replaced_parts: Collection[_DataFolder] = (),
        batch: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        added_parts = (
            []
            if df is None
            else self._write(df, f"data/commit={head.version + 1}-{uuid.uuid4().hex}")
        )
        commit = _Commit(
            version=head.version + 1,
            parts=[part for part in head.parts if part not in replaced_parts]
            + added_parts,
            batches=(
                {**head.batches, batch.writer: batch.number} if batch else head.batches
            ),
            notes={**head.notes, **(notes or {})},
            layout=asdict(self.layout),
        )
        commit_json = json.dumps(asdict(commit))
        self._root.publish_text(commit.file, commit_json)

        obsolete_paths = self._own & {
            head.file,
            *(part.folder for part in replaced_parts),
        }
        self._own = (self._own - obsolete_paths) | {part.folder for part in added_parts}
        # Never purge the first commit after a change of writer: the previous writer needs it to detect a stale head.
        if head is self._own_last or not head.version:
            self._own.add(commit.file)
        self._own_last = _Commit.from_json(commit_json)
        self._own_replaced_at.update(dict.fromkeys(obsolete_paths, time.monotonic()))
        self.purge(READER_GRACE_PERIOD)

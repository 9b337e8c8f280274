"""Merge-on-read tables with one current row per key.

An upsert only appends new versions, so its cost scales with the batch rather than the table. Reads merge
the versions of each key, and compaction drops those that can no longer affect the result.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import filter_by_keys
from tillstream.operators.versions import DELETED_COLUMN
from tillstream.storage.layout import KeyedLayout
from tillstream.storage.table import ROW_TAG_COLUMN, BatchId, PartitionFilter, Table

# If the layout has this column, it is populated with a number that increases with every upsert. Within an upsert,
# deletes are ordered first.
REVISION_COLUMN = "revision"
# Commit metadata key for the last commit that left each key with only its current version and latest tombstone.
_CONSOLIDATED = "consolidated"


class KeyedTable(Table):
    layout: KeyedLayout

    def upsert(
        self, df: DataFrame, batch: BatchId | None = None, notes: Mapping | None = None
    ) -> None:
        """Append new row versions. A row with `is_deleted` set to true is a tombstone for its key."""
        flagged_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        self.append(
            flagged_df.withColumn(
                REVISION_COLUMN,
                F.expr(f"{2 * self.version()}L + int(NOT {DELETED_COLUMN})"),
            ),
            batch,
            notes,
        )

    def restate(
        self,
        df: DataFrame,
        stale_df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """In one commit, delete the current rows in `stale_df` and upsert `df`, which may reinsert some keys."""
        tombstones_df = stale_df.selectExpr(*df.columns, f"true AS {DELETED_COLUMN}")
        self.upsert(tombstones_df.union(df.selectExpr("*", "false")), batch, notes)

    def current(
        self,
        partitions: PartitionFilter = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the current row for each key that is not deleted.

        `partitions` must contain the versions that determine the requested keys' state, and `matching` may have
        only key columns. Pass `columns` for column pruning: a later `select` doesn't prune the scan or the shuffle.
        """
        versions_df = self.read(partitions, matching)
        if not columns:
            return self._resolve(versions_df)
        rule = self.layout.rule
        value_columns = [
            name
            for name in versions_df.columns
            if name in (*columns, DELETED_COLUMN) and name not in rule.columns
        ]
        return rule.resolve(
            versions_df.select(*rule.columns, *value_columns), *value_columns
        ).select(*columns)

    def current_in(self, partitions: Collection[int]) -> DataFrame:
        """Return the `current` rows in `partitions`, accounting for deletes and keys that move between partitions.

        From other partitions, this reads only data written since `consolidate`. Their older data is searched only
        for keys written to `partitions` since then, because those writes may be stale retries.
        """
        head = self._head()
        recent_parts = [
            part
            for part in head.parts
            if part.version > head.notes.get(_CONSOLIDATED, 0)
        ]
        pruned_parts = [
            part
            for part in head.parts
            if part not in recent_parts and part.partition not in partitions
        ]
        versions_df = self._load(
            [part for part in head.parts if part not in pruned_parts]
        )
        recent_target_parts = [
            part for part in recent_parts if part.partition in partitions
        ]
        if recent_target_parts and pruned_parts:
            keys_df = self._load(recent_target_parts).select(*self.layout.rule.keys)
            versions_df = versions_df.union(
                filter_by_keys(self._load(pruned_parts), keys_df)
            )
        return self._resolve(versions_df).where(
            self.layout.partition_of_row().isin(list(partitions))
        )

    def consolidate(self) -> None:
        """Keep only each key's current version and latest tombstone in a partitioned table. `current` is unaffected.

        Unlike `compact`, this works across partitions and drops lower-ranked versions. A late-arriving delete
        that is older than stored versions can therefore no longer make one of those current.
        """
        head = self._head()
        if any(part.version > head.notes.get(_CONSOLIDATED, 0) for part in head.parts):
            id_columns = [
                *self.layout.rule.columns,
                *[DELETED_COLUMN] * self.layout.has_deletes,
            ]
            versions_df = self.read_tagged().select(
                *id_columns, *self.layout.partition_columns, ROW_TAG_COLUMN
            )
            self.retain(
                self.layout.rule.deciding(versions_df, ROW_TAG_COLUMN),
                id_columns,
                {_CONSOLIDATED: head.version + 1},
            )

    def _resolve(self, versions_df: DataFrame) -> DataFrame:
        return self.layout.rule.resolve(
            versions_df.drop(*self.layout.partition_columns)
        ).drop(REVISION_COLUMN)

    def _fold(self, df: DataFrame) -> DataFrame:
        return self.layout.rule.fold(df, within=self.layout.partition_columns)

"""Merge rules that select the current version of each key, regardless of duplicates or input order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_null_safe
from tillstream.operators.timeline import RunningAggregate, Timeline

DELETED_COLUMN = "is_deleted"


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by `order_cols`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    # If the sort key covers all non-key columns, use max() to avoid sorting and shuffling a second copy of them.
    latest_expr = (
        f"max({_struct_sql(order_cols)})"
        if set(value_cols) == set(order_cols)
        else f"max_by({_struct_sql(value_cols)}, {_struct_sql(order_cols)})"
    )
    latest_df = df.groupBy(*keys).agg(F.expr(f"{latest_expr} AS _winner"))
    return latest_df.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class LastWriteWins:
    """Keep the latest version of each key by `order`. The key is deleted if that version is marked `is_deleted`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.keys, *self.order

    def deciding(self, versions: DataFrame, *tie_breakers: str) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        return get_latest_records(versions, self.keys, [*self.order, *tie_breakers])

    def resolve(self, versions: DataFrame, *tie_breakers: str) -> DataFrame:
        latest_df = self.deciding(versions, *tie_breakers)
        return (
            latest_df.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
            if DELETED_COLUMN in versions.columns
            else latest_df
        )

    def fold(self, versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Drop superseded versions per `within` group. Tombstones are kept to suppress late-arriving older versions."""
        return get_latest_records(versions, [*within, *self.keys], self.order)


@dataclass(frozen=True)
class HighestRankSinceDelete:
    """Keep each key's version with the highest `rank` since its last delete by `order`. Ties go to the latest."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    rank: str

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.keys, *self.order, self.rank

    def deciding(self, versions: DataFrame, *tie_breakers: str) -> DataFrame:
        """Return each key's current version, plus its latest tombstone to suppress late-arriving older versions."""
        current_df = self.resolve(versions, *tie_breakers).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        return current_df.unionByName(
            get_latest_records(
                versions.where(DELETED_COLUMN), self.keys, [*self.order, *tie_breakers]
            )
        )

    def resolve(self, versions: DataFrame, *tie_breakers: str) -> DataFrame:
        sort_key = _struct_sql(self.order)
        deletes = (
            versions.where(DELETED_COLUMN)
            .groupBy(*self.keys)
            .agg(F.expr(f"max({sort_key}) AS _deleted_at"))
        )
        candidates = join_null_safe(
            versions.where(f"NOT {DELETED_COLUMN}"), deletes, self.keys, "left"
        )
        candidates = candidates.where(
            f"_deleted_at IS NULL OR {sort_key} > _deleted_at"
        ).drop("_deleted_at", DELETED_COLUMN)
        ranking_cols = [
            self.rank,
            *self.order,
            *(name for name in tie_breakers if name != DELETED_COLUMN),
        ]
        return get_latest_records(candidates, self.keys, ranking_cols)

    def fold(self, versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Drop versions superseded by a later delete or a later version of equal or higher rank.

        A later, lower-ranked version is kept: a late-arriving delete between the two could still make it current.
        """
        ranking_key = _struct_sql([self.rank, *self.order])
        timeline = Timeline.of(versions, [*within, *self.keys], self.order).distinct()
        timeline = timeline.scan(
            _deleted_later=RunningAggregate("max", DELETED_COLUMN, ahead=True),
            _best_later=RunningAggregate(
                "max", f"if({DELETED_COLUMN}, NULL, {ranking_key})", ahead=True
            ),
        )
        keep_condition = f"_deleted_later IS NOT TRUE AND ({DELETED_COLUMN} OR _best_later IS NULL OR {ranking_key} > _best_later)"
        return timeline.rows.where(keep_condition).drop("_deleted_later", "_best_later")


MergeRule = LastWriteWins | HighestRankSinceDelete

"""Table layout definitions: schema, partitioning, sort order and merge rule."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.times import month_key, week_key
from tillstream.operators.versions import (
    DELETED_COLUMN,
    HighestRankSinceDelete,
    LastWriteWins,
    MergeRule,
)

NUM_KEY_BUCKETS = 16

_PARTITION_TRANSFORMS = {
    "month_key": month_key,
    "week_key": week_key,
    "key_bucket": lambda key: F.pmod(F.hash(key), F.lit(NUM_KEY_BUCKETS)),
}


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by month, week or hash bucket of `column`. `name` selects the transform."""

    name: str
    column: str

    def number(self, value: Column | str) -> Column:
        """Return the partition number of `value`. Time partitions are numbered in chronological order."""
        return _PARTITION_TRANSFORMS[self.name](value)


def by_month(time_column: str) -> Partitioning:
    return Partitioning("month_key", time_column)


def by_week(time_column: str) -> Partitioning:
    return Partitioning("week_key", time_column)


def by_bucket(key_column: str) -> Partitioning:
    return Partitioning("key_bucket", key_column)


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. `columns` is a DDL string. Rows are ordered by `sort_by` within each file."""

    columns: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    def partition_of_row(self) -> Column:
        """Return each row's partition number, or null if its timestamp is null or the table is unpartitioned."""
        return (
            self.partitioning.number(self.partitioning.column)
            if self.partitioning
            else F.lit(None).cast("int")
        )


@dataclass(frozen=True, kw_only=True)
class KeyedLayout(Layout):
    """The layout of a table that stores versions of keyed rows, which `rule` merges on read."""

    rule: MergeRule

    @property
    def has_deletes(self) -> bool:
        return f"{DELETED_COLUMN} BOOLEAN" in self.columns


def layout_from_dict(data: dict) -> Layout:
    """Deserialize a layout from the output of `dataclasses.asdict`."""
    base_args = (
        data["columns"],
        data["partitioning"] and Partitioning(**data["partitioning"]),
        tuple(data["sort_by"]),
    )
    if "rule" not in data:
        return Layout(*base_args)
    keys = tuple(data["rule"]["keys"])
    order = tuple(data["rule"]["order"])
    rank = data["rule"].get("rank")
    return KeyedLayout(
        *base_args,
        rule=(
            HighestRankSinceDelete(keys, order, rank)
            if rank
            else LastWriteWins(keys, order)
        ),
    )

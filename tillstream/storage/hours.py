"""Time ranges that a batch can affect, used for partition pruning and predicate pushdown on history tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, micros, to_period_index
from tillstream.storage.layout import Partitioning

# Above this limit, ranges are merged across their smallest gaps to keep the predicate short.
MAX_HOUR_RANGES = 24
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class HourRanges:
    """Inclusive ranges of epoch `hours` and of the `partitions` that contain them."""

    hours: list[list[int]]
    partitions: set[tuple[int, int]]

    @classmethod
    def spanning(
        cls,
        df: DataFrame,
        start: Column | str,
        end: Column | str,
        partitioning: Partitioning,
    ) -> Self:
        """Build ranges covering each row's `start` through its `end`. A null `end` leaves the range open-ended.

        One row is collected per start hour, so the result size is bounded by the time span of the data.
        """
        upper_bounds = (to_period_index(end, HOUR), partitioning.number(end))
        spans = df.groupBy(to_period_index(start, HOUR), partitioning.number(start))
        spans = spans.agg(
            *(F.max(F.coalesce(bound, F.lit(_MAX_LONG))) for bound in upper_bounds)
        ).collect()
        spans = sorted(span for span in spans if span[0] is not None)
        hours = _merge_ranges([(span[0], span[2]) for span in spans], 1)
        gaps = sorted(
            next_range[0] - prev_range[1]
            for prev_range, next_range in zip(hours, hours[1:])
        )
        if len(hours) > MAX_HOUR_RANGES:
            hours = _merge_ranges(hours, gaps[-MAX_HOUR_RANGES])
        return cls(hours, {(span[1], span[3]) for span in spans})

    def __contains__(self, partition: int | None) -> bool:
        return partition is not None and any(
            start <= partition <= end for start, end in self.partitions
        )

    def hold(self, time_column: str) -> Column:
        """Build a predicate that `time_column` is in these hours. Literal bounds let Parquet skip row groups."""

        def to_timestamp_sql(epoch_micros: int) -> str:
            return f"timestamp_micros({min(max(epoch_micros, -_MAX_LONG - 1), _MAX_LONG)}L)"

        bounds = (
            (
                to_timestamp_sql(start * micros(HOUR)),
                to_timestamp_sql((end + 1) * micros(HOUR) - 1),
            )
            for start, end in self.hours
        )
        return F.expr(
            " OR ".join(
                f"{time_column} >= {low} AND {time_column} <= {high}"
                for low, high in bounds
            )
            or "false"
        )


def _merge_ranges(sorted_ranges: list, max_gap: int) -> list[list[int]]:
    """Merge sorted ranges wherever one starts at most `max_gap` after the previous one ends."""
    merged = []
    for start, end in sorted_ranges:
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sorts all rows of that key in a single task. This module samples the input to detect
hot keys and choose cut points that split them into ordered chunks. Windows then run per key and chunk, and are
combined with partial aggregates from a summary with one row per chunk. Cut points only affect load balancing:
results are exact regardless of their position. With no hot keys, the plan is a regular window.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are never split.
MIN_CHUNK_ROWS_SETTING = "spark.tillstream.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
# Caps the size of the sample, the cut point list and the broadcast summary, regardless of input size.
MAX_CUTS = 16_384
SAMPLES_PER_CHUNK = 32
CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over a key's preceding rows (following if `ahead`), ignoring nulls."""

    function: Literal["sum", "max", "nearest"]
    value: str
    ahead: bool = False

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
        agg_expr = (
            f"last({self.value}, true)"
            if self.function == "nearest"
            else f"{self.function}({self.value})"
        )
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        ordering = ", ".join(
            f"{name} {'DESC' if self.ahead else 'ASC'}" for name in order_cols
        )
        return f"{agg_expr} OVER ({partition_clause} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def of_chunk(self, order_cols: Sequence[str]) -> str:
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        sort_key = f"if(({self.value}) IS NULL, NULL, struct({', '.join(order_cols)}))"
        return f"{'min_by' if self.ahead else 'max_by'}({self.value}, {sort_key})"

    def combining(self, *parts: str) -> str:
        """Return SQL that merges the partial aggregates in `parts`, which must be ordered nearest first."""
        if self.function == "sum":
            return " + ".join(f"coalesce({part}, 0)" for part in parts)
        return f"{'greatest' if self.function == 'max' else 'coalesce'}({', '.join(parts)}, NULL)"


def sum_before(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value)


def sum_after(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value, ahead=True)


def max_before(value: str) -> RunningAggregate:
    return RunningAggregate("max", value)


def last_before(value: str) -> RunningAggregate:
    return RunningAggregate("nearest", value)


def first_after(value: str) -> RunningAggregate:
    return RunningAggregate("nearest", value, ahead=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. Successive scans share one shuffle.

    >>> Timeline.of(changes, ["transaction_id"], ["seq"]).scan(previous_seq=last_before("seq")).rows
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_keys: frozenset[int] = frozenset()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Build a timeline, choosing cut points by counting and sampling `rows`, or the cheaper proxy `like`.

        `rows` must be deterministic. Null is treated as a regular key and sorts first. Order columns must be
        integers, strings or timestamps. If `keys` is empty, all rows form one sequence.
        """
        cuts = _choose_cuts(
            _with_sort_keys(rows if like is None else like, keys, order_cols),
            has_keys=bool(keys),
        )
        if not cuts:
            return cls(rows, tuple(keys), tuple(order_cols))
        chunked = _assign_chunk_ids(_with_sort_keys(rows, keys, order_cols), cuts)
        return cls(
            chunked,
            tuple(keys),
            tuple(order_cols),
            frozenset(key_hash for key_hash, _ in cuts),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_key", "_chunk")

    def where(self, condition: Column | str) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def distinct(self) -> Self:
        """Deduplicate rows. Doing this after building the timeline avoids a shuffle during sampling."""
        return replace(self, _rows=self._rows.distinct())

    def scan(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each running aggregate. With no values to aggregate, sums are 0 and the others null."""
        df, partition_cols = self._rows, self.keys
        if self.cut_keys:
            partition_cols = ("_key", *self.keys, "_chunk")
            # Wrap the join keys in a struct to make the join null-safe.
            df = df.withColumn("_group", F.struct("_key", *self.keys))
            df = df.join(
                F.broadcast(self._carried(df, aggregates)), ["_group", "_chunk"], "left"
            )
        agg_exprs = []
        for name, agg in aggregates.items():
            carry_cols = [f"_carried_{name}"] if self.cut_keys else []
            agg_exprs.append(
                f"{agg.combining(agg.over(partition_cols, self.order), *carry_cols)} AS {name}"
            )
        return replace(self, _rows=df.selectExpr(*self._rows.columns, *agg_exprs))

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each hot key chunk, aggregate the preceding or following chunks. Returns at most 2 * MAX_CUTS rows."""
        summary = (
            rows.where(_has_key_in(self.cut_keys))
            .groupBy("_group", "_chunk")
            .agg(
                *(
                    F.expr(f"{agg.of_chunk(self.order)} AS {name}")
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_exprs = (
            f"{replace(agg, value=name).over(['_group'], ['_chunk'])} AS _carried_{name}"
            for name, agg in aggregates.items()
        )
        return summary.selectExpr("_group", "_chunk", *carry_exprs)


def _with_sort_keys(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `_key`, the hash of the keys, and `_place`, a global sort key that keeps each key's rows contiguous."""
    dtypes = dict(rows.dtypes)
    order_exprs = (
        f"unix_micros({name}) AS {name}" if dtypes[name] == "timestamp" else name
        for name in order_cols
    )
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(keys) or 0}) AS _key")
    return hashed.selectExpr("*", f"struct(_key, {', '.join(order_exprs)}) AS _place")


def _choose_cuts(keyed_df: DataFrame, has_keys: bool) -> list[tuple[int, str]]:
    """Return ascending cut points, as (key hash, JSON sort key), that split hot keys into similarly sized chunks."""
    spark = keyed_df.sparkSession
    min_chunk_rows = int(
        spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
    )
    if not has_keys:
        min_chunk_rows = min(min_chunk_rows, SAMPLES_PER_CHUNK)
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    row_count = keyed_df.count()
    chunk_rows = max(
        min_chunk_rows, row_count // min(num_tasks * CHUNKS_PER_TASK, MAX_CUTS // 2)
    )
    if row_count <= chunk_rows:
        return []
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_rows)
    return (
        keyed_df.select("_key", "_place")
        .sample(samples_per_chunk / chunk_rows, seed=0)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _key ORDER BY _place) AS number"
        )
        .where(f"number % {samples_per_chunk} = 0")
        .orderBy("_place")
        .selectExpr("_key", "to_json(_place)")
        .take(MAX_CUTS)
    )


def _has_key_in(hashes: Iterable[int]) -> Column:
    return F.expr(f"_key IN ({', '.join(map(str, sorted(hashes)))})")


def _assign_chunk_ids(
    keyed_df: DataFrame, cuts: Sequence[tuple[int, str]]
) -> DataFrame:
    """Add `_chunk`: for hot keys, the number of cut points at or before the row (by binary search), otherwise 0."""
    sort_key_type = keyed_df.schema["_place"].dataType.simpleString()
    boundaries = F.from_json(
        F.lit(f"[{','.join(sort_key for _, sort_key in cuts)}]"),
        f"array<{sort_key_type}>",
    )
    steps = F.lit([2**bit for bit in reversed(range(len(cuts).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= F.col("_place"), index + step
        ).otherwise(index)

    chunk_id = F.when(
        _has_key_in({key_hash for key_hash, _ in cuts}),
        F.aggregate(steps, F.lit(0), advance_index),
    )
    return keyed_df.withColumn("_chunk", F.coalesce(chunk_id, F.lit(0))).drop("_place")

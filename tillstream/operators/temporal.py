"""As-of joins, SCD Type 2 history and rolling sums, implemented with ordered scans instead of range joins."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import micros
from tillstream.operators.timeline import Timeline, first_after, last_before, sum_before


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    extend_first: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with the `version` in effect for each row's key as of `time_col`.

    `versions_df` must have the `key` column, `committed_at`, `seq` and a non-null `version`. Ties on commit time
    are broken by the highest `seq`. Rows that predate all versions get null, or the first version if
    `extend_first` is set. If `df` is expensive to compute, pass a cheaper DataFrame with the same first column,
    keys and timestamps as `like` to use for hot key detection.
    """
    version_events = versions_df.selectExpr(
        key,
        "unix_micros(committed_at) AS _time",
        "0 AS _side",
        "seq AS _tie",
        "version AS _version",
    )
    # Hash the first column as a tie-breaker so rows with the same key and timestamp can still be split into chunks.
    row_exprs = (
        "*",
        f"unix_micros({time_col}) AS _time",
        "1 AS _side",
        f"xxhash64({df.columns[0]}) AS _tie",
    )
    merged = df.selectExpr(*row_exprs).unionByName(
        version_events.distinct(), allowMissingColumns=True
    )
    if extend_first:
        first_versions = version_events.groupBy(key, "_side").agg(
            F.expr("min_by(_version, struct(_time, _tie)) AS _version")
        )
        # These rows get a null `_time`, so they sort first.
        merged = merged.unionByName(first_versions, allowMissingColumns=True)
    sampling_df = (
        (df if like is None else like)
        .selectExpr(*row_exprs)
        .unionByName(version_events, allowMissingColumns=True)
    )
    timeline = Timeline.of(merged, [key], ["_time", "_side", "_tie"], like=sampling_df)
    return (
        timeline.scan(**{output_col: last_before("_version")})
        .rows.where("_side = 1")
        .selectExpr(*df.columns, output_col)
    )


def build_scd2_history(
    changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table from a change log, with a numbered version for each change to `tracked_cols`.

    A version is closed by the next version or by a delete.
    """
    fields = ", ".join(f"after.{name}" for name in tracked_cols)
    states = changes.selectExpr(
        key,
        "seq",
        "committed_at",
        f"struct(after IS NOT NULL AS exists, {fields}) AS state",
    )
    timeline = (
        Timeline.of(states, [key], ["seq"])
        .distinct()
        .scan(earlier_state=last_before("state"))
    )
    transitions = timeline.where("NOT state <=> earlier_state")
    periods = transitions.scan(
        earlier_versions=sum_before("int(state.exists)"),
        valid_to=first_after("committed_at"),
    )
    return periods.rows.where("state.exists").selectExpr(
        key,
        "earlier_versions + 1 AS version_number",
        *(f"state.{name}" for name in tracked_cols),
        "committed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    sum_exprs: Mapping[str, str],
    include_now: bool,
) -> DataFrame:
    """Add a per-key rolling sum of each SQL expression in `sum_exprs` over rows at most `lookback` earlier.

    Rows with the same timestamp, including the current row, count only if `include_now` is set. Each row is added
    to a running total and subtracted `lookback` later, so the cost is independent of the number of rows per window.
    """
    # At a given timestamp, totals are read in phase 1: after phase 0 updates and before phase 2 updates.
    add_event = f"0L, {0 if include_now else 2}, 1"
    read_event = "0L, 1, 0"
    remove_event = f"{micros(lookback)}L, 2, -1"
    events = df.selectExpr(
        "*",
        f"stack(3, {add_event}, {read_event}, {remove_event}) AS (_delay, _phase, _sign)",
    ).selectExpr(
        *keys,
        f"unix_micros({time_col}) + _delay AS _time",
        "_phase",
        f"xxhash64({df.columns[0]}) AS _tie",
        f"if(_sign = 0, struct({', '.join(df.columns)}), NULL) AS _row",
        *(
            f"CASE _sign WHEN 1 THEN {expr} WHEN -1 THEN -({expr}) END AS _{name}"
            for name, expr in sum_exprs.items()
        ),
    )
    totals = Timeline.of(events, keys, ["_time", "_phase", "_tie"]).scan(
        **{n: sum_before(f"_{n}") for n in sum_exprs}
    )
    return totals.rows.where("_phase = 1").selectExpr("_row.*", *sum_exprs)

"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.timeline import Timeline, sum_after, sum_before


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute per key `value_count` and one column per percentile p: the value at 1-based rank ceil(n * p / 100).

    `histogram` has one row per key and integer value, with its `frequency`. Spark's built-in exact percentile holds
    all distinct values of a group in one task's memory; cumulative counts avoid that limit.
    """
    ranked = Timeline.of(histogram, keys, [value_col]).scan(
        below=sum_before("frequency"), above=sum_after("frequency")
    )
    cumulative = ranked.rows.selectExpr(
        "*", "below + frequency AS position", "below + frequency + above AS size"
    )
    percentile_exprs = (
        F.expr(
            f"min(if(position * 100 >= size * {percentile}, {value_col}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("frequency").alias("value_count"), *percentile_exprs
    )

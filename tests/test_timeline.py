import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.comparing import records
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.temporal import with_rolling_sums
from tillstream.operators.timeline import (
    MIN_CHUNK_ROWS_SETTING,
    Timeline,
    first_after,
    last_before,
    max_before,
    sum_after,
    sum_before,
)

MEASURES = {
    "sum_before": sum_before("value"),
    "sum_after": sum_after("value"),
    "max_before": max_before("value"),
    "last_before": last_before("value"),
    "first_after": first_after("value"),
}


def generate_skewed_rows(count):
    """Generate rows with a hot key, a hot null key and many low-frequency keys.

    Values are sparse enough that some chunks contain only nulls.
    """
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randint(0, 40)}"]),
            rng.randint(-3, 3),
            f'"\u00e9{n}',
            rng.choice([None] * 15 + [n % 50 - 20]),
        )
        for n in range(count)
    ]


def brute_force_measures(rows, is_keyed):
    expected = {}
    for key, time, name, _ in rows:
        partition_rows = sorted(
            (t, n, v)
            for k, t, n, v in rows
            if v is not None and (k == key or not is_keyed)
        )
        before = [v for t, n, v in partition_rows if (t, n) < (time, name)]
        after = [v for t, n, v in partition_rows if (t, n) > (time, name)]
        expected[name] = (
            sum(before),
            sum(after),
            max(before, default=None),
            ([None] + before)[-1],
            (after + [None])[0],
        )
    return expected


@pytest.mark.parametrize(
    ("keys", "count", "is_cut"),
    [(["key"], 900, True), ([], 900, True), (["key"], 18, False), ([], 0, False)],
)
def test_running_aggregates_match_brute_force(spark, keys, count, is_cut):
    rows = generate_skewed_rows(count)
    timeline = Timeline.of(
        spark.createDataFrame(rows, "key STRING, time INT, name STRING, value INT"),
        keys,
        ["time", "name"],
    )
    assert bool(timeline.cut_keys) == is_cut
    actual = {
        row["name"]: tuple(row[name] for name in MEASURES)
        for row in records(timeline.scan(**MEASURES).rows)
    }
    assert actual == brute_force_measures(rows, bool(keys))


def test_hot_key_is_split_into_small_chunks_despite_tied_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    chunk_sizes_df = (
        Timeline.of(df, ["key"], ["time", "id"])._rows.groupBy("key", "_chunk").count()
    )
    assert chunk_sizes_df.selectExpr("max(count)").first()[0] < 10_000


def test_scan_is_exact_with_thousands_of_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2_048)
    session.conf.set(MIN_CHUNK_ROWS_SETTING, 2)
    timeline = Timeline.of(
        session.range(20_000, numPartitions=2), [], ["id"]
    ).distinct()
    assert timeline._rows.select("_chunk").distinct().count() > 8_000
    assert (
        timeline.scan(earlier=sum_before("1")).rows.where("earlier = id").count()
        == 20_000
    )


@pytest.mark.parametrize("include_now", [True, False])
def test_rolling_sums_include_window_start(spark, include_now):
    rng = random.Random(5)
    start = datetime(2024, 3, 10, tzinfo=UTC)
    rows = [
        (
            n,
            rng.choice([1, 1, None]),
            start + timedelta(hours=rng.randint(0, 72)),
            rng.randint(1, 9),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "id INT, key INT, time TIMESTAMP, value INT")
    result_df = with_rolling_sums(
        df, ["key"], "time", timedelta(days=1), {"recent": "value"}, include_now
    )
    assert {row["id"]: row["recent"] for row in records(result_df)} == {
        n: sum(
            v
            for _, k, t, v in rows
            if k == key
            and time - timedelta(days=1) <= t
            and (t <= time if include_now else t < time)
        )
        for n, key, time, _ in rows
    }


def test_percentile_ranks_round_up_without_float_error(spark):
    histogram_df = spark.range(1, 101).selectExpr(
        "'a' AS key", "id AS value", "1L AS frequency"
    )
    result_df = exact_percentiles(
        histogram_df, ["key"], "value", {"p7": 7, "p55": 55, "top": 100}
    )
    assert records(result_df) == [
        {"key": "a", "value_count": 100, "p7": 7, "p55": 55, "top": 100}
    ]

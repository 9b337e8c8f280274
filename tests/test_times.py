from datetime import date, datetime

from pyspark.sql import functions as F

from tests.awkward import at
from tests.comparing import to_row_counts
from tillstream.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    event_time,
    month_key,
    month_start,
    shift_timestamp,
    to_utc_date,
)


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-03-09 12:00:00",
        "1969-12-31 23:59:59.999999",
    ]
    df = spark.createDataFrame(
        [(at(text),) for text in timestamps] + [(None,)], "micros BIGINT"
    )
    ts = F.timestamp_micros("micros")
    result_df = df.select(
        event_time("micros"),
        shift_timestamp(floor_timestamp(ts, HOUR), DAY),
        to_utc_date(ts),
        month_start(ts),
        month_key(ts),
    )
    assert set(to_row_counts(result_df)) == {
        (
            datetime(2024, 1, 31, 23, 59, 59, 999000),
            datetime(2024, 2, 1, 23),
            date(2024, 1, 31),
            date(2024, 1, 1),
            202401,
        ),
        (
            datetime(2024, 3, 9, 12),
            datetime(2024, 3, 10, 12),
            date(2024, 3, 9),
            date(2024, 3, 1),
            202403,
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 999000),
            datetime(1970, 1, 1, 23),
            date(1969, 12, 31),
            date(1969, 12, 1),
            196912,
        ),
        (None, None, None, None, None),
    }

import json
from datetime import UTC, datetime, timedelta

from tests import awkward
from tests.comparing import assert_results_equal, to_row_counts
from tillstream.plans.monitors import anomaly_watch_levels, revenue_anomalies

MONDAY = datetime(2024, 1, 1)
BUSY_HOURS = (9, 13, 17)
# Payment count for each synthetic merchant, by day index (over seven weeks) and business hour.
PAYMENT_PATTERNS = {
    1: lambda day, hour: 200 if (day % 7, hour) == (5, 13) else 20,
    2: lambda day, hour: 0 if day % 7 == 6 else 8,
    3: lambda day, hour: 60 if (day, hour) == (30, 17) else 20,
    4: lambda day, hour: 0 if (day, hour) >= (40, 13) else 20,
    5: lambda day, hour: 0 if day >= 35 else 2,
    6: lambda day, hour: 20,
}


def make_revenue_messages(days):
    """Build a one-minute revenue message per merchant and busy hour. Messages for day 20 are duplicated."""
    rows = []
    for day, hour, merchant in (
        (day, hour, merchant)
        for day in days
        for hour in BUSY_HOURS
        for merchant in PAYMENT_PATTERNS
    ):
        start = MONDAY + timedelta(days=day, hours=hour)
        count = PAYMENT_PATTERNS[merchant](day, hour)
        revenue = 10**6 if (merchant, day, hour) == (6, 33, 9) else 10 * count
        end = awkward.at(str(start)) + awkward.MINUTE
        message = {
            "msg_partition": merchant,
            "msg_key": json.dumps(
                {"window_start": str(start), "merchant_id": merchant}
            ),
            "msg_value": json.dumps(
                {
                    "window_end": end // 1000,
                    "total_revenue": revenue,
                    "transaction_count": count,
                }
            ),
            "received_at": end,
        }
        if count:
            rows += [
                {**message, "msg_offset": end + retry}
                for retry in range(1 + (day == 20))
            ]
    return {"revenue_messages": rows}


def collect_anomalies(result):
    anomalies = to_row_counts(result.select("merchant_id", "hour_start", "kind"))
    return {
        (merchant, (start - MONDAY).days, start.hour, kind)
        for merchant, start, kind in anomalies
    }


def test_flags_anomalies_but_not_weekly_seasonality(spark, tmp_path):
    full_run_df = revenue_anomalies(
        spark,
        awkward.write_tables(tmp_path / "whole", make_revenue_messages(range(49))),
    )
    # A silence anomaly requires eight missed payments: one business hour for merchant 4, four for merchant 5.
    surges = {(3, 30, 17, "surge"), (6, 33, 9, "surge")}
    silences = {(4, 40, 13, "silence"), (5, 36, 9, "silence")}
    assert collect_anomalies(full_run_df) == surges | silences

    def run_incremental(days):
        return revenue_anomalies(
            spark,
            awkward.write_tables(tmp_path / "parts", make_revenue_messages(days)),
            tmp_path / "work",
        )

    assert (1, 25, 9, "silence") in collect_anomalies(
        run_incremental(day for day in range(38) if day != 25)
    )
    run_incremental(range(38, 49))
    assert_results_equal(run_incremental([25]), full_run_df)


def test_watch_levels_report_merchants_with_insufficient_history(spark, tmp_path):
    def get_watch_levels(day):
        now = MONDAY.replace(tzinfo=UTC) + timedelta(days=day)
        result = anomaly_watch_levels(spark, data_dir, now, min_payments=100)
        return dict(to_row_counts(result.select("merchant_id", "watched_for")).keys())

    data_dir = awkward.write_tables(tmp_path, make_revenue_messages(range(14)))
    assert get_watch_levels(13) == dict.fromkeys(PAYMENT_PATTERNS, "nothing")
    assert get_watch_levels(14) == dict.fromkeys(PAYMENT_PATTERNS, "everything") | {
        5: "rushes"
    }

"""Tests for inclusive and exclusive time boundaries at microsecond precision, with hand-written expected results."""

from collections import Counter
from datetime import datetime

from tests import awkward
from tests.awkward import make_change_event, payment
from tests.comparing import to_row_counts
from tillstream.plans import monitors, risk


def make_payments(*times):
    return [
        payment(f"p{index}", f"2024-01-05 {time_of_day}")
        for index, time_of_day in enumerate(times)
    ]


def write_payment_attempts(data_dir, *times):
    changes = [
        make_change_event(seq, None, row)
        for seq, row in enumerate(make_payments(*times))
    ]
    return awkward.write_tables(data_dir, {"transaction_changes": changes})


def test_double_charge_gap_is_at_most_sixty_seconds(spark, tmp_path):
    rows = make_payments("09:00:00", "09:00:00", "09:01:00", "09:02:00.000001")
    double_charges_df = risk.double_charges(
        spark, awkward.write_tables(tmp_path, {"source_transactions": rows})
    )
    expected = [("p1", "p0", 0), ("p2", "p1", 60_000_000)]
    assert to_row_counts(
        double_charges_df.select("transaction_id", "previous_id", "gap_micros")
    ) == Counter(expected)


def test_gap_of_exactly_thirty_minutes_extends_session(spark, tmp_path):
    sessions_df = monitors.stream_customer_sessions(
        spark, write_payment_attempts(tmp_path, "09:00", "09:30", "10:00:00.001")
    )
    expected = [
        (datetime(2024, 1, 5, 9, 30), 2),
        (datetime(2024, 1, 5, 10, 0, 0, 1000), 1),
    ]
    assert to_row_counts(sessions_df.select("session_end", "attempt_count")) == Counter(
        expected
    )

"""Tests that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from tests import awkward
from tests.comparing import records, run_sql, to_row_counts
from tillstream.plans.common_sql import VALID_PAYMENTS
from tillstream.plans.monitors import approx_heavy_merchants
from tillstream.plans.reports import approx_amount_quantiles, approx_distinct_payers


def test_distinct_payers(spark, large_dir):
    exact_sql = f"""
        SELECT merchant_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(transaction_time, '%Y-%m-%d'), strftime(transaction_time, '%Y-%m'), 'all'])
            AS period
              FROM {VALID_PAYMENTS} WHERE customer_id + merchant_id IS NOT NULL AND transaction_time IS NOT NULL)
        GROUP BY ALL"""
    exact = sorted(to_row_counts(run_sql(large_dir, exact_sql)))
    estimated = sorted(to_row_counts(approx_distinct_payers(spark, large_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    errors = [
        (abs(estimated_row[3] - exact_row[3]), exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(2, 0.15 * payer_count) for error, payer_count in errors)
    assert sum(
        error <= max(1, 0.05 * payer_count) for error, payer_count in errors
    ) >= 0.99 * len(errors)


def test_amount_quantiles(spark, large_dir):
    exact_sql = f"""
        SELECT merchant_id, currency, list(amount ORDER BY amount) AS amounts FROM {VALID_PAYMENTS} GROUP BY ALL"""
    groups = {
        (row["merchant_id"], row["currency"]): row["amounts"]
        for row in records(run_sql(large_dir, exact_sql))
    }
    for merchant, currency, count, min_amount, *estimates, max_amount in to_row_counts(
        approx_amount_quantiles(spark, large_dir)
    ):
        amounts = groups.pop((merchant, currency))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count - 1
    assert not groups


def test_finds_heavy_hitters_across_restart_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter({1: 13_000, 2: 400, 3: 199} | dict.fromkeys(range(100, 26_501), 1))
    merchant_ids = list(counts.elements())
    random.Random(6).shuffle(merchant_ids)
    changes = [
        awkward.make_change_event(
            n, None, awkward.payment("p", "2024-02-24", merchant_id=m)
        )
        for n, m in enumerate(merchant_ids)
    ]
    for batch in (changes[:25_000], changes[25_000:]):
        data_dir = awkward.write_tables(
            tmp_path / "data", {"transaction_changes": batch}
        )
        heavy_hitters_df = approx_heavy_merchants(spark, data_dir, tmp_path / "work")
    rows = records(heavy_hitters_df)
    assert sorted(row["merchant_id"] for row in rows) == [1, 2]
    for row in rows:
        assert row["month_total"] == 40_000
        assert (
            abs(row["estimated_count"] - counts[row["merchant_id"]]) <= 0.0025 * 40_000
        )

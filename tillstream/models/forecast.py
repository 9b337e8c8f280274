"""Daily revenue forecasts: each merchant's recent level times a day-of-week factor shared by all merchants.

Most merchants have too few payments to estimate their own weekly seasonality, so it is pooled. Fitting takes two
aggregations, regardless of the number of merchants.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half-life of the exponential decay that weights daily revenue.
HALF_LIFE_DAYS = 56
# A new merchant's first payments are averaged over at least this many days.
MIN_HISTORY_DAYS = 14


def _compute_weekday_factors(daily_totals: Mapping[date, float]) -> list[float]:
    """Return each weekday's ratio to the average day, Monday first; all 1 with less than two weeks of history."""
    num_days = (max(daily_totals) - min(daily_totals)).days + 1 if daily_totals else 0
    if num_days < MIN_HISTORY_DAYS:
        return [1.0] * 7
    first_day = min(daily_totals)
    days = [first_day + timedelta(days=offset) for offset in range(num_days)]
    means = [
        fmean(daily_totals.get(day, 0) for day in days if day.weekday() == weekday)
        for weekday in range(7)
    ]
    return [mean / fmean(means) for mean in means]


def _compute_revenue_levels(
    history: DataFrame, start: date, days_on_record: int
) -> DataFrame:
    """Compute each merchant's exponentially weighted mean revenue per trading day, including zero-revenue days."""
    decay = f"double({0.5 ** (1 / HALF_LIFE_DAYS)})"
    age = f"(datediff(DATE '{start}', payment_date) - 1)"
    # Assume trading began one average gap before the first payment; otherwise small merchants are overestimated.
    trading_days = f"least(greatest((max({age}) + 1) * (1 + 1 / count(*)), {MIN_HISTORY_DAYS}), {days_on_record})"
    total_weight = f"(1 - pow({decay}, {trading_days})) / (1 - {decay})"
    return history.groupBy("merchant_id").agg(
        F.expr(f"sum(revenue * pow({decay}, {age})) / ({total_weight}) AS level")
    )


def forecast_revenue(
    daily_revenue: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return each merchant's `forecast` for `horizon_days` from `start`, fitted on the positive `revenue` before it."""
    history = daily_revenue.where(F.col("payment_date") < start)
    # Collects only one row per calendar day.
    daily_totals = dict(
        history.groupBy("payment_date").agg(F.expr("double(sum(revenue))")).collect()
    )
    levels = _compute_revenue_levels(
        history, start, days_on_record=(start - min(daily_totals, default=start)).days
    )
    factors = F.lit(_compute_weekday_factors(daily_totals))
    dates = F.sequence(F.lit(start), F.lit(start + timedelta(days=horizon_days - 1)))
    return levels.withColumn("forecast_date", F.explode(dates)).select(
        "merchant_id",
        "forecast_date",
        (F.col("level") * F.get(factors, F.weekday("forecast_date"))).alias("forecast"),
    )

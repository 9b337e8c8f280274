"""Model each merchant's daily and weekly seasonality and detect anomalous hours.

An hour's expected payment count is the merchant's daily mean over the last four weeks, times a weekday factor,
times the hour's share of that weekday. Window functions run over one row per merchant and day, so partition size
is bounded by the number of days regardless of payment volume.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payments import total
from tillstream.functions.times import DAY, HOUR, floor_timestamp, to_period_index

HISTORY_DAYS = 28
# Older data can't affect a score: a silence is tracked for HISTORY_DAYS, and each of those days needs its own history.
LOOKBACK_DAYS = 2 * HISTORY_DAYS
# Weight of the prior, in payments, that shrinks weekday factors and hourly shares towards their broader average.
PRIOR_PAYMENTS = 10
# Alert threshold in approximate standard deviations, assuming Poisson counts.
ALERT_SCORE = 4
# A surge in payment count must also be large, as Poisson noise underestimates a big merchant's daily variance.
SURGE_MIN_PAYMENTS = 5
SURGE_MIN_FACTOR = 2
# An hour is also a surge, regardless of payment count, if its revenue is this many times the history's hourly peak.
RECORD_FACTOR = 10

_MERCHANT_DAY_SPEC = "PARTITION BY merchant_id ORDER BY day"
_HISTORY_FRAME = f"RANGE BETWEEN {HISTORY_DAYS} PRECEDING AND 1 PRECEDING"
_HISTORY_WINDOW = f"OVER ({_MERCHANT_DAY_SPEC} {_HISTORY_FRAME})"
_SAME_WEEKDAY_WINDOW = (
    f"OVER (PARTITION BY merchant_id, pmod(day, 7) ORDER BY day {_HISTORY_FRAME})"
)


@dataclass(frozen=True)
class HistoryThresholds:
    """Minimum merchant history: `days` since first activity for any alert, `payments` for all but count surges."""

    days: int = 14
    payments: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.days <= HISTORY_DAYS:
            raise ValueError(
                f"between 1 and {HISTORY_DAYS} days of history can be asked for"
            )


def merchant_days(minute_revenue: DataFrame) -> DataFrame:
    """Roll up minutes to one row per merchant and day, with the `revenue` and `payments` of its active `hours`."""
    day = floor_timestamp("window_start", DAY)
    hour = F.pmod(to_period_index("window_start", HOUR), F.lit(24))
    map_entry = "if(payments > 0, struct(hour, struct(revenue, payments)), NULL)"
    return (
        minute_revenue.groupBy(
            "merchant_id", day.alias("day_start"), hour.cast("int").alias("hour")
        )
        .agg(
            total("total_revenue").alias("revenue"),
            F.expr("sum(double(transaction_count)) AS payments"),
        )
        .groupBy("merchant_id", "day_start")
        .agg(F.expr(f"map_from_entries(collect_list({map_entry})) AS hours"))
    )


def get_monitoring_levels(
    daily: DataFrame, current_day: int, thresholds: HistoryThresholds
) -> DataFrame:
    """Return each merchant's `watched_for` level on epoch day `current_day`: 'everything', 'rushes' or 'nothing'."""
    with_age = daily.where("size(hours) > 0").selectExpr(
        "*", f"{current_day} - unix_seconds(day_start) DIV 86400 AS age"
    )
    in_history = f"FILTER (WHERE age BETWEEN 1 AND {HISTORY_DAYS})"
    history_stats = with_age.groupBy("merchant_id").agg(
        F.expr(f"coalesce(max(age) {in_history}, 0) AS known_days"),
        F.expr(
            f"coalesce(sum({_array_sum_sql('map_values(hours).payments')}) {in_history}, 0) AS known_payments"
        ),
    )
    level = F.when(F.col("known_days") < thresholds.days, "nothing")
    level = level.when(
        F.col("known_payments") < thresholds.payments, "rushes"
    ).otherwise("everything")
    return history_stats.withColumn("watched_for", level)


def find_anomalies(
    daily: DataFrame, current_hour: int, thresholds: HistoryThresholds
) -> DataFrame:
    """Detect surges and silences in `merchant_days` output. Hours before epoch hour `current_hour` are complete.

    A surge is reported as soon as an hour's running total is anomalous. A silence is reported once, in the first
    complete hour where the cumulative shortfall since the last payment is statistically significant.
    """
    scored = _compute_hourly_expectations(
        _with_baseline(_fill_inactive_days(daily, current_hour // 24), thresholds),
        current_hour,
    ).selectExpr(
        "*",
        f"""CASE WHEN payments >= {SURGE_MIN_PAYMENTS} AND payments >= {SURGE_MIN_FACTOR} * expected
                 THEN sqrt(2 * abs(payments * ln(payments / expected) - payments + expected)) END AS rush""",
        f"""CASE WHEN is_regular AND best_hour > 0 AND revenue > best_hour
                 THEN {ALERT_SCORE} * log({RECORD_FACTOR}, double(revenue) / best_hour) END AS record""",
        "sum(if(payments > 0, 0, expected)) OVER (PARTITION BY merchant_id, last_active ORDER BY hour) AS missed",
    )
    scored = scored.selectExpr(
        "*", "if(payments > 0, greatest(rush, record), sqrt(2 * missed)) AS score"
    )
    is_new_alert = f"payments > 0 OR 2 * (missed - expected) < {ALERT_SCORE**2}"
    return scored.where(f"score >= {ALERT_SCORE} AND ({is_new_alert})").selectExpr(
        "merchant_id",
        "timestamp_seconds(hour * 3600) AS hour_start",
        "if(payments > 0, 'surge', 'silence') AS kind",
        "revenue",
        "try_cast(payments AS BIGINT) AS payment_count",
        "expected * mean_amount AS expected_revenue",
        "expected AS expected_payments",
        "int(hour - last_active) AS quiet_hours",
        "score",
    )


def _fill_inactive_days(daily: DataFrame, last_day: int) -> DataFrame:
    """Summarise each active day as `today`, and add rows for up to `HISTORY_DAYS` inactive days after it."""
    summary = f"""struct(
        hours,
        transform(sequence(0, 23), hour -> coalesce(hours[hour].payments, 0)) AS counts,
        {_array_sum_sql("map_values(hours).payments")} AS payments,
        {_array_sum_sql("map_values(hours).revenue")} AS revenue,
        array_max(map_values(hours).revenue) AS best_hour,
        day * 24 + array_max(map_keys(hours)) AS last_hour)"""
    fill_until = f"least(lead(day) OVER ({_MERCHANT_DAY_SPEC}) - 1, day + {HISTORY_DAYS}, {last_day})"
    return (
        daily.where("size(hours) > 0")
        .selectExpr("*", "unix_seconds(day_start) DIV 86400 AS day")
        .selectExpr(
            "*", f"{summary} AS today", f"greatest({fill_until} - day, 0) AS quiet_days"
        )
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS later")
        .selectExpr(
            "merchant_id", "day + later AS day", "if(later = 0, today, NULL) AS today"
        )
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (so_far, value) -> so_far + value)"


def _hourly_counts_sql(daily_counts_col: str) -> str:
    """Build SQL summing payments per hour of day. To limit outliers, the top count is capped at the second plus 1."""
    return f"""transform(sequence(0, 23), hour -> aggregate(
        {daily_counts_col},
        struct(0D AS total, 0D AS top, 0D AS next),
        (seen, day) -> struct(seen.total + day[hour] AS total, greatest(seen.top, day[hour]) AS top,
                              greatest(seen.next, least(seen.top, day[hour])) AS next),
        seen -> seen.total - greatest(seen.top - seen.next - 1, 0)))"""


def _with_baseline(daily: DataFrame, thresholds: HistoryThresholds) -> DataFrame:
    """Keep the days eligible for scoring and add their historical baseline: `expected_total` and hourly `shares`."""
    history = daily.selectExpr(
        "merchant_id",
        "day",
        "today.hours",
        f"day - min(nvl2(today, day, NULL)) {_HISTORY_WINDOW} AS known_days",
        f"sum(today.payments) {_HISTORY_WINDOW} >= {thresholds.payments} AS is_regular",
        f"sum(today.revenue) {_HISTORY_WINDOW} / sum(today.payments) {_HISTORY_WINDOW} AS mean_amount",
        f"max(today.best_hour) {_HISTORY_WINDOW} AS best_hour",
        f"max(today.last_hour) {_HISTORY_WINDOW} AS active_before",
        f"collect_list(today.counts) {_HISTORY_WINDOW} AS past",
        f"collect_list(today.counts) {_SAME_WEEKDAY_WINDOW} AS alike",
    )
    is_surge_candidate = (
        f"array_max(map_values(hours).payments) >= {SURGE_MIN_PAYMENTS}"
    )
    profiles = (
        history.where(
            f"known_days >= {thresholds.days} AND (is_regular OR {is_surge_candidate})"
        )
        .withColumns(
            {name: F.expr(_hourly_counts_sql(name)) for name in ("past", "alike")}
        )
        .withColumns(
            {
                f"{name}_total": F.expr(_array_sum_sql(name))
                for name in ("past", "alike")
            }
        )
    )
    daily_mean = "past_total / known_days"
    prior = PRIOR_PAYMENTS
    overall_share = f"(on_any + {prior} / 24) / (past_total + {prior})"
    return profiles.selectExpr(
        "*",
        f"{daily_mean} * (alike_total + {prior}) / ({daily_mean} * (known_days DIV 7) + {prior}) AS expected_total",
        f"""zip_with(past, alike, (on_any, on_alike) ->
                (on_alike + {prior} * {overall_share}) / (alike_total + {prior})) AS shares""",
    )


def _compute_hourly_expectations(daily: DataFrame, current_hour: int) -> DataFrame:
    """Compute `expected` payments for each active hour and, for regular merchants, each complete inactive hour."""
    # Exploding `shares` directly would make Spark infer a filter on it and recompute all of its sums in that filter.
    hourly = daily.selectExpr("*", "explode(sequence(0, 23)) AS of_day")
    last_active_today = (
        "day * 24 + array_max(filter(map_keys(hours), active -> active <= of_day))"
    )
    return hourly.where(
        f"hours[of_day] IS NOT NULL OR is_regular AND day * 24 + of_day < {current_hour}"
    ).selectExpr(
        "merchant_id",
        "is_regular",
        "best_hour",
        "mean_amount",
        "day * 24 + of_day AS hour",
        "coalesce(hours[of_day].revenue, 0) AS revenue",
        "coalesce(hours[of_day].payments, 0) AS payments",
        "expected_total * shares[of_day] AS expected",
        f"coalesce({last_active_today}, active_before) AS last_active",
    )

"""Streaming anomaly detection on the revenue topic, flagging merchants that deviate from their baseline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    to_period_index,
    shift_timestamp,
)
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.messages import (
    WINDOW_MERGE_RULE,
    REVENUE_FEED,
    decode_messages,
    filter_upserts,
)
from tillstream.operators.revenue import WINDOW_KEY, WINDOW_TOTALS_SCHEMA
from tillstream.operators.rhythm import (
    LOOKBACK_DAYS,
    HistoryThresholds,
    find_anomalies,
    merchant_days,
)
from tillstream.operators.versions import LastWriteWins
from tillstream.scratch import cached
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, by_month, by_week
from tillstream.storage.table import BatchId
from tillstream.streaming.runner import start_foreach_batch
from tillstream.streaming.serving import INGESTION_METADATA_SCHEMA

_MERCHANT_DAY_KEY = ("merchant_id", "day_start")

MERCHANT_MINUTES = KeyedLayout(
    f"{WINDOW_TOTALS_SCHEMA}, {INGESTION_METADATA_SCHEMA}",
    by_week("window_start"),
    sort_by=WINDOW_KEY,
    rule=WINDOW_MERGE_RULE,
)
MERCHANT_DAYS = KeyedLayout(
    "merchant_id BIGINT, day_start TIMESTAMP, hours MAP<INT, STRUCT<revenue DECIMAL(25,2), payments DOUBLE>>, "
    "revision BIGINT",
    by_month("day_start"),
    sort_by=_MERCHANT_DAY_KEY,
    rule=LastWriteWins(_MERCHANT_DAY_KEY, ("revision",)),
)
ANOMALIES = KeyedLayout(
    "merchant_id BIGINT, hour_start TIMESTAMP, kind STRING, revenue DECIMAL(25,2), payment_count BIGINT, "
    "expected_revenue DOUBLE, expected_payments DOUBLE, quiet_hours INT, score DOUBLE, "
    "revision BIGINT, is_deleted BOOLEAN",
    by_month("hour_start"),
    sort_by=("merchant_id", "hour_start"),
    rule=LastWriteWins(("merchant_id", "hour_start"), ("revision",)),
)


@dataclass(frozen=True)
class AnomalyDetector:
    """Aggregates served `minutes` into `days` and scores them. Late or corrected minutes update `anomalies`.

    The current hour comes from the latest ingestion time, so a producer whose clock runs ahead cannot make every
    merchant appear inactive.
    """

    minutes: KeyedTable
    days: KeyedTable
    anomalies: KeyedTable
    needed: HistoryThresholds = HistoryThresholds()

    def start(self, messages: DataFrame, checkpoint_path: str) -> StreamingQuery:
        windows = filter_upserts(decode_messages(messages, REVENUE_FEED)).where(
            "merchant_id IS NOT NULL"
        )
        return start_foreach_batch(
            windows.withColumn("day_start", floor_timestamp("window_start", DAY)),
            self._apply,
            checkpoint_path,
        )

    def _apply(self, windows: DataFrame, batch_id: BatchId) -> None:
        with cached(windows):
            self.minutes.upsert(windows, batch_id)
            self._roll_up(windows.select(*_MERCHANT_DAY_KEY), batch_id)
            self._judge(windows, batch_id)

    def _roll_up(self, affected_keys: DataFrame, batch_id: BatchId) -> None:
        hours = self.minutes.hours_spanning(
            affected_keys, "day_start", shift_timestamp("day_start", DAY - HOUR)
        )
        versions = self.minutes.read(hours).withColumn(
            "day_start", floor_timestamp("window_start", DAY)
        )
        current_minutes = WINDOW_MERGE_RULE.resolve(
            filter_by_keys(versions, affected_keys)
        )
        self.days.upsert(merchant_days(current_minutes), batch_id)

    def _judge(self, windows: DataFrame, batch_id: BatchId) -> None:
        """Rescore the batch's merchants from their earliest changed day, and score all others only for new hours."""
        previous_hour = self.anomalies.notes().get("hour")
        current_hour = windows.agg(
            F.greatest(
                F.max(to_period_index("ingested_at", HOUR)), F.lit(previous_hour)
            )
        ).first()[0]
        if current_hour is None:
            return
        last_scored = F.timestamp_seconds(
            F.lit(previous_hour).cast("bigint") * HOUR.seconds
        )
        changed_merchants = windows.groupBy("merchant_id").agg(
            F.least(F.min("day_start"), last_scored).alias("since")
        )
        anomaly_dfs = self._verdicts_since(
            changed_merchants, current_hour, changed_merchants.select("merchant_id")
        )
        anomaly_dfs = [
            df.join(changed_merchants, "merchant_id")
            .where("hour_start >= since")
            .drop("since")
            for df in anomaly_dfs
        ]
        if previous_hour not in (None, current_hour):
            all_merchant_dfs = self._verdicts_since(
                windows.sparkSession.range(1).select(last_scored.alias("since")),
                current_hour,
            )
            recent_dfs = (
                df.where(F.col("hour_start") >= last_scored) for df in all_merchant_dfs
            )
            anomaly_dfs = [
                df.union(recent_df.join(changed_merchants, "merchant_id", "anti"))
                for df, recent_df in zip(anomaly_dfs, recent_dfs)
            ]
        self.anomalies.restate(*anomaly_dfs, batch_id, {"hour": current_hour})

    def _verdicts_since(
        self,
        start_times: DataFrame,
        current_hour: int,
        merchants: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Return the recomputed and the stored anomalies, both complete from the earliest `since` onwards."""
        history_hours = self.days.hours_spanning(
            start_times,
            shift_timestamp(floor_timestamp("since", DAY), -LOOKBACK_DAYS * DAY),
        )
        recomputed = find_anomalies(
            self.days.current(history_hours, merchants), current_hour, self.needed
        )
        return [
            recomputed,
            self.anomalies.current(
                self.anomalies.hours_spanning(start_times, "since"), merchants
            ),
        ]

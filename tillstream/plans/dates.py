"""Default values for the jobs' time parameters. Job results never depend on the wall clock."""

from datetime import UTC, date, datetime

# Start of change data capture (CDC).
LOG_START = datetime(2023, 12, 28, tzinfo=UTC)
# Time of the source table snapshot.
SNAPSHOT_TIME = datetime(2024, 2, 23, tzinfo=UTC)
# Fixed current time, used for retention and row timestamps.
NOW = datetime(2024, 3, 1, tzinfo=UTC)

BACKTEST_TIME = datetime(2024, 2, 1, tzinfo=UTC)
TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)
FORECAST_START = date(2024, 2, 9)

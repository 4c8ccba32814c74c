"""Default reporting dates for the built-in queries."""

from datetime import date, datetime

# The event log covers all event types from LOG_START; the reporting period ends on CLOSING_DATE.
LOG_START = date(2023, 4, 1)
CLOSING_DATE = date(2026, 3, 31)

# Snapshot times of the roster and of the second warehouse's copy, taken five days earlier.
ROSTER_TIME = datetime(2026, 3, 31)
MIRROR_TIME = datetime(2026, 3, 26)

# The first month that starts after the first roster extract.
HISTORY_START = date(2024, 5, 1)

# Snapshot dates of the feature mart. Each is at least a full label horizon before CLOSING_DATE.
SNAPSHOT_DATE = date(2025, 1, 1)
TRAINING_DATE = date(2024, 1, 1)
EXTRACT_DATE = date(2024, 7, 1)
POINT_IN_TIME_DATES = (date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))
BACKFILL_DATES = (
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)
# Backfill dates that have a training snapshot a full label horizon earlier.
BACKTEST_DATES = BACKFILL_DATES[-4:]

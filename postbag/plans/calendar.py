"""Default timestamps used by the plans. The standard tables cover March 2025."""

from datetime import datetime, timezone


def _march_utc(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


NEW_SNAPSHOT_TIME = _march_utc(22)
ROLLBACK_TIME = _march_utc(15)
RESTORE_POINTS = (_march_utc(5), _march_utc(12), _march_utc(19), _march_utc(26))
RECENT_FROM = _march_utc(22)
PURGE_BEFORE = _march_utc(27)
OUTAGE_START = _march_utc(10)
OUTAGE_END = _march_utc(12)
RUNS_SNAPSHOT_TIME = _march_utc(28, 12)
TRAINING_CUTOFF = _march_utc(22)

"""Time helpers on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, functions as F

from fleetpulse.functions.integers import floor_to_multiple

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_bound(text: str, time_zone: str = "UTC") -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` bound in ``time_zone``.

    An unparsable bound raises ``ValueError``; a range query never falls
    back to a full scan."""
    if not isinstance(text, str):
        raise ValueError(f"time bound must be a string, got {text!r}")
    try:
        local = datetime.strptime(text, BOUND_FORMAT)
    except ValueError as exc:
        raise ValueError(f"unparsable time bound {text!r}; expected yyyy-MM-dd HH:mm:ss") from exc
    if len(text) != 19:
        raise ValueError(f"unparsable time bound {text!r}; expected yyyy-MM-dd HH:mm:ss")
    aware = local.replace(tzinfo=ZoneInfo(time_zone))
    return int(aware.timestamp() * 1000)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value (null if out of range)."""
    day = (floor_to_multiple(ms, DAY_MS) / F.lit(DAY_MS)).try_cast("int")
    return F.date_from_unix_date(day)


def utc_date_for_ms_value(ms: int):
    """UTC calendar date of a Python epoch-millisecond value."""
    return datetime.fromtimestamp(ms // 1000 - (ms // 1000) % 86400, tz=ZoneInfo("UTC")).date()


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(ts)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(floor_to_multiple(ms, HOUR_MS))

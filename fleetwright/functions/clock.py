"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers use interval arithmetic to avoid that.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.rules import first_match

# Minutes by which each venture's local time is behind server time (UTC+8).
MINUTES_BEHIND_SERVER: Mapping[str, int] = {
    "BD": 120,
    "LK": 150,
    "MM": 90,
    "NP": 135,
    "PK": 180,
}


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("long")


def fractional_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, including the fractional part."""
    return fractional_seconds_between(start, end) / 3600


def to_ordinal_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since 0001-01-01, so the result is never negative."""
    return seconds_between(timestamp_ntz_literal(date.min), timestamp)


def clock_offset_seconds(
    venture: Column, minutes_behind: Mapping[str, int] = MINUTES_BEHIND_SERVER
) -> Column:
    """Return how many seconds the venture's local time is behind server time, or null for an unknown venture."""
    return first_match(
        (venture == code, minutes * 60) for code, minutes in minutes_behind.items()
    )


def to_local_time(server_time: Column, offset: Column) -> Column:
    """Convert server time to local time, truncated to seconds. ``offset`` comes from ``clock_offset_seconds``."""
    return timestamp_ntz_literal(date.min) + F.lit(timedelta(seconds=1)) * (
        to_ordinal_seconds(server_time) - offset
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.lit(
        timedelta(hours=1)
    ) * F.hour(timestamp)

"""Default parameters for the built-in queries."""

from __future__ import annotations

from datetime import date

from fleetwright.shifts import Skeleton
from fleetwright.weeks import ReportingWeek

AS_OF = date(2024, 1, 24)
WEEK = ReportingWeek.as_of(AS_OF)
BACKFILL_DATES = (date(2024, 1, 10), date(2024, 1, 17), AS_OF)

BACK_TO_BACK = Skeleton([(8, 15), (16, 23)])
ALL_DAY = Skeleton([(0, 7), (8, 15), (16, 23)])
RELAY = Skeleton([(6, 13), (12, 19), (16, 23)])

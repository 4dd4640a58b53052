"""Reporting calendar that maps an as-of date to its reporting week and source partitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Sources are partitioned by day (ds); history tables are also partitioned by dump hour (hh).
DS_FORMAT = "%Y%m%d"
WEEKLY_DUMP_HOUR = "03"


@dataclass(frozen=True, order=True)
class Dump:
    """Partition values identifying one full dump of a tracking history table."""

    ds: str
    hh: str


@dataclass(frozen=True, order=True)
class ReportingWeek:
    """A completed week, from 00:00 on Monday ``start`` to 00:00 the next Monday, both inclusive."""

    start: date

    @classmethod
    def as_of(cls, as_of_date: date) -> ReportingWeek:
        """Return the last completed week as of the given date. Monday through Sunday map to the same week."""
        return cls(date.fromordinal(as_of_date.toordinal() - as_of_date.weekday() - 7))

    @property
    def end(self) -> date:
        return self.start + timedelta(days=7)

    @property
    def previous(self) -> ReportingWeek:
        return ReportingWeek(self.start - timedelta(days=7))

    @property
    def next(self) -> ReportingWeek:
        return ReportingWeek(self.end)

    @property
    def snapshot_ds(self) -> str:
        """The ``ds`` partition value of the week's Sunday snapshot."""
        return (self.end - timedelta(days=1)).strftime(DS_FORMAT)

    @property
    def dump(self) -> Dump:
        """The history dump taken early on the Monday after the week."""
        return Dump(self.end.strftime(DS_FORMAT), WEEKLY_DUMP_HOUR)

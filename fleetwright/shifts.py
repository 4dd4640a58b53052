"""Shifts and the skeletons (shift structures) used to staff a warehouse for a day."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

HOURS_PER_DAY = 24
LAST_HOUR = HOURS_PER_DAY - 1

# Planners enter a shift as its first and last hour separated by a comma, e.g. "8,15".
SHIFT_HOURS_PATTERN = r" *([0-9]{1,2}) *, *([0-9]{1,2}) *"


class InvalidSkeleton(ValueError):
    """Raised when a shift or shift structure is invalid for planning."""


@dataclass(frozen=True, order=True)
class Shift:
    """A range of working hours from ``start`` to ``end``, inclusive.

    An ``end`` above 23 falls on the next day and is only supported by round-the-clock planning.
    """

    start: int
    end: int

    @classmethod
    def of(cls, hours: ShiftLike) -> Shift:
        """Return a shift from an existing shift, a pair of hours or a string such as ``"8,15"``."""
        match hours:
            case Shift():
                return hours
            case str() if hours_match := re.fullmatch(SHIFT_HOURS_PATTERN, hours):
                return cls(int(hours_match[1]), int(hours_match[2]))
            case (int(start), int(end)):
                return cls(start, end)
        raise InvalidSkeleton(
            f"malformed shift {hours!r}: expected a first and a last hour"
        )

    def __str__(self) -> str:
        return f"{self.start}-{self.end}"

    @property
    def hours(self) -> range:
        return range(self.start, self.end + 1)

    @property
    def length(self) -> int:
        return len(self.hours)

    @property
    def capacity_column(self) -> str:
        return f"capacity_shift_{self.start}_{self.end}"

    @property
    def demand_column(self) -> str:
        return f"demand_{self.start}_{self.end}"

    @property
    def peak_column(self) -> str:
        return f"peak_{self.start}_{self.end}"

    def shared_hours(self, other: Shift) -> int:
        return max(0, min(self.end, other.end) - max(self.start, other.start) + 1)


ShiftLike = Shift | tuple[int, int] | str


@dataclass(frozen=True, init=False)
class Skeleton:
    """One or more distinct shifts within a day, in the order the planner specified.

    There are only 300 possible shifts in a day, which bounds the size of anything derived from a skeleton.
    """

    shifts: tuple[Shift, ...]

    def __init__(self, shifts: Iterable[ShiftLike]) -> None:
        parsed = tuple(Shift.of(hours) for hours in shifts)
        if not parsed:
            raise InvalidSkeleton("a skeleton needs at least one shift")
        for index, shift in enumerate(parsed):
            if not (0 <= shift.start <= LAST_HOUR and 0 <= shift.end <= LAST_HOUR):
                raise InvalidSkeleton(
                    f"shift {shift} is out of range: hours run from 0 to {LAST_HOUR}"
                )
            if shift.start > shift.end:
                raise InvalidSkeleton(f"shift {shift} runs overnight")
            if shift in parsed[:index]:
                raise InvalidSkeleton(f"shift {shift} is a duplicate")
        object.__setattr__(self, "shifts", parsed)

    def __str__(self) -> str:
        return ", ".join(map(str, self))

    def __iter__(self) -> Iterator[Shift]:
        return iter(self.shifts)

    def __len__(self) -> int:
        return len(self.shifts)

    @property
    def hours(self) -> list[int]:
        """The hours covered by at least one shift."""
        return sorted({hour for shift in self for hour in shift.hours})

    @property
    def capacity_columns(self) -> list[str]:
        return [shift.capacity_column for shift in self]

    @property
    def weights(self) -> list[int]:
        """The cost per rider of each shift: its total hours of overlap with all shifts, including itself."""
        return [sum(shift.shared_hours(other) for other in self) for shift in self]

    def stretches(self) -> list[Shift]:
        """Split the covered hours into intervals at every shift boundary."""
        boundaries = sorted(
            {hour for shift in self for hour in (shift.start, shift.end + 1)}
        )
        covered_hours = set(self.hours)
        return [
            Shift(start, stop - 1)
            for start, stop in zip(boundaries, boundaries[1:])
            if start in covered_hours
        ]

    def linked_groups(self) -> list[Skeleton]:
        """Split the shifts into groups that don't overlap each other and can be staffed independently."""
        groups: list[list[Shift]] = []
        for shift in sorted(self):
            if groups and any(shift.shared_hours(other) for other in groups[-1]):
                groups[-1].append(shift)
            else:
                groups.append([shift])
        return [Skeleton(sorted(group, key=self.shifts.index)) for group in groups]

    def require_disjoint(self) -> None:
        if len(self.linked_groups()) < len(self):
            raise InvalidSkeleton("this calculation needs shifts that don't overlap")

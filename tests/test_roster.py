"""Check that rosters fill every planned shift, respect days off and use the minimum crew size."""

from collections import Counter

import pytest

from fleetwright.queries.allocation import rider_roster
from fleetwright.queries.allocation_sql import build_min_cost_plans_sql
from fleetwright.shifts import Skeleton
from tests.support import group_records, collect_records, run_sql, sorted_rows


def get_shift_riders(shift: dict) -> list[int]:
    if not shift["capacity"]:
        assert shift["first_rider"] is None and shift["last_rider"] is None
        return []
    riders = [
        (shift["first_rider"] + offset - 1) % shift["crew"] + 1
        for offset in range(shift["capacity"])
    ]
    assert (riders[0], riders[-1]) == (shift["first_rider"], shift["last_rider"])
    return riders


@pytest.mark.parametrize("working_days", [2, 6])
@pytest.mark.parametrize(
    "hours", [[(6, 13), (12, 19), (16, 23)], [(8, 20), (8, 13), (14, 20)]], ids=str
)
def test_roster_covers_plan_with_minimum_crew_size(
    spark, data_dir, hours, working_days
):
    skeleton = Skeleton(hours)
    roster = rider_roster(
        spark, data_dir, skeleton=skeleton, working_days=working_days
    ).toArrow()
    expected_shifts = [
        (
            daily_plan["warehouse"],
            daily_plan["forecast_date"],
            shift.start,
            shift.end,
            daily_plan[shift.capacity_column],
        )
        for daily_plan in collect_records(
            run_sql(data_dir, build_min_cost_plans_sql(hours))
        )
        for shift in skeleton
    ]
    columns = ["warehouse", "forecast_date", "start_hour", "end_hour", "capacity"]
    assert sorted_rows(roster.select(columns)) == sorted(expected_shifts)
    for (_, week_start), shifts in group_records(
        roster, "warehouse", "week_start"
    ).items():
        assert all(
            (shift["forecast_date"] - week_start).days
            == shift["forecast_date"].weekday()
            for shift in shifts
        )
        assert {shift["fully_planned"] for shift in shifts} == {
            None not in [shift["capacity"] for shift in shifts]
        }
        (crew_size,) = {shift["crew"] for shift in shifts}
        assignments = [
            (rider, shift["forecast_date"])
            for shift in shifts
            for rider in get_shift_riders(shift)
        ]
        assert len(set(assignments)) == len(assignments)
        assert (
            max(Counter(rider for rider, _ in assignments).values(), default=0)
            <= working_days
        )
        peak_daily_riders = max(
            Counter(day for _, day in assignments).values(), default=0
        )
        assert crew_size == peak_daily_riders or (crew_size - 1) * working_days < len(
            assignments
        )


def test_rejects_more_than_seven_working_days(spark, empty_dir):
    with pytest.raises(ValueError, match="1 to 7 days"):
        rider_roster(spark, empty_dir, working_days=8)

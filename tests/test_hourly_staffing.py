"""Tests for hourly coverage plans and limited fleet allocation, verified against independently computed optima."""

from collections import Counter
from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest

from fleetwright.operators.forecast.riders import (
    compute_rider_load,
    get_warehouse_cities,
)
from fleetwright.operators.staffing.demand import compute_hourly_needs
from fleetwright.operators.staffing.transfers import CHUNK_SIZE, transfer_idle_riders
from fleetwright.queries import coverage
from fleetwright.queries.coverage_sql import (
    HOURLY_NEEDS,
    RIDER_TRANSFERS,
    WAREHOUSE_CITIES,
)
from fleetwright.queries.defaults import BACK_TO_BACK
from fleetwright.shifts import InvalidSkeleton, Shift, Skeleton
from fleetwright.sources.tables import (
    ORDER_FORECAST_TABLE,
    UTILIZATION_TABLE,
    read_planning_inputs,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    group_records,
    run_sql,
    sorted_rows,
)
from tests.test_allocation import load_accepted_shifts


@cache
def needs_by_day(data_dir: str) -> dict[tuple, list[int]]:
    rows = run_sql(data_dir, f"{HOURLY_NEEDS} ORDER BY forecast_hour")
    return {
        key: [row["need"] for row in day_rows]
        for key, day_rows in group_records(rows, "warehouse", "forecast_date").items()
    }


def compute_rider_lower_bound(needs: dict[int, int], shifts: list[range]) -> int:
    """Return a lower bound on riders: the maximum total need over covered hours, no two of which share a shift."""
    bound_by_hour = {}
    for hour in sorted(needs):
        starts = [shift.start for shift in shifts if hour in shift]
        if starts:
            prior_bounds = (
                bound
                for prior_hour, bound in bound_by_hour.items()
                if prior_hour < min(starts)
            )
            bound_by_hour[hour] = needs[hour] + max(prior_bounds, default=0)
    return max(bound_by_hour.values(), default=0)


def assert_covered_with_min_riders(
    needs: dict[int, int], staffing: list[tuple[range, int]], reported_totals: set[int]
) -> None:
    on_duty = Counter()
    for hours, capacity in staffing:
        assert capacity >= 0
        on_duty.update(dict.fromkeys(hours, capacity))
    assert all(on_duty[hour] >= needs.get(hour, 0) for hour in on_duty)
    total_riders = sum(capacity for _, capacity in staffing)
    assert (
        reported_totals
        == {total_riders}
        == {compute_rider_lower_bound(needs, [hours for hours, _ in staffing])}
    )


@pytest.mark.parametrize(
    "skeleton",
    [
        coverage.SIX_OVERLAPPING_SHIFTS,
        Skeleton([(20, 22), (0, 9), (2, 11), (3, 11), (4, 14)]),
    ],
)
def test_overlapping_shifts_cover_every_hour_with_min_riders(spark, data_dir, skeleton):
    hours_by_start = {shift.start: shift.hours for shift in skeleton}
    plans = group_records(
        coverage.allocate_hourly_overlap(spark, data_dir, skeleton),
        "warehouse",
        "forecast_date",
    )
    assert plans.keys() == needs_by_day(data_dir).keys()
    for key, rows in plans.items():
        assert sorted(row["start_hour"] for row in rows) == sorted(hours_by_start)
        staffing = [
            (hours_by_start[row["start_hour"]], row["capacity"]) for row in rows
        ]
        needs = dict(enumerate(needs_by_day(data_dir)[key]))
        assert_covered_with_min_riders(
            needs, staffing, {row["headcount"] for row in rows}
        )


@pytest.mark.parametrize(
    "shifts",
    [coverage.DAY_AND_NIGHT, [Shift(20, 35), Shift(2, 5), Shift(7, 26), Shift(9, 27)]],
)
def test_overnight_shifts_cover_every_hour_with_min_riders(spark, data_dir, shifts):
    length_by_start = {shift.start: shift.length for shift in shifts}
    plans = group_records(
        coverage.allocate_overnight(spark, data_dir, shifts), "warehouse"
    )
    assert plans.keys() == {key[:1] for key in needs_by_day(data_dir)}
    for (warehouse,), rows in plans.items():
        warehouse_needs = {
            day: needs
            for (name, day), needs in needs_by_day(data_dir).items()
            if name == warehouse
        }
        shift_dates = {
            day - timedelta(days=offset) for day in warehouse_needs for offset in (0, 1)
        }
        expected = sorted(
            (day, start) for day in shift_dates for start in length_by_start
        )
        assert (
            sorted((row["shift_date"], row["start_hour"]) for row in rows) == expected
        )
        needs = {
            day.toordinal() * 24 + hour: need
            for day in warehouse_needs
            for hour, need in enumerate(warehouse_needs[day])
        }
        starts = [
            row["shift_date"].toordinal() * 24 + row["start_hour"] for row in rows
        ]
        staffing = [
            (range(start, start + length_by_start[row["start_hour"]]), row["capacity"])
            for start, row in zip(starts, rows)
        ]
        assert_covered_with_min_riders(
            needs, staffing, {row["total_rider_shifts"] for row in rows}
        )


def test_rejects_shift_longer_than_24_hours(spark, awkward_dir):
    with pytest.raises(InvalidSkeleton):
        coverage.allocate_overnight(spark, awkward_dir, [Shift(6, 30)])


@cache
def hour_prices(
    shifts: tuple[tuple[int, int], ...],
) -> tuple[list[list[int]], np.ndarray]:
    """Return the hours grouped by shifts on duty, and all feasible integer dual prices for those groups.

    Prices are feasible if their sum over each shift's groups does not exceed the shift's length.
    By linear programming duality, the maximum price-weighted need of a day equals its minimum paid hours.
    """
    duty_by_hour = {
        hour: tuple(start <= hour <= end for start, end in shifts) for hour in range(24)
    }
    patterns = sorted({pattern for pattern in duty_by_hour.values() if any(pattern)})
    lengths = np.array([end - start + 1 for start, end in shifts])
    prices = np.zeros((1, 0), dtype=int)
    for num_groups in range(1, len(patterns) + 1):
        prices = np.array(
            [
                [*prefix, price]
                for prefix in prices
                for price in range(lengths.max() + 1)
            ]
        )
        prices = prices[
            (prices @ np.array(patterns[:num_groups]) <= lengths).all(axis=1)
        ]
    return [
        [hour for hour in duty_by_hour if duty_by_hour[hour] == pattern]
        for pattern in patterns
    ], prices


HOURLY_PAY_SHIFT_LAYOUTS = {
    "two groups": ((6, 9), (8, 13), (10, 12), (12, 16), (19, 21), (20, 23)),
    "full and half days": ((8, 20), (8, 13), (14, 20)),
    "default": tuple(
        (shift.start, shift.end) for shift in coverage.SIX_OVERLAPPING_SHIFTS
    ),
}


@pytest.mark.parametrize(
    "shifts", HOURLY_PAY_SHIFT_LAYOUTS.values(), ids=HOURLY_PAY_SHIFT_LAYOUTS
)
def test_every_hour_is_covered_with_min_paid_hours(spark, data_dir, shifts):
    hour_groups, prices = hour_prices(shifts)
    result = coverage.allocate_fewest_paid_hours(spark, data_dir, Skeleton(shifts))
    plans = group_records(result, "warehouse", "forecast_date")
    assert plans.keys() == needs_by_day(data_dir).keys()
    for key, rows in plans.items():
        needs, on_duty = np.array(needs_by_day(data_dir)[key]), np.zeros(24, dtype=int)
        for row in rows:
            assert row["capacity"] >= 0
            on_duty[row["start_hour"] : row["end_hour"] + 1] += row["capacity"]
        assert sorted((row["start_hour"], row["end_hour"]) for row in rows) == sorted(
            shifts
        )
        assert all((on_duty[hours] >= needs[hours]).all() for hours in hour_groups)
        min_paid_hours = (prices @ [needs[hours].max() for hours in hour_groups]).max()
        assert (
            {row["paid_hours"] for row in rows} == {on_duty.sum()} == {min_paid_hours}
        )


def test_selects_cheapest_skeleton_meeting_coverage_threshold_per_warehouse(
    spark, data_dir
):
    skeletons = load_accepted_shifts(data_dir)
    expected = []
    for warehouse in {name for name, _ in needs_by_day(data_dir)}:
        warehouse_needs = np.array(
            [
                needs
                for (name, _), needs in needs_by_day(data_dir).items()
                if name == warehouse
            ]
        )
        options = []
        for name, shifts in skeletons.items():
            hour_groups, prices = hour_prices(tuple(shifts))
            paid_hours = (
                (
                    prices
                    @ [warehouse_needs[:, hours].max(axis=1) for hours in hour_groups]
                )
                .max(axis=0)
                .sum()
            )
            options.append(
                (
                    paid_hours,
                    name,
                    warehouse_needs.sum()
                    - sum(warehouse_needs[:, hours].sum() for hours in hour_groups),
                )
            )
        best = min(
            (option for option in options if 10 * option[2] <= warehouse_needs.sum()),
            default=None,
        )
        expected += [
            (warehouse, option[1], option[0], option[2], option == best)
            for option in options
        ]
    assert sorted_rows(coverage.skeleton_choice(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("shifts", "percent"),
    [([(8, 15), (16, 23)], 90), ([(0, 0), (5, 7), (9, 22)], 100), ([(8, 15)], 10)],
)
def test_fleet_limited_allocation_minimizes_shortfall(spark, data_dir, shifts, percent):
    city_by_warehouse = dict(sorted_rows(run_sql(data_dir, WAREHOUSE_CITIES)))
    result = coverage.fleet_limited_allocation(
        spark, data_dir, Skeleton(shifts), percent
    ).toArrow()
    keys_with_city = [
        (*key, start, city_by_warehouse[key[0]])
        for key in needs_by_day(data_dir)
        for start, _ in shifts
    ]
    assert [row[:4] for row in sorted_rows(result)] == sorted(
        row for row in keys_with_city if row[3] is not None
    )
    for (_, day, start), rows in group_records(
        result, "city", "forecast_date", "start_hour"
    ).items():
        needs = np.array(
            [needs_by_day(data_dir)[row["warehouse"], day] for row in rows]
        )
        needs = needs[:, start : dict(shifts)[start] + 1]
        fleet_size = int(np.ceil(needs.mean(axis=1)).sum()) * percent // 100
        marginal_gains = sorted(
            (
                int((shift_needs > riders).sum())
                for shift_needs in needs
                for riders in range(shift_needs.max())
            ),
            reverse=True,
        )
        min_shortfall = needs.sum() - sum(marginal_gains[:fleet_size])
        assigned = np.array([row["assigned"] for row in rows])
        assert assigned.min() >= 0 and assigned.sum() == fleet_size
        assert np.maximum(needs - assigned[:, None], 0).sum() == min_shortfall
        assert {(row["fleet"], row["pool_shortfall"]) for row in rows} == {
            (fleet_size, min_shortfall)
        }


def test_transfers_match_sql_with_small_chunk_size(spark, sample_dir):
    forecast_df, utilization_df = read_planning_inputs(spark, sample_dir)
    needs_df = compute_hourly_needs(compute_rider_load(forecast_df, utilization_df))
    transfers_df = transfer_idle_riders(
        needs_df, get_warehouse_cities(utilization_df), BACK_TO_BACK, piece=3
    )
    assert_matches_sql(transfers_df, sample_dir, RIDER_TRANSFERS)


@pytest.mark.parametrize(
    "piece", [1, 4, CHUNK_SIZE], ids=["all crowded", "one crowded", "none crowded"]
)
def test_transfers_are_unique_with_ties_nulls_and_duplicates(spark, piece):
    day = date(2024, 1, 8)
    skeleton = Skeleton(["8,9"])
    orders = [
        ("A", 9, 20),
        ("B", 8, 7),
        ("B", 8, 7),
        ("C", 8, 14),
        ("", 8, 2),
        ("D", 9, 2),
        ("E", 9, 8),
        (None, 8, 4),
    ]
    rows = [(name, day, hour, count) for name, hour, count in orders] + [
        ("A", None, 8, 4),
        ("A", day, 8, None),
    ]
    cities = [
        *((name, "Alba") for name in ["A", "B", "C", None]),
        ("", ""),
        ("D", ""),
        ("D", ""),
        ("E", None),
    ]
    utilization_df = create_df(
        spark, UTILIZATION_TABLE, [(name, city, 1.0) for name, city in cities]
    )
    needs_df = compute_hourly_needs(
        compute_rider_load(create_df(spark, ORDER_FORECAST_TABLE, rows), utilization_df)
    )
    assert sorted_rows(
        transfer_idle_riders(
            needs_df, get_warehouse_cities(utilization_df), skeleton, piece
        )
    ) == [
        ("", day, 8, "D", "", 1, 0),
        ("", day, 9, "", "D", 1, 1),
        ("Alba", day, 8, "A", "B", 7, 0),
        ("Alba", day, 8, "A", "C", 3, 4),
        ("Alba", day, 9, "B", "A", 7, 0),
        ("Alba", day, 9, "C", "A", 3, 0),
    ]

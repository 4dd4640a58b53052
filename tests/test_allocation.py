"""Tests for allocation by shift totals, verified against brute-force search."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwright.operators.forecast.riders import compute_rider_load
from fleetwright.operators.staffing import branching, enumeration
from fleetwright.operators.staffing.allocation import allocate
from fleetwright.operators.staffing.covering import build_duty_matrix
from fleetwright.queries import allocation, capacity_plans
from fleetwright.queries.allocation_sql import (
    VALIDATED_SKELETONS,
    build_shift_totals_sql,
)
from fleetwright.queries.coverage_sql import WAREHOUSE_CITIES
from fleetwright.shifts import Skeleton
from fleetwright.sources.tables import ORDER_FORECAST_TABLE, UTILIZATION_TABLE
from tests.support import (
    create_df,
    group_records,
    collect_records,
    run_sql,
    sorted_rows,
)

DAY = date(2024, 1, 8)
MAX_BRUTE_FORCE_PLANS = 20_000

SHIFT_LAYOUTS = {
    "tied pair": [(8, 15), (12, 19)],
    "uneven pair": [(8, 15), (12, 20)],
    "one inside another": [(8, 20), (10, 11)],
    "relay": [(6, 13), (12, 19), (16, 23)],
    "full and half days": [(8, 20), (8, 13), (14, 20)],
    "nearly equal": [(0, 22), (1, 23), (0, 23)],
    "groups out of order": [(19, 23), (7, 10), (15, 15), (17, 21), (9, 13)],
    "five waves": [(6, 13), (9, 14), (11, 18), (15, 22), (18, 23)],
}


def shared_hours(shifts) -> np.ndarray:
    on_duty = np.array(
        [[start <= hour <= end for hour in range(24)] for start, end in shifts],
        dtype=np.int64,
    )
    return on_duty @ on_duty.T


def find_best_plan(plans: np.ndarray, overlap: np.ndarray, demand) -> list[int] | None:
    """Return the feasible plan with the lowest objective, if any. Break ties by fewest riders, then input order."""
    supply = plans @ overlap
    is_feasible = (supply >= demand).all(axis=1)
    if not is_feasible.any():
        return None
    plans = plans[is_feasible]
    supply = supply[is_feasible]
    return plans[np.lexsort((plans.sum(axis=1), supply.sum(axis=1)))[0]].tolist()


def enumerate_plans(low, high) -> np.ndarray:
    return np.indices(np.subtract(high, low) + 1).reshape(len(low), -1).T + low


def assert_plan_is_optimal(capacities: list, overlap: np.ndarray, demand, peak) -> None:
    """Check the plan against all candidates, or only neighboring ones if the search space is too large."""
    peak = np.array(peak)
    if (overlap @ peak < demand).any():
        assert capacities == [None] * len(peak)
        return
    low, high = 0 * peak, peak
    if np.prod(peak + 1.0) > MAX_BRUTE_FORCE_PLANS:
        low = np.maximum(np.array(capacities) - 3, 0)
        high = np.minimum(np.array(capacities) + 3, peak)
    assert capacities == find_best_plan(enumerate_plans(low, high), overlap, demand)


def query_daily_totals(
    data_dir: str, shifts
) -> dict[tuple, tuple[list[int], list[int]]]:
    """Return each shift's demand and peak per warehouse and date, using the reference SQL."""
    totals = {}
    for key, rows in group_records(
        run_sql(data_dir, build_shift_totals_sql(shifts)), "warehouse", "forecast_date"
    ).items():
        rows.sort(key=lambda row: shifts.index((row["start_hour"], row["end_hour"])))
        totals[key] = [row["demand"] for row in rows], [row["peak"] for row in rows]
    return totals


def assert_plans_are_optimal(
    plans: dict[tuple, list[dict]], totals: dict, shifts, sort_column: str
) -> None:
    overlap = shared_hours(shifts)
    assert plans.keys() == totals.keys()
    for key, rows in plans.items():
        capacities = [
            row["capacity"] for row in sorted(rows, key=lambda row: row[sort_column])
        ]
        assert_plan_is_optimal(capacities, overlap, *totals[key])
        objective = None if None in capacities else (overlap @ capacities).sum()
        assert {row["objective"] for row in rows} == {objective}


def load_accepted_shifts(data_dir: str) -> dict[str, list[tuple[int, int]]]:
    rows = run_sql(
        data_dir,
        f"SELECT * FROM ({VALIDATED_SKELETONS}) WHERE accepted ORDER BY shift_no",
    )
    return {
        name: [(shift["start_hour"], shift["end_hour"]) for shift in shifts]
        for (name,), shifts in group_records(rows, "skeleton").items()
    }


def allocate_needs(spark, needs: np.ndarray, shifts) -> list[list[int]]:
    """Return the allocated shift capacities for each row of 24 hourly needs."""
    names = [f"{i:04d}" for i in range(len(needs))]
    forecast = [
        (name, DAY, hour, int(need))
        for name, day_needs in zip(names, needs)
        for hour, need in enumerate(day_needs)
    ]
    utilization = [(name, None, 1.0) for name in names]
    load_df = compute_rider_load(
        create_df(spark, ORDER_FORECAST_TABLE, forecast),
        create_df(spark, UTILIZATION_TABLE, utilization),
    )
    skeleton = Skeleton(shifts)
    plans_df = allocate(load_df, skeleton).select(
        "warehouse", *skeleton.capacity_columns
    )
    return [list(row[1:]) for row in sorted_rows(plans_df)]


@pytest.mark.parametrize("shifts", SHIFT_LAYOUTS.values(), ids=SHIFT_LAYOUTS)
def test_plans_are_optimal_for_low_and_spiky_demand(spark, shifts):
    rng = np.random.default_rng(1)
    needs = rng.integers(0, 7, (300, 24)) * (
        rng.random((300, 24)) < rng.random((300, 1))
    )
    for day_needs, capacities in zip(
        needs, allocate_needs(spark, needs, shifts), strict=True
    ):
        windows = [day_needs[start : end + 1] for start, end in shifts]
        assert_plan_is_optimal(
            capacities,
            shared_hours(shifts),
            [w.sum() for w in windows],
            [w.max() for w in windows],
        )


@pytest.mark.parametrize(
    "shape", ["tied pair", "relay", "full and half days", "five waves"]
)
def test_allocation_handles_very_large_demand(spark, shape):
    shifts = SHIFT_LAYOUTS[shape]
    needs = np.random.default_rng(2).integers(0, 10**11, (20, 24))
    for day_needs, capacities in zip(
        needs, allocate_needs(spark, needs, shifts), strict=True
    ):
        windows = [day_needs[start : end + 1] for start, end in shifts]
        assert_plan_is_optimal(
            capacities,
            shared_hours(shifts),
            [w.sum() for w in windows],
            [w.max() for w in windows],
        )


@pytest.mark.parametrize("shape", ["tied pair", "uneven pair", "relay"])
def test_branch_and_bound_matches_enumeration_for_high_demand(
    spark, monkeypatch, shape
):
    needs = np.random.default_rng(3).integers(0, 30, (300, 24)) ** 2
    enumerated_plans = allocate_needs(spark, needs, SHIFT_LAYOUTS[shape])
    monkeypatch.setattr(enumeration, "MOST_SHIFTS", 0)
    assert allocate_needs(spark, needs, SHIFT_LAYOUTS[shape]) == enumerated_plans


hour_pairs = st.tuples(st.integers(0, 23), st.integers(0, 23)).map(
    lambda hours: tuple(sorted(hours))
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(hour_pairs, min_size=1, max_size=6, unique=True),
    st.lists(st.integers(0, 4), min_size=24, max_size=24),
)
def test_branch_and_bound_matches_brute_force_for_any_skeleton(shifts, needs):
    overlap = shared_hours(shifts)
    demand = np.array([sum(needs[start : end + 1]) for start, end in shifts])
    peak = np.array([max(needs[start : end + 1]) for start, end in shifts])
    duty_matrix = build_duty_matrix(Skeleton(shifts))
    plans = branching.solve_branch_and_bound(
        overlap, overlap.sum(axis=0), duty_matrix, demand[None], peak[None], exact=True
    )
    assert plans[0].tolist() == find_best_plan(
        enumerate_plans(0 * peak, peak), overlap, demand
    )


def brute_force_min_objective(
    overlap: np.ndarray, demand: np.ndarray, peak: np.ndarray
) -> int:
    """Return the minimum objective by enumerating the capacities of all shifts but the last.

    The last shift gets the smallest capacity that covers the remaining demand, capped at its peak.
    """
    min_objective = (overlap @ peak).sum()
    middle_supply = enumerate_plans(0 * peak[1:-1], peak[1:-1]) @ overlap[1:-1]
    for first_capacity in range(peak[0] + 1):
        supply = first_capacity * overlap[0] + middle_supply
        last_capacity = (
            np.ceil((demand - supply) / np.maximum(overlap[-1], 1))
            .max(axis=1)
            .clip(0, peak[-1])
            .astype(int)
        )
        supply += last_capacity[:, None] * overlap[-1]
        min_objective = (
            supply[(supply >= demand).all(axis=1)]
            .sum(axis=1)
            .min(initial=min_objective)
        )
    return min_objective


@pytest.mark.parametrize(
    ("shape", "busiest"),
    [("relay", 400), ("full and half days", 400), ("five waves", 30)],
)
def test_objective_is_global_minimum_for_high_demand(spark, shape, busiest):
    shifts = SHIFT_LAYOUTS[shape]
    overlap = shared_hours(SHIFT_LAYOUTS[shape])
    needs = np.random.default_rng(2).integers(0, busiest, (5, 24))
    for day_needs, capacities in zip(
        needs, allocate_needs(spark, needs, shifts), strict=True
    ):
        demand, peak = np.array(
            [
                (day_needs[start : end + 1].sum(), day_needs[start : end + 1].max())
                for start, end in shifts
            ]
        ).T
        assert (overlap @ capacities >= demand).all() and (capacities <= peak).all()
        assert (overlap @ capacities).sum() == brute_force_min_objective(
            overlap, demand, peak
        )


def test_five_overlapping_shifts(spark, data_dir):
    shifts = SHIFT_LAYOUTS["five waves"]
    plans = group_records(
        allocation.allocate_many_shifts(spark, data_dir), "warehouse", "forecast_date"
    )
    assert_plans_are_optimal(
        plans, query_daily_totals(data_dir, shifts), shifts, "start_hour"
    )


def test_near_optimal_plans_are_feasible_and_within_one_rider_per_shift(
    spark, data_dir
):
    shifts = [(shift.start, shift.end) for shift in allocation.STAGGERED]
    overlap = shared_hours(shifts)
    totals = query_daily_totals(data_dir, shifts)
    approx_plans = group_records(
        allocation.allocate_near_optimal(spark, data_dir), "warehouse", "forecast_date"
    )
    exact_plans = group_records(
        allocation.allocate_many_shifts(spark, data_dir, allocation.STAGGERED),
        "warehouse",
        "forecast_date",
    )
    assert approx_plans.keys() == totals.keys()
    low_demand_keys = [
        key
        for key, (_, peak) in totals.items()
        if np.prod(np.add(peak, 1.0)) <= MAX_BRUTE_FORCE_PLANS
    ]
    assert_plans_are_optimal(
        {key: exact_plans[key] for key in low_demand_keys},
        {key: totals[key] for key in low_demand_keys},
        shifts,
        "start_hour",
    )
    for key, (demand, peak) in totals.items():
        capacities = np.array(
            [
                row["capacity"]
                for row in sorted(approx_plans[key], key=lambda row: row["start_hour"])
            ]
        )
        if (overlap @ peak < demand).any():
            assert set(capacities) == {None}
            continue
        assert (
            (overlap @ capacities >= demand).all()
            and (0 <= capacities).all()
            and (capacities <= peak).all()
        )
        assert (
            approx_plans[key][0]["objective"]
            == (overlap @ capacities).sum()
            <= exact_plans[key][0]["objective"] + overlap.sum()
        )


def test_every_accepted_skeleton_is_planned(spark, data_dir):
    result = capacity_plans.capacity_plan_all_skeletons(spark, data_dir)
    plans = group_records(result, "skeleton", "warehouse", "forecast_date")
    skeletons = load_accepted_shifts(data_dir)
    assert {key[0] for key in plans} == set(skeletons)
    for name, shifts in skeletons.items():
        skeleton_plans = {
            key[1:]: rows for key, rows in plans.items() if key[0] == name
        }
        assert_plans_are_optimal(
            skeleton_plans, query_daily_totals(data_dir, shifts), shifts, "shift_no"
        )


def test_each_warehouse_is_planned_with_its_city_skeleton(spark, data_dir):
    result = capacity_plans.capacity_plan_by_city(spark, data_dir)
    plans = group_records(result, "skeleton", "warehouse", "forecast_date")
    skeletons = load_accepted_shifts(data_dir)
    cities = collect_records(
        run_sql(
            data_dir,
            f"SELECT * FROM ({WAREHOUSE_CITIES}) JOIN city_skeletons USING (city)",
        )
    )
    expected = {
        (row["warehouse"], row["city"], row["skeleton"])
        for row in cities
        if row["skeleton"] in skeletons
    }
    assert group_records(result, "warehouse", "city", "skeleton").keys() == expected
    for name, shifts in skeletons.items():
        warehouses = {
            warehouse for warehouse, _, skeleton in expected if skeleton == name
        }
        totals = {
            key: day_totals
            for key, day_totals in query_daily_totals(data_dir, shifts).items()
            if key[0] in warehouses
        }
        skeleton_plans = {
            key[1:]: rows for key, rows in plans.items() if key[0] == name
        }
        assert_plans_are_optimal(skeleton_plans, totals, shifts, "shift_no")

"""Allocate capacity under planner-defined skeletons. The forecast is aggregated once for all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.rules import first_match
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import DAY_KEY, get_warehouse_cities
from fleetwright.operators.staffing.allocation import allocate_totals
from fleetwright.operators.staffing.demand import aggregate_shift_totals
from fleetwright.operators.staffing.skeletons import (
    NamedSkeleton,
    collect_accepted_shifts,
    for_each_skeleton,
)
from fleetwright.sources.scratch import materialize


def allocate_per_skeleton(load: DataFrame, validated_skeletons: DataFrame) -> DataFrame:
    """Return one row per day, accepted skeleton and shift, with ``capacity`` and the plan's ``objective``."""
    totals = materialize(
        aggregate_shift_totals(load, collect_accepted_shifts(validated_skeletons)),
        "shift-totals",
    )
    return for_each_skeleton(
        validated_skeletons,
        lambda named_skeleton: _build_plan_rows(totals, named_skeleton, DAY_KEY),
    )


def allocate_as_assigned(
    load: DataFrame, validated_skeletons: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Plan each warehouse under its skeleton from ``assign_skeletons``.

    Returns the plan (one row per day and shift) and the invalid assignments that leave demand unplanned.
    """
    totals = lookup_join(
        aggregate_shift_totals(load, collect_accepted_shifts(validated_skeletons)),
        assignments,
        ["warehouse"],
    )
    totals = materialize(totals, "shift-totals")

    def build_plan(named_skeleton: NamedSkeleton) -> DataFrame:
        return _build_plan_rows(
            totals.filter(F.col("skeleton") == named_skeleton.name),
            named_skeleton,
            (*DAY_KEY, "city"),
        )

    unplanned = (
        totals.filter(F.col("problem").isNotNull())
        .select(assignments.columns)
        .distinct()
    )
    return for_each_skeleton(validated_skeletons, build_plan), unplanned


def assign_skeletons(
    utilization: DataFrame, city_skeletons: DataFrame, validated_skeletons: DataFrame
) -> DataFrame:
    """Return each plannable warehouse's ``city``, ``skeleton`` and any ``problem`` that leaves it unplanned."""
    skeleton_status = validated_skeletons.select("skeleton", "accepted").distinct()
    cities = city_skeletons.join(skeleton_status, "skeleton", "left")
    problem = first_match(
        [
            (F.col("city").isNull(), "no_city"),
            (F.col("skeleton").isNull(), "no_skeleton"),
            (F.col("accepted").isNull(), "unknown_skeleton"),
            (~F.col("accepted"), "rejected_skeleton"),
        ]
    )
    assignments = lookup_join(
        get_warehouse_cities(utilization), cities, ["city"], "left"
    )
    return assignments.select("warehouse", "city", "skeleton", problem.alias("problem"))


def _build_plan_rows(
    totals: DataFrame, named_skeleton: NamedSkeleton, id_columns: Sequence[str]
) -> DataFrame:
    shift_structs = (
        F.struct(F.lit(shift_no).alias("shift_no"), F.col(column).alias("capacity"))
        for shift_no, column in zip(
            named_skeleton.shift_numbers, named_skeleton.skeleton.capacity_columns
        )
    )
    plan = allocate_totals(totals, named_skeleton.skeleton)
    return plan.select(
        *id_columns,
        F.lit(named_skeleton.name).alias("skeleton"),
        F.inline(F.array(*shift_structs)),
        "objective",
    )

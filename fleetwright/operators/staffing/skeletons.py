"""Validate planner-defined skeletons and compute the overlap between their shifts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import excess
from fleetwright.functions.rules import first_match
from fleetwright.functions.text import anchor_pattern
from fleetwright.shifts import LAST_HOUR, SHIFT_HOURS_PATTERN, Shift, Skeleton
from fleetwright.sources.scratch import materialize

SKELETON_BATCH_SIZE = 12


class NamedSkeleton(NamedTuple):
    """An accepted skeleton with its planner-defined name and shift numbers."""

    name: str
    shift_numbers: list[int]
    skeleton: Skeleton


# Used to derive the output schema when there is no accepted skeleton to plan.
_PLACEHOLDER_SKELETON = NamedSkeleton("", [1], Skeleton([(0, LAST_HOUR)]))


def validate_skeletons(raw_skeletons: DataFrame) -> DataFrame:
    """Return each shift with its parsed hours, its ``problem`` if any, and whether its skeleton is ``accepted``."""
    start = F.col("start_hour")
    end = F.col("end_hour")
    parsed = raw_skeletons.withColumns(
        {
            name: F.regexp_extract(
                "hours_text", anchor_pattern(SHIFT_HOURS_PATTERN), group
            ).try_cast("int")
            for group, name in enumerate(["start_hour", "end_hour"], start=1)
        }
    )
    shift_window = Window.partitionBy("skeleton").orderBy(start, end, "shift_no")
    problem = first_match(
        [
            (start.isNull(), "malformed"),
            (F.greatest(start, end) > LAST_HOUR, "out_of_range"),
            (start > end, "overnight"),
            (
                F.lag(F.struct(start, end)).over(shift_window) == F.struct(start, end),
                "duplicate",
            ),
        ]
    )
    column_name = F.format_string("capacity_shift_%d_%d", start, end)
    return parsed.withColumn("problem", problem).select(
        "skeleton",
        "shift_no",
        start,
        end,
        F.when(F.col("problem").isNull(), column_name).alias("capacity_column"),
        "problem",
        (F.count("problem").over(Window.partitionBy("skeleton")) == 0).alias(
            "accepted"
        ),
    )


def collect_accepted_shifts(validated_skeletons: DataFrame) -> list[Shift]:
    """Collect the distinct shifts that ``for_each_skeleton`` will use. There are at most 300."""
    distinct_shifts = (
        validated_skeletons.filter("accepted")
        .select("start_hour", "end_hour")
        .distinct()
    )
    return sorted(
        Shift(start, end) for start, end in distinct_shifts.collect()
    ) or list(_PLACEHOLDER_SKELETON.skeleton)


def iter_accepted_skeletons(validated_skeletons: DataFrame) -> Iterator[NamedSkeleton]:
    """Yield the accepted skeletons as planning parameters, by name. Each has at most 300 shifts."""
    shifts = F.sort_array(
        F.collect_list(F.struct("shift_no", "start_hour", "end_hour"))
    )
    skeletons = (
        validated_skeletons.filter("accepted")
        .groupBy("skeleton")
        .agg(shifts.alias("shifts"))
    )
    for name, rows in skeletons.sortWithinPartitions("skeleton").toLocalIterator():
        skeleton = Skeleton((row.start_hour, row.end_hour) for row in rows)
        yield NamedSkeleton(name, [row.shift_no for row in rows], skeleton)


def for_each_skeleton(
    validated_skeletons: DataFrame, build_plan: Callable[[NamedSkeleton], DataFrame]
) -> DataFrame:
    """Apply ``build_plan`` to every accepted skeleton and union the results.

    Each skeleton adds a branch to the query plan, so only ``SKELETON_BATCH_SIZE`` are held and planned at a
    time. Batches after the first are materialized as they finish.
    """
    batch_plans = (
        reduce(DataFrame.unionByName, map(build_plan, skeletons))
        for skeletons in batched(
            iter_accepted_skeletons(validated_skeletons), SKELETON_BATCH_SIZE
        )
    )
    first_batch = next(batch_plans, None)
    if first_batch is None:
        return build_plan(_PLACEHOLDER_SKELETON).limit(0)
    return reduce(
        DataFrame.unionByName,
        (materialize(batch, "skeleton-pass") for batch in batch_plans),
        first_batch,
    )


def compute_shift_overlap(validated_skeletons: DataFrame) -> DataFrame:
    """Return the overlap matrix of each accepted skeleton, one row per shift pair (at most 300 by 300).

    ``weight`` is what one rider on the shift adds to the objective. Shifts with the same ``component``
    are connected by shared hours and must be planned together.
    """
    shift_window = Window.partitionBy("skeleton").orderBy("start_hour", "end_hour")
    max_prev_end = F.max("end_hour").over(
        shift_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted = validated_skeletons.filter("accepted").select(
        "skeleton", "shift_no", "start_hour", "end_hour"
    )
    shifts = (
        accepted.withColumn("after_gap", F.col("start_hour") > max_prev_end)
        .withColumn("group", F.count_if("after_gap").over(shift_window))
        .withColumn(
            "component", F.min("shift_no").over(Window.partitionBy("skeleton", "group"))
        )
    )
    other_shifts = accepted.toDF(
        "skeleton", "other_shift_no", "other_start", "other_end"
    )
    shared_hours = excess(
        F.least("end_hour", "other_end") + 1, F.greatest("start_hour", "other_start")
    )
    return shifts.join(other_shifts, "skeleton").select(
        "skeleton",
        "shift_no",
        "other_shift_no",
        shared_hours.alias("shared_hours"),
        F.sum(shared_hours)
        .over(Window.partitionBy("skeleton", "shift_no"))
        .alias("weight"),
        "component",
    )

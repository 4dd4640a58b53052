"""Combine the current and legacy tracking histories and derive package closing and cancellation times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.functions.arithmetic import all_of, any_of
from fleetwright.functions.clock import (
    MINUTES_BEHIND_SERVER,
    clock_offset_seconds,
    to_local_time,
    timestamp_ntz_literal,
)
from fleetwright.functions.rules import first_match
from fleetwright.weeks import Dump

CURRENT, LEGACY = "current", "legacy"

# Composite key of an event. Joins sort fastest with the highest-cardinality column first.
EVENT_KEYS = ("event_at", "package_id", "action", "source")

# From this local date, write-offs (scrapped, damaged, lost) also close a package; before it, only closed events did.
WRITE_OFF_CLOSURE_START_DATE = date(2021, 4, 1)


def filter_by_dump(history: DataFrame, dump: Dump) -> DataFrame:
    """Return one dump's rows. If the table is partitioned by ``ds`` and ``hh``, only that partition is read."""
    return filter_by_dumps(history, [dump])


def filter_by_dumps(history: DataFrame, dumps: Sequence[Dump]) -> DataFrame:
    """Return the rows that belong to a small set of dumps."""
    return history.filter(
        any_of((F.col("ds") == dump.ds) & (F.col("hh") == dump.hh) for dump in dumps)
    )


def normalize_current_events(history: DataFrame) -> DataFrame:
    """Map the current system's rows to the common event schema."""
    renamed_df = history.withColumnsRenamed(
        {"unit_code": "package_id", "create_at": "event_at"}
    )
    return renamed_df.withColumn("source", F.lit(CURRENT))


def normalize_legacy_events(legacy_history: DataFrame) -> DataFrame:
    """Map the legacy system's rows to the common event schema."""
    renamed_df = legacy_history.withColumnsRenamed(
        {"status": "action", "created_at": "event_at"}
    )
    return renamed_df.withColumn("source", F.lit(LEGACY))


def union_tracking_events(history: DataFrame, legacy_history: DataFrame) -> DataFrame:
    """Union both systems' rows as ``source, package_id, venture, action, event_at, ds, hh``."""
    return normalize_current_events(history).unionByName(
        normalize_legacy_events(legacy_history)
    )


def compute_closing_times(
    events: DataFrame, minutes_behind: Mapping[str, int] = MINUTES_BEHIND_SERVER
) -> DataFrame:
    """Return the earliest local closing and cancellation times for each package with either event.

    The current system takes precedence even if the legacy time is earlier; ``closed_source`` records which
    was used. Both systems share one aggregation, so there is one shuffle and one downstream join. Each
    event is converted using its own venture's offset. Supports streaming DataFrames.
    """
    action = F.col("action")
    local_time = F.col("local_time")
    is_current = F.col("source") == CURRENT
    is_write_off = is_current & action.isin(*statuses.WRITTEN_OFF)
    is_closure = (action == statuses.CLOSED) | (
        is_write_off
        & (local_time >= timestamp_ntz_literal(WRITE_OFF_CLOSURE_START_DATE))
    )
    is_cancellation = action == statuses.CANCELLED
    closing_times, cancellation_times = (
        {
            system: F.min(F.when(condition & (F.col("source") == system), local_time))
            for system in (CURRENT, LEGACY)
        }
        for condition in (is_closure, is_cancellation)
    )
    return (
        events.filter(action.isin(statuses.CLOSED, statuses.CANCELLED) | is_write_off)
        .withColumn(
            "local_time",
            to_local_time(
                F.col("event_at"),
                clock_offset_seconds(F.col("venture"), minutes_behind),
            ),
        )
        .groupBy("package_id")
        .agg(
            F.coalesce(*closing_times.values()).alias("closed_updated"),
            F.coalesce(*cancellation_times.values()).alias("cancelled_updated"),
            first_match(
                (closed_at.isNotNull(), system)
                for system, closed_at in closing_times.items()
            ).alias("closed_source"),
        )
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return the rows where all ``EVENT_KEYS`` columns are non-null."""
    return events.filter(_is_complete())


def filter_incomplete_events(events: DataFrame) -> DataFrame:
    """Return the rows where any ``EVENT_KEYS`` column is null."""
    return events.filter(~_is_complete())


def merge_into_log(
    event_log: DataFrame, events: DataFrame, dumps: Sequence[Dump]
) -> DataFrame:
    """Upsert deduplicated events from a few new ``dumps`` into the log, tracking each one's first and last dump.

    A dump ID is its date and hour, e.g. ``2024012203``.
    """
    dump_ids = F.lit(sorted(dump.ds + dump.hh for dump in dumps))
    # Use an integer index: min/max on strings forces a sort aggregate instead of a hash aggregate.
    dump_index = F.array_position(dump_ids, F.concat("ds", "hh")).cast("int") - 1
    incoming_df = (
        filter_complete_events(filter_by_dumps(events, dumps))
        .groupBy(*EVENT_KEYS)
        .agg(
            F.get(dump_ids, F.min(dump_index)).alias("first_new"),
            F.get(dump_ids, F.max(dump_index)).alias("last_new"),
        )
    )
    dump_bounds = {
        "first_dump": F.least("first_dump", "first_new"),
        "last_dump": F.greatest("last_dump", "last_new"),
    }
    return (
        event_log.join(incoming_df, list(EVENT_KEYS), "full")
        .withColumns(dump_bounds)
        .select(event_log.columns)
    )


def _is_complete() -> Column:
    return all_of(F.col(name).isNotNull() for name in EVENT_KEYS)

"""Audit the package sources for data quality issues that would silently distort the weekly extract."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.functions.arithmetic import any_of, sum_if
from fleetwright.functions.clock import (
    MINUTES_BEHIND_SERVER,
    hours_between,
    to_ordinal_seconds,
    timestamp_ntz_literal,
)
from fleetwright.functions.rules import is_false_or_null
from fleetwright.functions.text import anchor_pattern
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.packages.histories import (
    CURRENT,
    EVENT_KEYS,
    LEGACY,
    filter_complete_events,
)
from fleetwright.sources.scratch import materialize
from fleetwright.weeks import ReportingWeek


def check_source_readiness(
    sources: Mapping[str, DataFrame], as_of_dates: Iterable[date]
) -> DataFrame:
    """Return the partition a weekly run requires and its row count, per as-of date and source.

    Sources with an ``hh`` column are histories; the others are daily snapshots. A date is ``ready`` when
    none of its partitions is empty. Only the required partitions are scanned.
    """
    weeks = {as_of_date: ReportingWeek.as_of(as_of_date) for as_of_date in as_of_dates}

    def count_partition_rows(name: str, df: DataFrame) -> DataFrame:
        partition_filters, reports = [], []
        for as_of_date, week in weeks.items():
            ds, hh = (
                (week.dump.ds, week.dump.hh)
                if "hh" in df.columns
                else (week.snapshot_ds, None)
            )
            partition_filters.append(
                (F.col("ds") == ds) & (F.col("hh") == hh if hh else True)
            )
            labels = {
                "as_of": F.lit(as_of_date),
                "source": F.lit(name),
                "ds": F.lit(ds),
                "hh": F.lit(hh).cast("string"),
            }
            fields = {**labels, "row_count": F.count_if(partition_filters[-1])}
            reports.append(
                F.struct(*(value.alias(field) for field, value in fields.items()))
            )
        return (
            df.filter(any_of(partition_filters))
            .agg(F.array(*reports).alias("reports"))
            .select(F.inline("reports"))
        )

    counts_df = reduce(
        DataFrame.unionByName,
        (count_partition_rows(name, df) for name, df in sources.items()),
    )
    return counts_df.withColumn(
        "ready", F.min("row_count").over(Window.partitionBy("as_of")) > 0
    )


def audit_snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Count duplicate rows, packages with conflicting rows and violations of each check, per snapshot.

    Only the violation flags are shuffled for every row. Full rows are compared by SHA-256 digest, and
    only for packages with multiple rows.
    """
    status = F.col("lvl1_current_status")
    shipped_at = F.col("lvl1_shipped_ts")
    delivered_at = F.col("lvl1_delivered_updated_ts")
    violations = {
        "unknown_venture": is_false_or_null(
            F.col("venture").isin(*MINUTES_BEHIND_SERVER)
        ),
        "odd_status": is_false_or_null(status.rlike(anchor_pattern("[a-z_]+"))),
        "delivered_without_time": (status == statuses.DELIVERED)
        & delivered_at.isNull(),
        "time_disorder": (shipped_at < F.col("order_creation_ts"))
        | (delivered_at < shipped_at),
    }
    keys = ["ds", "package_id"]
    violation_counts = (
        F.count_if(condition).alias(name) for name, condition in violations.items()
    )
    packages_df = materialize(
        snapshots.groupBy(keys).agg(F.count("*").alias("row_count"), *violation_counts),
        "package-faults",
    )
    row_json = F.to_json(
        F.struct(*snapshots.columns),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    digests_df = snapshots.select(*keys, F.unhex(F.sha2(row_json, 256)).alias("digest"))
    conflicts_df = (
        lookup_join(
            digests_df, packages_df.filter(F.col("row_count") > 1).select(keys), keys
        )
        .groupBy(keys)
        .agg((F.count_distinct("digest") - 1).alias("rivals"))
        .groupBy("ds")
        .agg(
            F.sum("rivals").alias("rival_rows"),
            F.count_if(F.col("rivals") > 0).alias("conflicting"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("row_count", *violations))
    totals_df = packages_df.groupBy("ds").agg(
        F.count("*").alias("packages"), *sum_exprs
    )
    return totals_df.join(conflicts_df, "ds", "left").select(
        "ds",
        "row_count",
        "packages",
        (F.col("row_count") - F.col("packages") - F.zeroifnull("rival_rows")).alias(
            "repeated_rows"
        ),
        F.zeroifnull("conflicting").alias("conflicting_packages"),
        *violations,
    )


def find_migration_gaps(events: DataFrame) -> DataFrame:
    """Report missing events and timestamp differences per action, for packages in both tracking systems.

    Events are pre-aggregated, so the window has one row per package and action regardless of scan count.
    """
    event_seconds = to_ordinal_seconds(F.col("event_at"))
    first_events_df = (
        filter_complete_events(events)
        .groupBy("package_id", "action")
        .agg(
            *(
                F.min(F.when(F.col("source") == system, event_seconds)).alias(system)
                for system in (CURRENT, LEGACY)
            )
        )
    )
    package_window = Window.partitionBy("package_id")
    in_both_systems = (
        F.least(
            F.count(CURRENT).over(package_window), F.count(LEGACY).over(package_window)
        )
        > 0
    )
    gap_seconds = F.abs(F.col(CURRENT) - F.col(LEGACY))
    return (
        first_events_df.withColumn("shared", in_both_systems)
        .filter("shared")
        .groupBy("action")
        .agg(
            F.count_if(F.col(LEGACY).isNull()).alias("current_only"),
            F.count_if(F.col(CURRENT).isNull()).alias("legacy_only"),
            F.count(gap_seconds).alias("in_both"),
            F.count_if(gap_seconds > 0).alias("different_time"),
            F.max(gap_seconds).alias("max_gap_seconds"),
        )
    )


def count_late_events(events: DataFrame) -> DataFrame:
    """Count new, late-arriving and voided events per system and dump, excluding each system's first dump.

    A new event is late if it occurred before the previous dump was taken; ``longest_delay_hours`` is the
    largest such gap. An event is voided if it last appeared in the previous dump.
    """
    dump_keys = ["source", "ds", "hh"]
    dump_window = Window.partitionBy("source").orderBy("dump")
    dumped_at = F.regexp_replace(
        "dump", "^(....)(..)(..)(..)$", "$1-$2-$3 $4:00"
    ).try_cast("timestamp_ntz")
    dumps_df = (
        events.select(dump_keys).distinct().withColumn("dump", F.concat("ds", "hh"))
    )
    dumps_df = dumps_df.withColumns(
        {
            "dump_no": F.row_number().over(dump_window),
            "due_by": F.lag(dumped_at).over(dump_window),
        }
    )
    dumps_df = materialize(dumps_df, "dumps")

    delay_hours = F.when(
        F.col("event_at") < F.col("due_by"),
        hours_between(F.col("event_at"), F.col("due_by")),
    )
    lifetimes_df = (
        lookup_join(filter_complete_events(events), dumps_df, dump_keys)
        .groupBy(*EVENT_KEYS)
        .agg(
            F.min("dump_no").alias("new_in"),
            (F.max("dump_no") + 1).alias("gone_in"),
            F.min("due_by").alias("due_by"),
        )
        .groupBy("source", "new_in", "gone_in")
        .agg(
            F.count("*").alias("events"),
            F.count(delay_hours).alias("late"),
            F.max(delay_hours).alias("delay"),
        )
    )
    changes_df = lifetimes_df.select(
        "*", F.posexplode(F.array("new_in", "gone_in")).alias("change", "dump_no")
    )
    is_new = F.col("change") == 0
    return (
        dumps_df.filter(F.col("dump_no") > 1)
        .join(changes_df, ["source", "dump_no"], "left")
        .groupBy("source", "dump")
        .agg(
            sum_if(is_new, F.col("events")).alias("new_events"),
            sum_if(is_new, F.col("late")).alias("late_events"),
            F.max(F.when(is_new, F.col("delay"))).alias("longest_delay_hours"),
            sum_if(~is_new, F.col("events")).alias("voided_events"),
        )
    )


def find_status_mismatches(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return snapshot statuses that match none of the package's latest events, ignoring case and spaces."""
    latest_per_action_df = (
        filter_complete_events(events)
        .groupBy(
            "package_id",
            statuses.normalize_status(F.col("action")).alias("last_action"),
        )
        .agg(F.max("event_at").alias("last_event_at"))
    )
    descending_time_key = timestamp_ntz_literal(date.min) - F.col("last_event_at")
    latest_events_df = (
        latest_per_action_df.groupBy("package_id")
        .agg(
            F.min(F.struct(descending_time_key, "last_action", "last_event_at")).alias(
                "latest"
            )
        )
        .select("package_id", "latest.last_action", "latest.last_event_at")
    )
    snapshot_status = statuses.normalize_status(F.col("lvl1_current_status")).alias(
        "snapshot_status"
    )
    statuses_df = (
        snapshot.select("package_id", snapshot_status)
        .distinct()
        .join(latest_events_df, "package_id")
    )
    # A struct join key adds no null filters, so both uses of ``latest_per_action_df`` share one scan.
    actual_events_df = latest_per_action_df.select(
        F.struct("last_event_at", "package_id", "last_action").alias("event")
    )
    expected_event = F.struct(
        "last_event_at", "package_id", F.col("snapshot_status").alias("last_action")
    )
    unmatched_df = lookup_join(
        statuses_df.withColumn("event", expected_event),
        actual_events_df,
        ["event"],
        "left_anti",
    )
    return unmatched_df.select(
        "package_id", "snapshot_status", "last_action", "last_event_at"
    )

"""Streaming jobs for tracking events, which may arrive out of order, days late or duplicated."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.functions import statuses
from fleetwright.functions.clock import (
    MINUTES_BEHIND_SERVER,
    clock_offset_seconds,
    truncate_to_hour,
    to_local_time,
)
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.packages import transit
from fleetwright.operators.packages.extract import (
    filter_eligible_packages,
    ends_in_week,
)
from fleetwright.operators.packages.histories import (
    compute_closing_times,
    normalize_current_events,
    filter_by_dump,
    normalize_legacy_events,
)
from fleetwright.operators.packages.snapshots import (
    LOCAL_TIME_COLUMNS,
    get_snapshot,
    with_local_times,
)
from fleetwright.operators.packages.terminal import resolve_terminal_time
from fleetwright.sources import files
from fleetwright.sources.bucketed_table import DEFAULT_NUM_BUCKETS, BucketedTable
from fleetwright.sources.job_folder import ensure_job_folder
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.streaming.runner import StreamJob
from fleetwright.weeks import ReportingWeek

HOURLY_OUTCOMES_SCHEMA = "venture string, hour_start timestamp_ntz, delivered bigint, failed bigint, success_rate double"


def build_closed_packages_job(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    legacy_history_df: DataFrame,
    output_dir: str,
    week: ReportingWeek,
) -> StreamJob:
    """Build a job that tracks the week's closed, scrapped, damaged and lost packages from ``history_df``.

    The result is initialized from the legacy closing times. A streamed closing time takes precedence and
    can move a package into, within or out of the week. Each week has its own job directory.
    """
    spark = history_df.sparkSession
    job_dir = ensure_job_folder(spark, output_dir, f"closed_packages/{week.start}")
    eligible_df = filter_eligible_packages(get_snapshot(snapshots_df, week.snapshot_ds))
    closed_df = with_local_times(
        eligible_df.filter(F.col("lvl1_current_status").isin(*statuses.CLOSING))
    )
    closed_df = closed_df.select(
        "package_id", "lvl1_current_status", *LOCAL_TIME_COLUMNS
    )
    candidates_table = KeyedTable(
        spark, files.join_path(job_dir, "candidates"), closed_df.schema, ["package_id"]
    )
    candidates_table.initialize(closed_df)

    def get_packages_closed_in_week(closing_times_df: DataFrame) -> DataFrame:
        terminal_df = resolve_terminal_time(
            lookup_join(candidates_table.read(), closing_times_df, ["package_id"])
        )
        return (
            terminal_df.filter(ends_in_week(week))
            .select("package_id", "lvl1_current_status", "terminal_status")
            .distinct()
        )

    legacy_closed_df = get_packages_closed_in_week(
        compute_closing_times(
            normalize_legacy_events(filter_by_dump(legacy_history_df, week.dump))
        )
    )
    result_table = KeyedTable(
        spark,
        files.join_path(job_dir, "result"),
        legacy_closed_df.schema,
        ["package_id"],
    )
    result_table.initialize(legacy_closed_df)

    def upsert_closed_packages(closing_times_df: DataFrame, batch_name: str) -> None:
        result_table.upsert(
            get_packages_closed_in_week(closing_times_df),
            batch_name,
            clear=closing_times_df,
        )

    streamed_times_df = compute_closing_times(
        normalize_current_events(filter_by_dump(history_df, week.dump))
    )
    return StreamJob(
        streamed_times_df.dropna(subset=["package_id", "closed_updated"]),
        result_table,
        job_dir,
        upsert_closed_packages,
    )


def build_hourly_outcomes_job(history_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts deduplicated delivery and failure events per venture and local hour."""
    key_columns = ["venture", "hour_start"]
    job_dir = ensure_job_folder(history_df.sparkSession, output_dir, "hourly_outcomes")
    counts_table = KeyedTable(
        history_df.sparkSession,
        files.join_path(job_dir, "result"),
        StructType.fromDDL(HOURLY_OUTCOMES_SCHEMA),
        key_columns,
    )

    def update_counts(new_events_df: DataFrame, batch_name: str) -> None:
        if batch_name in counts_table.applied_batches():
            return
        increments_df = new_events_df.select(
            "venture",
            truncate_to_hour(
                to_local_time(
                    F.col("create_at"), clock_offset_seconds(F.col("venture"))
                )
            ).alias("hour_start"),
            (F.col("action") == statuses.DELIVERED).cast("long").alias("delivered"),
            (F.col("action") == statuses.DELIVERY_FAILED).cast("long").alias("failed"),
            F.lit(True).alias("changed"),
        )
        totals_df = (
            increments_df.unionByName(counts_table.read(), allowMissingColumns=True)
            .groupBy(key_columns)
            .agg(
                *(F.sum(name).alias(name) for name in ("delivered", "failed")),
                F.bool_or("changed").alias("changed"),
            )
            .withColumn(
                "success_rate",
                F.col("delivered") / (F.col("delivered") + F.col("failed")),
            )
        )
        counts_table.upsert(totals_df.filter("changed"), batch_name)

    outcomes_df = history_df.filter(
        F.col("action").isin(statuses.DELIVERED, statuses.DELIVERY_FAILED)
        & F.col("venture").isin(*MINUTES_BEHIND_SERVER)
    )
    events_df = outcomes_df.select(
        "unit_code", "venture", "action", "create_at"
    ).dropna()
    return StreamJob(
        _deduplicate_stream(events_df), counts_table, job_dir, update_counts
    )


def build_stalled_packages_job(
    history_df: DataFrame,
    output_dir: str,
    horizon: datetime,
    inactivity_threshold: timedelta,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Build a job that tracks stalls of unfinished units up to ``horizon``. Late events can shorten or retract a stall."""
    periods_df = transit.aggregate_activity_periods(
        history_df, horizon, inactivity_threshold
    )
    job_dir = ensure_job_folder(
        history_df.sparkSession,
        output_dir,
        "stalls",
        horizon=horizon,
        silence=inactivity_threshold,
        buckets=buckets,
    )
    return _build_per_unit_job(
        periods_df,
        "period",
        lambda df: transit.detect_stalls(df, horizon, inactivity_threshold),
        job_dir,
        buckets,
    )


def build_transit_times_job(
    history_df: DataFrame, output_dir: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamJob:
    """Build a job that maintains one row per shipped unit with its delivery, regardless of event arrival order."""
    job_dir = ensure_job_folder(
        history_df.sparkSession, output_dir, "transit_times", buckets=buckets
    )
    return _build_per_unit_job(
        transit.extract_transit_milestones(history_df),
        "milestone",
        transit.transit_times,
        job_dir,
        buckets,
    )


def _deduplicate_stream(events_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Equivalent to ``dropDuplicates``, but combines duplicates before the shuffle. ``current_timestamp()``
    is fixed per micro-batch, even on replay, so a row is new if its min and max ``seen_at`` are equal.
    """
    flagged_df = (
        events_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(events_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def _build_per_unit_job(
    aggregated_df: DataFrame,
    secondary_key: str,
    compute_result: Callable[[DataFrame], DataFrame],
    job_dir: str,
    buckets: int,
) -> StreamJob:
    """Build a job that stores one row per unit and ``secondary_key`` and recomputes results for changed units.

    Each micro-batch reads and compacts only the buckets that contain changed units.
    """

    def make_table(name: str, schema: StructType, *key_columns: str) -> BucketedTable:
        return BucketedTable(
            aggregated_df.sparkSession,
            files.join_path(job_dir, name),
            schema,
            key_columns,
            buckets=buckets,
        )

    state_table = make_table(
        f"{secondary_key}s", aggregated_df.schema, "unit_code", secondary_key
    )
    result_table = make_table(
        "result", compute_result(state_table.only([]).read()).schema, "unit_code"
    )

    def update_units(changes_df: DataFrame, batch_name: str) -> None:
        if affected_buckets := state_table.buckets_of(changes_df):
            state_table.only(affected_buckets).upsert(changes_df, batch_name)
            changed_units_df = changes_df.select("unit_code").distinct()
            unit_state_df = lookup_join(
                state_table.only(affected_buckets).read(),
                changed_units_df,
                ["unit_code"],
                "left_semi",
            )
            result_table.only(affected_buckets).upsert(
                compute_result(unit_state_df), batch_name, clear=changed_units_df
            )

    return StreamJob(aggregated_df, result_table, job_dir, update_units)

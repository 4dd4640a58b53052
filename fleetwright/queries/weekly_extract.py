"""Queries for the weekly extract of finished packages and its individual steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.packages import trade
from fleetwright.operators.packages.histories import (
    compute_closing_times,
    normalize_current_events,
    filter_by_dump,
    normalize_legacy_events,
)
from fleetwright.operators.packages.snapshots import (
    LOCAL_TIME_COLUMNS,
    finished_packages,
    get_snapshot,
    with_labels,
    with_local_times,
)
from fleetwright.operators.packages.terminal import with_terminal_time
from fleetwright.plans import weekly
from fleetwright.plans.package_tables import store_snapshots
from fleetwright.queries.defaults import AS_OF, BACKFILL_DATES, WEEK
from fleetwright.queries.inputs import (
    read_week_events,
    read_week_history,
    read_week_snapshot,
)
from fleetwright.sources.scratch import make_scratch_path
from fleetwright.sources.tables import (
    LEGACY_STATUS_HISTORY_TABLE,
    SNAPSHOTS_TABLE,
    TRADE_LINES_TABLE,
)
from fleetwright.weeks import ReportingWeek


def terminal_weekly_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the weekly job: save and return last week's finished packages with labels and local times."""
    return weekly.extract_week(
        spark, data_dir, output_dir or make_scratch_path(spark, "extract"), as_of
    )


def terminal_weekly_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the weekly job, export the result to CSV and read it back as a reporting tool would."""
    output_dir = output_dir or make_scratch_path(spark, "extract")
    return weekly.export_extract(
        weekly.extract_week(spark, data_dir, output_dir, as_of), output_dir
    )


def terminal_weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Backfill each week's extract from its own source data and return the main columns of the saved result."""
    backfill_df = weekly.backfill_weeks(
        spark, data_dir, output_dir or make_scratch_path(spark, "extract"), as_of_dates
    )
    return backfill_df.select(
        "week_start",
        "package_id",
        "venture",
        "current_lm_node_name",
        "LMSP",
        "lvl1_current_status",
        "terminal_status",
        "Delivered_Packages",
    )


def package_snapshot_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 1, 21),
) -> DataFrame:
    """Write snapshots partitioned by day and read finished packages from the ``as_of`` reporting week's snapshot."""
    snapshots_df = store_snapshots(
        SNAPSHOTS_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "snapshots"),
    )
    return finished_packages(
        get_snapshot(snapshots_df, ReportingWeek.as_of(as_of).snapshot_ds)
    ).select(
        "package_id",
        "venture",
        "package_type",
        "tracking_number",
        "reship_flag",
        "lvl1_current_status",
        "lvl2_destination_address_name",
        "ds",
    )


def local_times(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each package's seven event timestamps in its country's local time."""
    return with_local_times(read_week_snapshot(spark, data_dir, week)).select(
        "package_id", "venture", *LOCAL_TIME_COLUMNS
    )


def shipping_provider(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Classify each package's last-mile provider as in-house fleet, local partner or third party."""
    labelled_df = with_labels(read_week_snapshot(spark, data_dir, week))
    return labelled_df.select(
        "package_id", "venture", "lm_3pl_name", "lm_node_name", "shipping_provider_name"
    )


def package_labels(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each package's courier, shipping category, payment type, destination city and seller type."""
    return with_labels(read_week_snapshot(spark, data_dir, week)).select(
        "package_id",
        "courier_name",
        "shipping_category",
        "payment_type",
        "destination_city",
        "seller_type",
    )


def status_history_first(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each unit's earliest local closing and cancellation times from the current tracking system."""
    closing_times_df = compute_closing_times(
        normalize_current_events(read_week_history(spark, data_dir, week))
    )
    return closing_times_df.withColumnRenamed("package_id", "unit_code").drop(
        "closed_source"
    )


def status_history_legacy_first(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each package's earliest local closing and cancellation times from the legacy tracking system."""
    events_df = normalize_legacy_events(
        filter_by_dump(LEGACY_STATUS_HISTORY_TABLE.read(spark, data_dir), week.dump)
    )
    return compute_closing_times(events_df).drop("closed_source")


def closed_time_precedence(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return one closing and one cancellation time per package, preferring the current system to the legacy one."""
    return compute_closing_times(
        read_week_events(spark, data_dir, week).filter(F.col("package_id").isNotNull())
    )


def terminal_status(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each package's terminal timestamp and the rule that determined it."""
    packages_df = with_terminal_time(
        read_week_snapshot(spark, data_dir, week),
        read_week_events(spark, data_dir, week),
    )
    return packages_df.select(
        "package_id", "lvl1_current_status", "rule_no", "terminal_status"
    )


def trade_crossborder_flag(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return each package's order line count and whether any line is cross-border."""
    return trade.compute_crossborder_flags(
        get_snapshot(TRADE_LINES_TABLE.read(spark, data_dir), week.snapshot_ds)
    )


def package_crossborder_join(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Join packages to their order line counts and flag origins that conflict with the order lines."""
    trade_lines_df = get_snapshot(
        TRADE_LINES_TABLE.read(spark, data_dir), week.snapshot_ds
    )
    return trade.flag_origin_conflicts(
        read_week_snapshot(spark, data_dir, week), trade_lines_df
    )

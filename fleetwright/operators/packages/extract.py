"""Build the weekly extract of packages that finished in a reporting week, with labels and local times."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import labels, statuses
from fleetwright.functions.arithmetic import all_of, any_of
from fleetwright.functions.clock import MINUTES_BEHIND_SERVER, timestamp_ntz_literal
from fleetwright.functions.rules import is_false_or_null, first_match
from fleetwright.operators.packages.histories import filter_by_dump
from fleetwright.operators.packages.snapshots import (
    LOCAL_TIME_COLUMNS,
    is_after_migration,
    get_snapshot,
    with_labels,
)
from fleetwright.operators.packages.terminal import with_terminal_time
from fleetwright.weeks import ReportingWeek

REPORTED_PACKAGE_TYPE = "Sales_order"

# Maps output columns to source columns. Downstream consumers depend on the output names and order.
EXTRACT_COLUMNS = {
    "venture": "venture",
    "courier_name": "courier_name",
    "current_lm_node_name": "current_lm_node_name",
    "shipping_type": "shipping_type",
    "Shipping_Catgegory": "shipping_category",
    "fulfillment_type": "fulfillment_type",
    "origin_type": "origin_type",
    "FMSP": "fm_3pl_name",
    "LMSP": "shipping_provider_name",
    "lvl1_current_status": "lvl1_current_status",
    "tracking_number": "tracking_number",
    "package_id": "package_id",
    "terminal_status": "terminal_status",
    "destination_city": "destination_city",
    "order_created_at": "created_date",
    "shipped_date": "shipped_date",
    "delivered_updated": "delivered_date",
    "delivery_failed_updated": "delivery_failed_updated",
    "seller_type": "seller_type",
    "Delivered_Packages": "is_delivered",
}


def get_eligibility_rules() -> dict[str, Column]:
    """Return the predicates a snapshot row must satisfy to be reported in any week, keyed by exclusion reason."""
    return {
        "pre_migration": is_after_migration(),
        "status": statuses.is_reportable(F.col("lvl1_current_status")),
        "package_type": F.col("package_type") == REPORTED_PACKAGE_TYPE,
        "seller": labels.seller_type(F.col("seller_name")) == labels.NORMAL_SELLER,
    }


def filter_eligible_packages(snapshot: DataFrame) -> DataFrame:
    """Return the rows that satisfy every rule from ``get_eligibility_rules``."""
    return snapshot.filter(all_of(get_eligibility_rules().values()))


def ends_in_week(week: ReportingWeek) -> Column:
    """Return whether the terminal time falls within ``week``.

    Both midnight boundaries are inclusive, so a package that ends exactly on one belongs to two weeks.
    """
    # Spark inlines the terminal time expression into each comparison; two make the generated code too large to JIT.
    half_week = (week.end - week.start) / 2
    midweek = timestamp_ntz_literal(week.start) + half_week
    return F.abs(F.col("terminal_status") - midweek) <= half_week


def weekly_extract(
    snapshots: DataFrame,
    events: DataFrame,
    week: ReportingWeek,
    known_after: ReportingWeek | None = None,
    minutes_behind: Mapping[str, int] = MINUTES_BEHIND_SERVER,
) -> DataFrame:
    """Return ``EXTRACT_COLUMNS`` for each eligible snapshot row whose terminal time falls within ``week``.

    Reads the snapshot and history dump for ``week``, or for the later week ``known_after`` if given.
    """
    source_week = known_after or week
    eligible_df = filter_eligible_packages(
        get_snapshot(snapshots, source_week.snapshot_ds)
    )
    # Add labels before the join because they are shorter than their source strings.
    candidates_df = with_labels(
        eligible_df.filter(_build_week_prefilter(week, minutes_behind))
    )
    finished_df = with_terminal_time(
        candidates_df, filter_by_dump(events, source_week.dump), minutes_behind
    ).filter(ends_in_week(week))
    is_delivered = (F.col("lvl1_current_status") == statuses.DELIVERED).cast("int")
    # Only normal sellers are eligible, so use a literal instead of matching seller names again.
    extract_df = finished_df.withColumns(
        {"is_delivered": is_delivered, "seller_type": F.lit(labels.NORMAL_SELLER)}
    )
    return extract_df.select(*EXTRACT_COLUMNS.values()).toDF(*EXTRACT_COLUMNS)


def build_dated_extract(
    snapshots: DataFrame, events: DataFrame, week: ReportingWeek
) -> DataFrame:
    """Build the weekly extract with a ``week_start`` column, so multiple weeks can be stored together."""
    return weekly_extract(snapshots, events, week).select(
        F.lit(week.start).alias("week_start"), "*"
    )


def compute_extract_funnel(
    snapshots: DataFrame, events: DataFrame, week: ReportingWeek
) -> DataFrame:
    """Count snapshot rows per venture and outcome: ``kept``, or the first extract rule that excludes them."""
    packages_df = with_terminal_time(
        get_snapshot(snapshots, week.snapshot_ds), filter_by_dump(events, week.dump)
    )
    terminal_time = F.col("terminal_status")
    outcome = first_match(
        [
            *(
                (is_false_or_null(condition), reason)
                for reason, condition in get_eligibility_rules().items()
            ),
            (terminal_time.isNull(), "no_terminal_time"),
            (terminal_time < timestamp_ntz_literal(week.start), "before_week"),
            (terminal_time > timestamp_ntz_literal(week.end), "after_week"),
        ],
        "kept",
    )
    return packages_df.groupBy("venture", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count")
    )


def find_restatements(
    snapshots: DataFrame,
    events: DataFrame,
    week: ReportingWeek,
    known_after: ReportingWeek,
) -> DataFrame:
    """Return the packages added, dropped or changed when ``week`` is rebuilt from a later week's sources."""
    versions = {"reported": week, "restated": known_after}
    reported_df, restated_df = (
        weekly_extract(snapshots, events, week, source_week).select(
            "package_id",
            F.col("terminal_status").alias(f"{version}_terminal"),
            F.col("Delivered_Packages").alias(f"{version}_delivered"),
        )
        for version, source_week in versions.items()
    )
    time_cols, flag_cols = (
        [f"{version}_{suffix}" for version in versions]
        for suffix in ("terminal", "delivered")
    )
    packages_df = (
        reported_df.unionByName(restated_df, allowMissingColumns=True)
        .groupBy("package_id")
        .agg(
            *(F.min(name).alias(name) for name in time_cols),
            *(F.max(name).alias(name) for name in flag_cols),
        )
    )
    change_type = first_match(
        [
            (F.col("reported_terminal").isNull(), "added"),
            (F.col("restated_terminal").isNull(), "dropped"),
            (
                any_of(F.col(old) != F.col(new) for old, new in (time_cols, flag_cols)),
                "changed",
            ),
        ]
    )
    diff_df = packages_df.select(
        "package_id", change_type.alias("difference"), *time_cols, *flag_cols
    )
    return diff_df.filter(F.col("difference").isNotNull())


def _build_week_prefilter(
    week: ReportingWeek, minutes_behind: Mapping[str, int]
) -> Column:
    """Build a predicate on stored columns that every package ending in ``week`` satisfies.

    A snapshot holds years of packages. Unless a package is closed, its terminal time is one of its snapshot
    timestamps, so this predicate, pushed down to the Parquet scan, filters out most rows before the join.
    """
    lower_bound = timestamp_ntz_literal(week.start) + timedelta(
        minutes=min(minutes_behind.values())
    )
    upper_bound = timestamp_ntz_literal(week.end) + timedelta(
        minutes=max(minutes_behind.values()), seconds=1
    )
    time_cols = (
        "delivered_date",
        "delivery_failed_updated",
        "back_to_shipper",
        "returned_to_shipper",
    )
    is_near_week = any_of(
        F.col(LOCAL_TIME_COLUMNS[name]).between(lower_bound, upper_bound)
        for name in time_cols
    )
    return is_near_week | F.col("lvl1_current_status").isin(*statuses.CLOSING)

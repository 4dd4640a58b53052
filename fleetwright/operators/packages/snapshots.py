"""Select and label daily package snapshots, and track status changes between them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import labels, statuses
from fleetwright.functions.clock import (
    MINUTES_BEHIND_SERVER,
    clock_offset_seconds,
    to_local_time,
)
from fleetwright.functions.rules import first_match

# Maps each local time column to its source column in server time.
LOCAL_TIME_COLUMNS = {
    "created_date": "order_creation_ts",
    "sort_date": "lvl2_in_success_in_sort_center_ts",
    "shipped_date": "lvl1_shipped_ts",
    "delivered_date": "lvl1_delivered_updated_ts",
    "delivery_failed_updated": "lvl1_delivery_failed_updated_ts",
    "returned_to_shipper": "lvl1_returned_to_shipper_updated_ts",
    "back_to_shipper": "lvl1_on_the_way_back_to_shipper_ts",
}

PACKAGE_STATE_SCHEMA = """
    package_id string, current_status string, first_ds string, last_ds string,
    status_since_ds string, changes bigint
"""


def get_snapshot(snapshots: DataFrame, ds: str) -> DataFrame:
    """Return one day's snapshot. If the table is partitioned by ``ds``, only that partition is read."""
    return snapshots.filter(F.col("ds") == ds)


def is_after_migration() -> Column:
    """Return whether the package was created after the system migration."""
    return F.col("is_pre_apollo") == 0


def finished_packages(snapshot: DataFrame) -> DataFrame:
    """Return the post-migration packages that have a delivery outcome."""
    return snapshot.filter(
        is_after_migration() & statuses.is_reportable(F.col("lvl1_current_status"))
    )


def with_local_times(
    snapshot: DataFrame, minutes_behind: Mapping[str, int] = MINUTES_BEHIND_SERVER
) -> DataFrame:
    """Add the seven ``LOCAL_TIME_COLUMNS``. Spark prunes any that are unused."""
    offset = clock_offset_seconds(F.col("venture"), minutes_behind)
    return snapshot.withColumns(
        {
            local_col: to_local_time(F.col(server_col), offset)
            for local_col, server_col in LOCAL_TIME_COLUMNS.items()
        }
    )


def with_labels(snapshot: DataFrame) -> DataFrame:
    """Add the reporting label columns, overwriting ``courier_name`` and ``payment_type``."""
    return snapshot.withColumns(
        {
            "courier_name": labels.courier_label(F.col("courier_name")),
            "shipping_category": labels.shipping_category(
                F.col("origin_type"), F.col("shipping_type")
            ),
            "payment_type": labels.payment_category(F.col("payment_type")),
            "destination_city": labels.destination_city(
                F.col("lvl3_destination_address_name")
            ),
            "seller_type": labels.seller_type(F.col("seller_name")),
            "shipping_provider_name": labels.shipping_provider(
                F.col("venture"), F.col("lm_3pl_name"), F.col("lm_node_name")
            ),
        }
    )


def count_status_changes(snapshots: DataFrame, old_ds: str, new_ds: str) -> DataFrame:
    """Count added, removed, changed and unchanged packages between two snapshots, by old and new status.

    If a package has multiple rows in a snapshot, its maximum status is used.
    """
    status = F.col("lvl1_current_status")
    is_old = F.col("ds") == old_ds
    is_new = F.col("ds") == new_ds
    packages_df = (
        snapshots.filter(is_old | is_new)
        .groupBy("package_id")
        .agg(
            F.bool_or(is_old).alias("in_old"),
            F.bool_or(is_new).alias("in_new"),
            F.max(F.when(is_old, status)).alias("old_status"),
            F.max(F.when(is_new, status)).alias("new_status"),
        )
    )
    change_type = first_match(
        [
            (~F.col("in_old"), "added"),
            (~F.col("in_new"), "removed"),
            (F.col("old_status").eqNullSafe(F.col("new_status")), "same"),
        ],
        "changed",
    )
    return packages_df.groupBy(
        change_type.alias("movement"), "old_status", "new_status"
    ).agg(F.count("*").alias("packages"))


def update_package_state(state: DataFrame, snapshots: DataFrame, ds: str) -> DataFrame:
    """Upsert the snapshot for ``ds`` into ``state``, returning rows with ``PACKAGE_STATE_SCHEMA``.

    ``ds`` must be newer than every snapshot in ``state``. Packages missing from the snapshot are unchanged.
    """
    incoming_df = (
        get_snapshot(snapshots, ds)
        .groupBy("package_id")
        .agg(F.max("lvl1_current_status").alias("status"))
    )
    joined_df = state.join(
        incoming_df.withColumn("ds", F.lit(ds)), "package_id", "full"
    )
    in_snapshot = F.col("ds").isNotNull()
    in_state = F.col("first_ds").isNotNull()
    has_changed = (
        in_snapshot & in_state & ~F.col("status").eqNullSafe(F.col("current_status"))
    )
    return joined_df.select(
        "package_id",
        F.when(in_snapshot, F.col("status"))
        .otherwise(F.col("current_status"))
        .alias("current_status"),
        F.coalesce("first_ds", "ds").alias("first_ds"),
        F.coalesce("ds", "last_ds").alias("last_ds"),
        F.when(in_state & ~has_changed, F.col("status_since_ds"))
        .otherwise(ds)
        .alias("status_since_ds"),
        (F.zeroifnull("changes") + has_changed.cast("long")).alias("changes"),
    )

"""Derive package-level cross-border flags and line counts from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.labels import CROSSBORDER
from fleetwright.operators.common.joins import lookup_join


def compute_crossborder_flags(order_lines: DataFrame) -> DataFrame:
    """Return ``origin_type`` (1 if any order line is cross-border) and ``item`` (line count) per package.

    Lines with a null package number are grouped into one row with an item count of 0.
    """
    is_crossborder = F.col("business_area").eqNullSafe(CROSSBORDER)
    return order_lines.groupBy("package_number").agg(
        F.bool_or(is_crossborder).cast("int").alias("origin_type"),
        F.count("package_number").alias("item"),
    )


def flag_origin_conflicts(snapshot: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each snapshot row's line count and flag cross-border mismatches with its order lines."""
    flags = compute_crossborder_flags(order_lines).select(
        F.col("package_number").alias("package_id"),
        F.col("item").alias("line_count"),
        F.col("origin_type").alias("trade_crossborder"),
    )
    packages = lookup_join(
        snapshot.select("package_id", "origin_type"), flags, ["package_id"], "left"
    )
    is_crossborder = F.col("origin_type").eqNullSafe(CROSSBORDER)
    return packages.withColumn(
        "conflict", is_crossborder != (F.col("trade_crossborder") == 1)
    )

"""Apply revisions to individual forecast hours. The latest issued revision wins, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import excess
from fleetwright.functions.rules import is_false_or_null
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    has_valid_slot,
    aggregate_by_hour,
    filter_valid_forecast,
)


def is_valid_revision() -> Column:
    """Check that a revision has a valid slot and that its orders are non-negative or null (a withdrawal)."""
    return has_valid_slot() & (F.coalesce("forecasted_orders", F.lit(0)) >= 0)


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct invalid revisions to quarantine."""
    return revisions.filter(is_false_or_null(is_valid_revision())).distinct()


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per slot, by ``issued_at`` then ``revision_id``. Supports streaming."""
    latest = F.max(F.struct("issued_at", "revision_id", "forecasted_orders"))
    latest_revisions = (
        revisions.filter(is_valid_revision())
        .groupBy(*SLOT_KEY)
        .agg(latest.alias("winner"))
    )
    return latest_revisions.select(*SLOT_KEY, "winner.*")


def apply_revisions(forecast: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the valid forecast and drop withdrawn slots. Revised rows carry a ``revision_id``."""
    latest_revisions = get_latest_revisions(revisions)
    unchanged = lookup_join(
        filter_valid_forecast(forecast), latest_revisions, SLOT_KEY, "left_anti"
    )
    upserts = latest_revisions.filter(F.col("forecasted_orders").isNotNull()).drop(
        "issued_at"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def summarize_revision_impact(forecast: DataFrame, revisions: DataFrame) -> DataFrame:
    """Summarize how the latest revisions change forecast orders, grouped by days of notice.

    ``added_share`` is the ratio of added orders to the original forecast for the same hours. When the notice
    is too short to replan, a buffer has to absorb the increase.
    """
    daily = (
        filter_valid_forecast(forecast)
        .groupBy(*DAY_KEY)
        .agg(aggregate_by_hour(F.sum, F.col("forecasted_orders")).alias("stated"))
    )
    original_orders = F.zeroifnull(F.get("stated", "forecast_hour"))
    revised_orders = F.zeroifnull("forecasted_orders")
    return (
        get_latest_revisions(revisions)
        .join(daily, list(DAY_KEY), "left")
        .groupBy(
            F.datediff("forecast_date", F.col("issued_at").cast("date")).alias(
                "notice_days"
            )
        )
        .agg(
            F.count("*").alias("revised_hours"),
            F.count_if(F.col("forecasted_orders").isNull()).alias("withdrawn_hours"),
            F.sum(original_orders).alias("orders_before"),
            F.sum(excess(revised_orders, original_orders)).alias("orders_added"),
            F.sum(excess(original_orders, revised_orders)).alias("orders_removed"),
        )
        .withColumn("added_share", F.try_divide("orders_added", "orders_before"))
    )


def split_into_arrival_batches(
    revisions: DataFrame, num_batches: int
) -> list[DataFrame]:
    """Split revisions into ``num_batches`` consecutive ranges of ``revision_id``, which follows arrival order."""
    min_id, max_id = revisions.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        revisions.filter(F.col("revision_id").between(start, stop - 1))
        for start, stop in zip(boundaries, boundaries[1:])
    ]

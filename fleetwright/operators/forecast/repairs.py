"""Repair the data quality issues that drop or double-count demand. ``checks`` only reports them.

Conflicts between rows are resolved by keeping the value that requires more riders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.text import normalize_name
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    aggregate_by_hour,
    get_productivity_targets,
    filter_valid_forecast,
)


def repair_inputs(
    forecast: DataFrame, utilization: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the forecast to one row per slot and the productivity table to one row per warehouse.

    Names that differ only in case and separators are merged under the lexicographically smallest spelling with
    a valid productivity. Each warehouse keeps its lowest productivity, and each hour its highest forecast.
    """
    normalized_name = normalize_name(F.col("warehouse")).alias("name")
    targets = (
        get_productivity_targets(utilization)
        .groupBy(normalized_name)
        .agg(
            F.min("warehouse").alias("warehouse"),
            F.min("city").alias("city"),
            F.min("productivity").alias("potenial_utilization"),
        )
    )
    daily = (
        filter_valid_forecast(forecast)
        .groupBy(*DAY_KEY)
        .agg(aggregate_by_hour(F.max, F.col("forecasted_orders")).alias("orders"))
    )
    canonicalized = lookup_join(
        daily.select(normalized_name, "forecast_date", "orders"), targets, ["name"]
    )
    hourly = (
        canonicalized.repartition(*DAY_KEY)
        .select(*DAY_KEY, F.posexplode("orders").alias("forecast_hour", "stated"))
        .filter(F.col("stated").isNotNull())
        .groupBy(*SLOT_KEY)
        .agg(F.max("stated").alias("forecasted_orders"))
    )
    return hourly, targets.drop("name")

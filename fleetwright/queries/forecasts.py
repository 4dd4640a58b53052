"""Planning input queries: rider requirements, data quality checks, sheet ingestion and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.common.percentiles import exact_percentiles
from fleetwright.operators.forecast import checks
from fleetwright.operators.forecast.names import suggest_names
from fleetwright.operators.forecast.revisions import (
    split_into_arrival_batches,
    summarize_revision_impact,
)
from fleetwright.operators.forecast.riders import (
    compute_rider_load,
    build_rider_pairs,
    riders_with_buffer,
)
from fleetwright.plans.revisions import StoredForecast
from fleetwright.plans.sheets import load_forecast_sheets, load_utilization_sheets
from fleetwright.sources.scratch import make_scratch_path
from fleetwright.sources.tables import (
    ORDER_FORECAST_TABLE,
    REVISIONS_TABLE,
    INPUT_SHEETS_TABLE,
    read_planning_inputs,
)


def riders_required(
    spark: SparkSession, data_dir: str, buffer: float = 0.9
) -> DataFrame:
    """Compute the riders required per forecast hour, with and without a safety buffer."""
    return build_rider_pairs(*read_planning_inputs(spark, data_dir)).withColumn(
        "riders_buffered", riders_with_buffer(buffer)
    )


def approx_rider_need_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50 and p95 of per-warehouse rider demand by city and hour, for sizing new sites.

    Rider counts are small integers, so a frequency count is exact and cheaper than a quantile sketch.
    """
    rider_load = compute_rider_load(
        *read_planning_inputs(spark, data_dir), by_city=True
    )
    percentiles = {"p50_riders": 50, "p95_riders": 95}
    demand_stats = exact_percentiles(
        rider_load,
        ["city", "forecast_hour"],
        F.col("riders"),
        percentiles,
        F.col("copies"),
    )
    return demand_stats.withColumnRenamed("size", "observations").drop("mean")


def planning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that there is exactly one valid forecast row per warehouse, date and hour."""
    return checks.planning_grid(ORDER_FORECAST_TABLE.read(spark, data_dir))


def forecast_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the forecast to one row per hour, filling missing hours with zero orders."""
    return checks.densify(ORDER_FORECAST_TABLE.read(spark, data_dir))


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouses that would be dropped or duplicated when joining the forecast to utilization."""
    return checks.find_join_mismatches(*read_planning_inputs(spark, data_dir))


def warehouse_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match in the utilization table for each misspelled forecast warehouse name."""
    return suggest_names(*read_planning_inputs(spark, data_dir))


def forecast_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the forecast sheets and return every stored row, flagged as accepted or quarantined."""
    load_result = load_forecast_sheets(
        INPUT_SHEETS_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "sheets"),
    )
    quarantined = load_result.quarantined.select(
        load_result.accepted.columns
    ).withColumn("accepted", F.lit(False))
    return load_result.accepted.withColumn("accepted", F.lit(True)).unionByName(
        quarantined
    )


def utilization_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the utilization sheets and return each warehouse's latest valid productivity target."""
    sheets = INPUT_SHEETS_TABLE.read(spark, data_dir)
    return load_utilization_sheets(
        sheets, output_dir or make_scratch_path(spark, "sheets")
    ).accepted


def forecast_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the forecast, upsert revision batches in arrival order and return the result."""
    stored_forecast = StoredForecast(
        spark, output_dir or make_scratch_path(spark, "forecast")
    )
    stored_forecast.load(ORDER_FORECAST_TABLE.read(spark, data_dir))
    for batch in split_into_arrival_batches(
        REVISIONS_TABLE.read(spark, data_dir), batches
    ):
        stored_forecast.apply(batch)
    return stored_forecast.read()


def revision_notice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders added and removed by revisions per notice period, to calibrate the safety buffer."""
    return summarize_revision_impact(
        ORDER_FORECAST_TABLE.read(spark, data_dir),
        REVISIONS_TABLE.read(spark, data_dir),
    )

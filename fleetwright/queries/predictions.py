"""Run the ML models on a data directory. Predictions include held-out actuals where available."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.models.deliveries import (
    STALE_AFTER_DAYS,
    predict_delivery_hours,
    score_failure_risk,
)
from fleetwright.models.demand import predict_demand
from fleetwright.models.outcomes import compute_delivery_probabilities
from fleetwright.models.profiles import cluster_profiles, build_day_profiles
from fleetwright.operators.forecast.riders import SLOT_KEY, compute_rider_load
from fleetwright.operators.staffing.coverage import backtest
from fleetwright.operators.staffing.demand import compute_hourly_needs
from fleetwright.queries.defaults import BACK_TO_BACK, WEEK
from fleetwright.queries.deliveries import status_transitions
from fleetwright.shifts import Skeleton
from fleetwright.sources.tables import (
    ORDER_FORECAST_TABLE,
    SNAPSHOTS_TABLE,
    read_planning_inputs,
)
from fleetwright.weeks import ReportingWeek

TRAINING_END_DATE = date(2024, 1, 21)


def demand_forecast_model(
    spark: SparkSession, data_dir: str, learn_through: date = TRAINING_END_DATE
) -> DataFrame:
    """Extend each warehouse's forecast by one week using its hourly and weekly seasonality."""
    return predict_demand(ORDER_FORECAST_TABLE.read(spark, data_dir), learn_through)


def demand_model_backtest(
    spark: SparkSession,
    data_dir: str,
    learn_through: date = TRAINING_END_DATE,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Compare riders and shortfall when staffing the next week from predicted versus held-out demand."""
    forecast, utilization = read_planning_inputs(spark, data_dir)
    rounded_orders = F.round("predicted_orders").cast("long").alias("forecasted_orders")
    predictions = predict_demand(forecast, learn_through).select(
        *SLOT_KEY, rounded_orders
    )
    holdout = forecast.filter(F.col("forecast_date") > learn_through)
    predicted_needs, actual_needs = (
        compute_hourly_needs(compute_rider_load(df, utilization), skeleton.hours)
        for df in (predictions, holdout)
    )
    return backtest(predicted_needs, actual_needs, skeleton)


def warehouse_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster warehouses by intraday demand profile so that each cluster can share one skeleton."""
    return cluster_profiles(
        build_day_profiles(ORDER_FORECAST_TABLE.read(spark, data_dir)), clusters
    )


def delivery_failure_model(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK.previous
) -> DataFrame:
    """Score the delivery failure risk of each package in transit at the end of ``week``."""
    return score_failure_risk(SNAPSHOTS_TABLE.read(spark, data_dir), week)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    week: ReportingWeek = WEEK.previous,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Predict the order-to-delivery time of each package still undelivered at the end of ``week``."""
    return predict_delivery_hours(
        SNAPSHOTS_TABLE.read(spark, data_dir), week, stale_after_days
    )


def status_outcome_probabilities(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Estimate the probability of eventual delivery for each status from observed status transitions."""
    return compute_delivery_probabilities(status_transitions(spark, data_dir, week))

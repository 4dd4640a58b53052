"""Extrapolate each warehouse's forecast from its hour-of-day and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    aggregate_by_hour,
    filter_valid_forecast,
)
from fleetwright.shifts import HOURS_PER_DAY

# Additive smoothing: a pseudo-count of orders that shrinks each weekday factor towards 1.
PRIOR_ORDERS = 50.0


def predict_demand(
    forecast: DataFrame, train_end_date: date, horizon_days: int = 7
) -> DataFrame:
    """Predict hourly orders for the days after ``train_end_date``, with the held-out value where available.

    A prediction is the warehouse's baseline (mean orders for that hour) times its weekday factor: the
    weekday's orders divided by the baseline for the same hours. Missing hours therefore bias neither term.
    """
    daily = (
        filter_valid_forecast(forecast)
        .groupBy(*DAY_KEY)
        .agg(aggregate_by_hour(F.avg, F.col("forecasted_orders")).alias("orders"))
    )
    seasonality = _fit_seasonality(
        daily.filter(F.col("forecast_date") <= train_end_date)
    )
    dates = [
        train_end_date + timedelta(days=offset) for offset in range(1, horizon_days + 1)
    ]
    held_out = daily.filter(F.col("forecast_date").between(dates[0], dates[-1]))
    factor = F.coalesce(
        F.try_element_at("factors", F.weekday("forecast_date")), F.lit(1.0)
    )
    return (
        seasonality.withColumn("forecast_date", F.explode(F.lit(dates)))
        .withColumn("factor", factor)
        .join(held_out, list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            "orders",
            "factor",
            F.posexplode("usual").alias("forecast_hour", "usual"),
        )
        .select(
            *SLOT_KEY,
            F.get("orders", "forecast_hour").alias("held_out_orders"),
            (F.col("usual") * F.col("factor")).alias("predicted_orders"),
        )
    )


def _fit_seasonality(daily: DataFrame) -> DataFrame:
    """Return each warehouse's hourly baseline (``usual``) and weekday-to-factor map (``factors``).

    Each window partition has one row per date, so its size is bounded by the date range.
    """
    orders = F.col("orders")
    warehouse_window = Window.partitionBy("warehouse")
    baseline = F.array(
        *(
            F.zeroifnull(F.avg(orders[hour]).over(warehouse_window))
            for hour in range(HOURS_PER_DAY)
        )
    )
    expected = F.zip_with(
        orders, "usual", lambda observed, mean: F.when(observed.isNotNull(), mean)
    )
    factor = (_total_orders(orders) + PRIOR_ORDERS) / (
        _total_orders(expected) + PRIOR_ORDERS
    )
    return (
        daily.withColumn("usual", baseline)
        .groupBy("warehouse", F.weekday("forecast_date").alias("weekday"), "usual")
        .agg(factor.alias("factor"))
        .groupBy("warehouse", "usual")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            )
        )
    )


def _total_orders(hourly_orders: Column) -> Column:
    """Return an aggregate expression that sums the non-null hourly orders across all days."""
    return F.sum(
        F.aggregate(
            hourly_orders, F.lit(0.0), lambda acc, orders: F.coalesce(acc + orders, acc)
        )
    )

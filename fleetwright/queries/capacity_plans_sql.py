"""DuckDB SQL reference queries for ``capacity_plans``."""

from fleetwright.queries.allocation_sql import (
    BACK_TO_BACK,
    Shifts,
    build_capacity_changes_sql,
    build_min_cost_plans_sql,
    build_shift_totals_sql,
)
from fleetwright.queries.forecasts_sql import (
    FORECAST_SHEET_LINES,
    LATEST_SHEET_PRODUCTIVITY,
    PAIRS,
    REVISED_FORECAST,
    build_pairs_sql,
)


def _build_summary_sql(plans_sql: str) -> str:
    return f'SELECT * EXCLUDE (headcount) RENAME (warehouse AS EW, forecast_date AS "Date") FROM ({plans_sql})'


def _build_disjoint_summary_sql(shifts: Shifts) -> str:
    capacities_sql = ", ".join(
        f"CASE WHEN bool_and(capacity <= peak) THEN max(capacity) FILTER (start_hour = {start}) END"
        f" AS capacity_shift_{start}_{end}"
        for start, end in shifts
    )
    return f"""
        SELECT warehouse AS EW, forecast_date AS "Date", {capacities_sql}
        FROM ({build_shift_totals_sql(shifts)}) GROUP BY warehouse, forecast_date
    """


RELAY_SUMMARY = _build_summary_sql(
    build_min_cost_plans_sql([(6, 13), (12, 19), (16, 23)])
)

ALL_DAY_SUMMARY = _build_disjoint_summary_sql([(0, 7), (8, 15), (16, 23)])

PLAN_DETAILS = f"""
    SELECT "Hour", "Date", EW AS Warehouse, forecasted_orders AS ForecastedOrders, p.riders AS Riders,
           CASE WHEN "Hour" BETWEEN 8 AND 15 THEN h.capacity_shift_8_15 END AS capacity_shift_8_15,
           CASE WHEN "Hour" >= 16 THEN h.capacity_shift_16_23 END AS capacity_shift_16_23
    FROM (SELECT *, unnest(range(24))::INT AS "Hour" FROM ({_build_disjoint_summary_sql(BACK_TO_BACK)})) h
    LEFT JOIN ({PAIRS}) p ON p.warehouse = EW AND forecast_date = "Date" AND forecast_hour = "Hour"
    WHERE p.riders IS NOT NULL OR "Hour" >= 8
"""

EXPORTED_DETAILS = f"""
    SELECT * REPLACE (nullif(Warehouse, '') AS Warehouse), "Date"::VARCHAR AS export_name FROM ({PLAN_DETAILS})
"""

_SHEET_FORECAST = f"""
    SELECT * FROM ({FORECAST_SHEET_LINES}) WHERE accepted
    QUALIFY sheet_id = max(sheet_id) OVER (PARTITION BY warehouse, forecast_date)
"""

SHEET_SUMMARY = _build_summary_sql(
    build_min_cost_plans_sql(
        [(8, 15), (12, 19)], build_pairs_sql(_SHEET_FORECAST, LATEST_SHEET_PRODUCTIVITY)
    )
)

REPLANNED_SHIFTS = build_capacity_changes_sql(build_pairs_sql(REVISED_FORECAST))

"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from fleetwright.queries.allocation_sql import build_shift_totals_sql
from fleetwright.queries.coverage_sql import BACK_TO_BACK, HOURLY_COVERAGE
from fleetwright.queries.forecasts_sql import VALID_TARGETS, LATEST_REVISIONS
from fleetwright.queries.weekly_extract_sql import (
    CLOSINGS,
    WEEKLY_EXTRACT,
    to_local_time_sql,
)

FINAL_ACTIONS = f"'delivered', 'returned_to_shipper', 'package_cancelled', {CLOSINGS}"

SHIFT_CAPACITY = f"""
    SELECT warehouse, forecast_date, start_hour, demand, hours_present, capacity
    FROM ({build_shift_totals_sql(BACK_TO_BACK)}) WHERE hours_present > 0
"""

REVISION_SHORTFALLS = f"""
    SELECT revised.*, coalesce(plan.supply, 0) AS supply
    FROM (
        SELECT warehouse, forecast_date, forecast_hour, revision_id,
               sum(ceil(forecasted_orders / productivity))::BIGINT AS need
        FROM ({LATEST_REVISIONS}) JOIN ({VALID_TARGETS}) USING (warehouse)
        WHERE forecast_hour >= 8 GROUP BY ALL
    ) revised
    LEFT JOIN ({HOURLY_COVERAGE}) plan USING (warehouse, forecast_date, forecast_hour)
    WHERE revised.need > coalesce(plan.supply, 0)
"""

CLOSED_PACKAGES = f"""
    SELECT DISTINCT package_id, lvl1_current_status, terminal_status
    FROM ({WEEKLY_EXTRACT}) WHERE lvl1_current_status IN ({CLOSINGS})
"""

HOURLY_OUTCOMES = f"""
    SELECT venture, date_trunc('hour', {to_local_time_sql("create_at")}) AS hour_start,
           count(*) FILTER (action = 'delivered') AS delivered, count(*) - delivered AS failed,
           delivered / count(*) AS success_rate
    FROM (SELECT DISTINCT unit_code, venture, action, create_at FROM status_history)
    WHERE unit_code IS NOT NULL AND action IN ('delivered', 'delivery_failed') AND hour_start IS NOT NULL
    GROUP BY venture, hour_start
"""

STALLS = f"""
    WITH moments AS (
        SELECT unit_code, create_at AS silent_since, bool_or(action IN ({FINAL_ACTIONS})) AS finishes
        FROM status_history WHERE unit_code IS NOT NULL AND create_at < '2024-01-22 04:00:00' GROUP BY ALL
    )
    SELECT unit_code, silent_since, lead(silent_since) OVER (PARTITION BY unit_code ORDER BY silent_since) AS resumed_at
    FROM moments
    QUALIFY coalesce(silent_since < min(silent_since) FILTER (finishes) OVER (PARTITION BY unit_code), true)
        AND coalesce(resumed_at, '2024-01-22 04:00:00') > silent_since + INTERVAL 72 HOUR
"""

TRANSIT_TIMES = """
    SELECT unit_code, shipped_at,
           min(create_at) FILTER (action = 'delivered' AND create_at >= shipped_at) AS delivered_at,
           (epoch_us(delivered_at) - epoch_us(shipped_at)) // 1000000 AS transit_seconds
    FROM (
        SELECT *, min(create_at) FILTER (action = 'shipped') OVER (PARTITION BY unit_code) AS shipped_at
        FROM status_history
    )
    WHERE unit_code IS NOT NULL AND shipped_at IS NOT NULL
    GROUP BY unit_code, shipped_at
"""

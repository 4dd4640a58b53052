"""DuckDB SQL equivalents of the ``coverage`` queries."""

from fleetwright.queries.allocation_sql import (
    BACK_TO_BACK,
    Shifts,
    build_shift_totals_sql,
)
from fleetwright.queries.forecasts_sql import PAIRS

HOURLY_NEEDS = f"""
    SELECT warehouse, forecast_date, forecast_hour, coalesce(sum(riders), 0)::BIGINT AS need
    FROM (
        SELECT *, unnest(range(24))::INT AS forecast_hour
        FROM (SELECT DISTINCT warehouse, forecast_date FROM ({PAIRS}))
    )
    LEFT JOIN ({PAIRS}) USING (warehouse, forecast_date, forecast_hour)
    GROUP BY ALL
"""

WAREHOUSE_CITIES = f"SELECT warehouse, min(city) AS city FROM ({PAIRS}) GROUP BY ALL"


def _build_coverage_sql(shifts: Shifts) -> str:
    return f"""
        SELECT n.warehouse, n.forecast_date, forecast_hour, capacity IS NOT NULL AS in_shift, need,
               coalesce(capacity, 0) AS supply,
               greatest(need - supply, 0) AS shortfall, greatest(supply - need, 0) AS idle
        FROM ({HOURLY_NEEDS}) n
        LEFT JOIN ({build_shift_totals_sql(shifts)}) s
          ON s.warehouse = n.warehouse AND s.forecast_date = n.forecast_date
         AND forecast_hour BETWEEN start_hour AND end_hour
    """


def _build_buffered_days_sql(percents_sql: str) -> str:
    """Build SQL for scheduled riders and shortfall per warehouse, date and buffer, with two back-to-back shifts."""
    return f"""
        WITH plans AS (
            SELECT warehouse, forecast_date, buffer_percent,
                   ceil(coalesce(sum(buffered) FILTER (forecast_hour BETWEEN 8 AND 15), 0) / 8)::BIGINT AS early,
                   ceil(coalesce(sum(buffered) FILTER (forecast_hour >= 16), 0) / 8)::BIGINT AS late
            FROM (
                SELECT *, ceil((forecasted_orders / productivity) / (buffer_percent / 100)) AS buffered
                FROM (SELECT *, unnest({percents_sql})::INT AS buffer_percent FROM ({PAIRS}))
            )
            GROUP BY ALL
        )
        SELECT warehouse, forecast_date, buffer_percent, early + late AS rider_shifts,
               count(*) FILTER (gap > 0) AS short_hours, sum(greatest(gap, 0)) AS shortfall
        FROM (
            SELECT *, need - CASE WHEN forecast_hour < 16 THEN early ELSE late END AS gap
            FROM plans JOIN ({HOURLY_NEEDS}) USING (warehouse, forecast_date) WHERE forecast_hour >= 8
        )
        GROUP BY ALL
    """


HOURLY_COVERAGE = _build_coverage_sql(BACK_TO_BACK)

UNDERSUPPLY_INTERVALS = f"""
    WITH short AS (
        SELECT warehouse, forecast_date + to_hours(forecast_hour) AS moment, shortfall AS gap
        FROM ({_build_coverage_sql([(0, 7), (8, 15), (16, 23)])}) WHERE shortfall > 0
    ),
    marked AS (
        SELECT *, lag(moment) OVER (PARTITION BY warehouse ORDER BY moment)
                  IS DISTINCT FROM moment - INTERVAL 1 HOUR AS begins
        FROM short
    )
    SELECT warehouse, began::DATE AS start_date, hour(began)::INT AS start_hour,
           count(*) AS short_hours, sum(gap)::BIGINT AS shortfall, max(gap) AS peak_shortfall
    FROM (SELECT *, max(moment) FILTER (begins) OVER (PARTITION BY warehouse ORDER BY moment) AS began FROM marked)
    GROUP BY warehouse, began
"""

CITY_CAPACITY_ROLLUP = f"""
    SELECT CASE grouping(city, forecast_date) WHEN 0 THEN 'city_date' WHEN 1 THEN 'city'
                WHEN 2 THEN 'date' ELSE 'all' END AS level,
           city, forecast_date, count(DISTINCT warehouse) AS warehouses,
           sum(capacity)::BIGINT AS rider_shifts, sum(s.demand)::BIGINT AS demand,
           sum(s.demand) / nullif(8 * sum(capacity), 0) AS utilization
    FROM ({build_shift_totals_sql(BACK_TO_BACK)}) s JOIN ({WAREHOUSE_CITIES}) USING (warehouse)
    GROUP BY CUBE (city, forecast_date) HAVING count(*) > 0
"""

BUFFER_SCENARIOS = f"""
    SELECT warehouse, buffer_percent, sum(rider_shifts)::BIGINT AS rider_shifts,
           sum(short_hours)::BIGINT AS short_hours, sum(shortfall)::BIGINT AS shortfall
    FROM ({_build_buffered_days_sql("[100, 95, 90, 80, 70]")}) GROUP BY ALL
"""

MAX_SAFE_BUFFER_PERCENTS = f"""
    SELECT warehouse, forecast_date,
           max(d.buffer_percent) FILTER (short_hours = 0) AS buffer_percent,
           arg_max(d.rider_shifts, d.buffer_percent) FILTER (short_hours = 0) AS rider_shifts
    FROM ({_build_buffered_days_sql("range(1, 101)")}) d GROUP BY ALL
"""

PEAK_STAFFING = f"""
    SELECT warehouse, forecast_date, CASE WHEN forecast_hour < 16 THEN 8 ELSE 16 END AS start_hour,
           max(need) AS capacity, first(forecast_hour ORDER BY need DESC, forecast_hour) AS peak_hour,
           ceil(sum(need) / 8)::BIGINT AS total_rule_capacity, capacity - total_rule_capacity AS extra_riders
    FROM ({HOURLY_NEEDS}) WHERE forecast_hour >= 8
    GROUP BY warehouse, forecast_date, start_hour
"""

CHEAPEST_HANDOVERS = f"""
    WITH staffed AS (
        SELECT warehouse, forecast_date, second_start, third_start,
               (forecast_hour >= second_start)::INT + (forecast_hour >= third_start)::INT AS shift,
               max(need) * count(*) AS paid
        FROM (
            SELECT *, unnest(range(second_start + 4, second_start + 10))::INT AS third_start
            FROM (SELECT *, unnest(range(10, 16))::INT AS second_start FROM ({HOURLY_NEEDS}))
        )
        WHERE forecast_hour >= 6 AND 24 - third_start BETWEEN 4 AND 9
        GROUP BY ALL
    )
    SELECT *, max(paid_hours) FILTER (second_start = 12 AND third_start = 18)
              OVER (PARTITION BY warehouse) AS even_paid_hours
    FROM (SELECT warehouse, second_start, third_start, sum(paid)::BIGINT AS paid_hours FROM staffed GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY warehouse ORDER BY paid_hours, second_start, third_start) = 1
"""

# Simulate the queue hour by hour, then explode to one row per rider-hour to compute wait times.
QUEUE_WAITS = f"""
    WITH RECURSIVE hours AS MATERIALIZED (
        SELECT warehouse, forecast_date, need, supply,
               (forecast_date - DATE '1970-01-01') * 24 + forecast_hour AS hour,
               row_number() OVER (PARTITION BY warehouse ORDER BY forecast_date, forecast_hour) AS step
        FROM ({_build_coverage_sql([(0, 7), (8, 15), (16, 23)])})
    ),
    queue AS (
        SELECT DISTINCT warehouse, 0::BIGINT AS step, 0::BIGINT AS joined, 0::BIGINT AS done, 0::BIGINT AS earlier
        FROM hours
        UNION ALL
        SELECT h.warehouse, h.step, joined + need, least(joined + need, done + supply), done
        FROM queue q JOIN hours h ON h.warehouse = q.warehouse AND h.step = q.step + 1
    ),
    states AS MATERIALIZED (SELECT * FROM hours JOIN queue USING (warehouse, step)),
    waits AS (
        SELECT warehouse, forecast_date, unit, served_at - hour AS wait
        FROM (SELECT warehouse, forecast_date, hour, unnest(range(joined - need, joined)) AS unit FROM states)
        LEFT JOIN (SELECT warehouse, hour AS served_at, unnest(range(earlier, done)) AS unit FROM states)
        USING (warehouse, unit)
    )
    SELECT warehouse, forecast_date, count(unit) AS need, count(*) FILTER (wait = 0) AS on_time,
           count(*) FILTER (wait > 0) AS late, count(unit) - count(wait) AS unserved,
           coalesce(sum(wait), 0)::BIGINT AS wait_hours, coalesce(max(wait), 0) AS longest_wait,
           any_value(backlog) AS backlog
    FROM (SELECT warehouse, forecast_date, arg_max(joined - done, step) AS backlog FROM states GROUP BY ALL)
    LEFT JOIN waits USING (warehouse, forecast_date)
    GROUP BY ALL
"""


def _build_ranked_riders_sql(count_column: str) -> str:
    """Build SQL that returns one row per idle or missing rider, ranked within each city, date and hour."""
    return f"""
        SELECT city, forecast_date, forecast_hour, warehouse, shortfall, row_number() OVER (
            PARTITION BY city, forecast_date, forecast_hour ORDER BY {count_column} DESC, warehouse
        ) AS place
        FROM (SELECT *, unnest(range({count_column})) FROM ({_build_coverage_sql(BACK_TO_BACK)}) WHERE in_shift)
        JOIN ({WAREHOUSE_CITIES}) USING (warehouse)
    """


RIDER_TRANSFERS = f"""
    SELECT city, forecast_date, forecast_hour, i.warehouse AS from_warehouse, m.warehouse AS to_warehouse,
           count(*) AS riders,
           (m.shortfall - sum(count(*)) OVER (PARTITION BY forecast_date, forecast_hour, m.warehouse))::BIGINT
               AS still_short
    FROM ({_build_ranked_riders_sql("idle")}) i
    JOIN ({_build_ranked_riders_sql("shortfall")}) m USING (city, forecast_date, forecast_hour, place)
    GROUP BY city, forecast_date, forecast_hour, i.warehouse, m.warehouse, m.shortfall
"""

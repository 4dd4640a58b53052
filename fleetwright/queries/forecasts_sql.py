"""DuckDB SQL equivalents of the ``forecasts`` queries."""

VALID_FORECAST = """
    SELECT warehouse, forecast_date, forecast_hour, forecasted_orders
    FROM order_forecast
    WHERE warehouse IS NOT NULL AND forecast_date IS NOT NULL
      AND forecast_hour BETWEEN 0 AND 23 AND forecasted_orders >= 0
"""

VALID_TARGETS = """
    SELECT warehouse, city, potenial_utilization AS productivity
    FROM warehouse_utilization
    WHERE isfinite(potenial_utilization) AND potenial_utilization > 0
"""


def build_pairs_sql(forecast_sql: str, targets_sql: str = VALID_TARGETS) -> str:
    """Build SQL that joins each forecast row to every productivity target of its warehouse and adds rider demand."""
    return f"""
        SELECT warehouse, forecast_date, forecast_hour, forecasted_orders, city, productivity,
               ceil(forecasted_orders / productivity)::BIGINT AS riders
        FROM ({forecast_sql}) JOIN ({targets_sql}) USING (warehouse)
    """


PAIRS = build_pairs_sql(VALID_FORECAST)

RIDERS_REQUIRED = f"""
    SELECT *, ceil((forecasted_orders / productivity) / 0.9::DOUBLE)::BIGINT AS riders_buffered
    FROM ({PAIRS})
"""

RIDER_NEED_QUANTILES = f"""
    SELECT city, forecast_hour, count(*) AS observations,
           min(riders) FILTER (100 * place >= 50 * size) AS p50_riders,
           min(riders) FILTER (100 * place >= 95 * size) AS p95_riders
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, forecast_hour ORDER BY riders) AS place,
               count(*) OVER (PARTITION BY city, forecast_hour) AS size
        FROM ({PAIRS})
    )
    GROUP BY ALL
"""

PLANNING_GRID = """
    WITH named AS (SELECT * FROM order_forecast WHERE warehouse IS NOT NULL AND forecast_date IS NOT NULL),
    hours AS (
        SELECT warehouse, forecast_date, forecast_hour, count(*) AS n,
               count(*) FILTER (forecast_hour BETWEEN 0 AND 23 AND forecasted_orders >= 0) AS sound
        FROM named GROUP BY ALL
    )
    SELECT warehouse, forecast_date,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           24 - count(*) FILTER (forecast_hour BETWEEN 0 AND 23) AS missing_hours,
           count(*) FILTER (forecast_hour BETWEEN 0 AND 23 AND n > 1) AS repeated_hours,
           coalesce(sum(n - sound), 0)::BIGINT AS bad_rows,
           missing_hours + repeated_hours + bad_rows = 0 AS complete
    FROM (
        SELECT warehouse, unnest((SELECT list(DISTINCT forecast_date) FROM named)) AS forecast_date
        FROM (SELECT DISTINCT warehouse FROM named)
    )
    LEFT JOIN hours USING (warehouse, forecast_date)
    GROUP BY warehouse, forecast_date
"""

DENSE_FORECAST = f"""
    SELECT warehouse, forecast_date, forecast_hour,
           coalesce(sum(stated.forecasted_orders), 0)::BIGINT AS forecasted_orders,
           count(stated.forecasted_orders) = 0 AS was_missing
    FROM (
        SELECT *, unnest(range(24))::INT AS forecast_hour
        FROM (SELECT DISTINCT warehouse, forecast_date FROM order_forecast)
        WHERE warehouse IS NOT NULL AND forecast_date IS NOT NULL
    )
    LEFT JOIN ({VALID_FORECAST}) stated USING (warehouse, forecast_date, forecast_hour)
    GROUP BY warehouse, forecast_date, forecast_hour
"""

JOIN_LOSSES = """
    WITH f AS (
        SELECT warehouse, count(*) AS n, sum(forecasted_orders) FILTER (forecasted_orders > 0) AS orders
        FROM order_forecast GROUP BY ALL
    ),
    u AS (
        SELECT warehouse, count(*) AS n,
               count(*) FILTER (isfinite(potenial_utilization) AND potenial_utilization > 0) AS usable
        FROM warehouse_utilization GROUP BY ALL
    )
    SELECT coalesce(f.warehouse, u.warehouse) AS warehouse,
           CASE WHEN coalesce(f.warehouse, u.warehouse) IS NULL THEN 'no_name'
                WHEN f.n IS NULL THEN 'no_forecast'
                WHEN u.n IS NULL THEN 'no_utilization'
                WHEN usable = 0 THEN 'bad_productivity'
                WHEN usable > 1 THEN 'repeated_utilization' END AS problem,
           coalesce(f.n, 0) AS forecast_rows, coalesce(u.n, 0) AS utilization_rows,
           coalesce(orders, 0)::BIGINT AS affected_orders
    FROM f FULL JOIN u ON f.warehouse IS NOT DISTINCT FROM u.warehouse
    WHERE problem IS NOT NULL
"""


def _build_sheet_lines_sql(sheet_kind: str) -> str:
    return f"""
        SELECT sheet_id, line_no::INT AS line_no, header, string_split(line, chr(9)) AS cells
        FROM (
            SELECT sheet_id, string_split(lines[1], chr(9)) AS header,
                   unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT sheet_id, string_split(replace(sheet_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
                FROM input_sheets WHERE sheet_kind = '{sheet_kind}'
            )
        )
        WHERE line_no > 1 AND line <> ''
    """


def _build_cell_lookup_sql(*header_aliases: str) -> str:
    positions = ", ".join(
        f"list_position(header, '{alias}')" for alias in header_aliases
    )
    return f"cells[least({positions})]"


FORECAST_SHEET_LINES = f"""
    SELECT sheet_id, line_no,
           CASE WHEN trim(name, ' ') <> '' THEN name END AS warehouse,
           CASE WHEN day SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND day >= '0001'
                THEN try_cast(day AS DATE) END AS forecast_date,
           CASE WHEN hour SIMILAR TO '[0-9]{{1,2}}' AND try_cast(hour AS INT) <= 23
                THEN try_cast(hour AS INT) END AS forecast_hour,
           CASE WHEN orders SIMILAR TO '[0-9]{{1,9}}' THEN try_cast(orders AS BIGINT) END AS forecasted_orders,
           warehouse IS NOT NULL AND forecast_date IS NOT NULL
               AND forecast_hour IS NOT NULL AND forecasted_orders IS NOT NULL AS accepted
    FROM (
        SELECT sheet_id, line_no, {_build_cell_lookup_sql("Warehouse")} AS name,
               trim({_build_cell_lookup_sql("Date")}, ' ') AS day, trim({_build_cell_lookup_sql("Hour")}, ' ') AS hour,
               trim({_build_cell_lookup_sql("ForecastedOrders", "forecasted_orders")}, ' ') AS orders
        FROM ({_build_sheet_lines_sql("forecast")})
    )
"""

LATEST_SHEET_PRODUCTIVITY = f"""
    SELECT warehouse, CASE WHEN trim(town, ' ') <> '' THEN town END AS city,
           try_cast(target AS DOUBLE) AS productivity, sheet_id, line_no
    FROM (
        SELECT sheet_id, line_no, {_build_cell_lookup_sql("Warehouse", "warehouse")} AS warehouse,
               {_build_cell_lookup_sql("City", "city")} AS town,
               trim({_build_cell_lookup_sql("PotentialUtilization", "potenial_utilization")}, ' ') AS target
        FROM ({_build_sheet_lines_sql("utilization")})
    )
    WHERE trim(warehouse, ' ') <> '' AND target SIMILAR TO '[0-9]{{1,9}}([.][0-9]{{1,9}})?' AND productivity > 0
    QUALIFY row_number() OVER (PARTITION BY warehouse ORDER BY sheet_id DESC, line_no DESC) = 1
"""

LATEST_REVISIONS = """
    SELECT warehouse, forecast_date, forecast_hour, forecasted_orders, revision_id, issued_at
    FROM forecast_revisions
    WHERE warehouse IS NOT NULL AND forecast_date IS NOT NULL AND forecast_hour BETWEEN 0 AND 23
      AND (forecasted_orders IS NULL OR forecasted_orders >= 0)
    QUALIFY row_number() OVER (
        PARTITION BY warehouse, forecast_date, forecast_hour ORDER BY issued_at DESC, revision_id DESC
    ) = 1
"""

REVISED_FORECAST = f"""
    SELECT *, NULL::BIGINT AS revision_id
    FROM ({VALID_FORECAST}) ANTI JOIN ({LATEST_REVISIONS}) USING (warehouse, forecast_date, forecast_hour)
    UNION ALL
    SELECT * EXCLUDE (issued_at) FROM ({LATEST_REVISIONS}) WHERE forecasted_orders IS NOT NULL
"""

REVISION_SIZES = f"""
    WITH hours AS (
        SELECT warehouse, forecast_date, forecast_hour, issued_at, r.forecasted_orders AS revised,
               coalesce(sum(f.forecasted_orders), 0) AS stated
        FROM ({LATEST_REVISIONS}) r LEFT JOIN ({VALID_FORECAST}) f USING (warehouse, forecast_date, forecast_hour)
        GROUP BY ALL
    )
    SELECT (forecast_date - issued_at::DATE)::INT AS notice_days, count(*) AS revised_hours,
           count(*) - count(revised) AS withdrawn_hours, sum(stated)::BIGINT AS orders_before,
           sum(greatest(coalesce(revised, 0) - stated, 0))::BIGINT AS orders_added,
           sum(greatest(stated - coalesce(revised, 0), 0))::BIGINT AS orders_removed,
           orders_added / nullif(orders_before, 0) AS added_share
    FROM hours GROUP BY notice_days
"""

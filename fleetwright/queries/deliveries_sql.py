"""DuckDB SQL equivalents of the ``deliveries`` queries."""

from fleetwright.queries.weekly_extract_sql import (
    BACKFILLED_WEEKS,
    PACKAGES_WITH_TERMINAL_TIME,
    HISTORY,
    OUTCOMES,
    SHIPPING_PROVIDERS,
    SNAPSHOT,
    WEEKLY_EXTRACT,
    to_local_time_sql,
)


def normalize_status_sql(column: str) -> str:
    """Build a SQL expression that trims spaces from a status and lowercases ASCII letters only."""
    return f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


SUCCESS_RATE_ROLLUP = f"""
    SELECT (3 - grouping(venture) - grouping(LMSP) - grouping(Shipping_Catgegory))::INT AS depth,
           venture, LMSP AS provider, Shipping_Catgegory AS category, count(*) AS packages,
           sum(Delivered_Packages)::BIGINT AS delivered, delivered / packages AS success_rate
    FROM ({WEEKLY_EXTRACT}) GROUP BY ROLLUP (venture, LMSP, Shipping_Catgegory) HAVING count(*) > 0
"""

SUCCESS_RATE_TREND = f"""
    WITH weeks AS (
        SELECT venture, current_lm_node_name AS node, week_start, count(*) AS n, sum(Delivered_Packages) AS arrived
        FROM ({BACKFILLED_WEEKS}) GROUP BY ALL
    )
    SELECT a.venture, a.node, a.week_start, a.n AS packages, a.arrived / a.n AS success_rate,
           max(b.arrived / b.n) FILTER (b.week_start = a.week_start - 7) AS previous_rate,
           sum(b.arrived) / sum(b.n) AS rate_to_date
    FROM weeks a
    JOIN weeks b ON a.venture IS NOT DISTINCT FROM b.venture AND a.node IS NOT DISTINCT FROM b.node
                AND b.week_start <= a.week_start
    GROUP BY ALL
"""

EXCESS_FAILURES = f"""
    SELECT venture, current_lm_node_name AS node, count(*) AS packages,
           count(*) FILTER (Delivered_Packages = 0) AS undelivered, fsum(rate) AS expected,
           (undelivered - expected) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
    FROM (
        SELECT *, avg(1 - Delivered_Packages) OVER (PARTITION BY venture, LMSP, Shipping_Catgegory) AS rate
        FROM ({WEEKLY_EXTRACT})
    )
    GROUP BY venture, node
"""

WORST_COURIERS = f"""
    SELECT venture, node,
           row_number() OVER (PARTITION BY venture, node ORDER BY undelivered DESC, packages, courier_name)::INT
               AS place,
           courier_name, packages, undelivered
    FROM (
        SELECT venture, current_lm_node_name AS node, courier_name, count(*) AS packages,
               count(*) FILTER (Delivered_Packages = 0) AS undelivered
        FROM ({WEEKLY_EXTRACT}) GROUP BY ALL
    )
    WHERE node IS NOT NULL AND courier_name IS NOT NULL AND undelivered > 0
    QUALIFY place <= 3
"""

LEAD_TIME_PERCENTILES = f"""
    SELECT venture, LMSP AS provider, destination_city, count(*) AS packages, avg(lead_time) AS mean_seconds,
           list_sort(list(lead_time))[(count(*) * 50 + 99) // 100] AS p50_seconds,
           list_sort(list(lead_time))[(count(*) * 90 + 99) // 100] AS p90_seconds
    FROM (SELECT *, date_diff('second', order_created_at, delivered_updated) AS lead_time FROM ({WEEKLY_EXTRACT}))
    WHERE Delivered_Packages = 1 AND lead_time >= 0
    GROUP BY ALL
"""

FAILURE_HEAVY_SELLERS = f"""
    SELECT seller_name, count(*) AS failures
    FROM ({SNAPSHOT}) WHERE seller_name IS NOT NULL AND lvl1_delivery_failed_updated_ts IS NOT NULL
    GROUP BY seller_name
    QUALIFY failures > 0.004::DOUBLE * sum(failures) OVER ()
"""

STATUS_TRANSITIONS = f"""
    WITH events AS (
        SELECT DISTINCT unit_code, {normalize_status_sql("action")} AS from_action, create_at FROM ({HISTORY})
        WHERE unit_code IS NOT NULL AND action IS NOT NULL AND create_at IS NOT NULL
    )
    SELECT from_action, to_action, count(*) AS transitions, count(DISTINCT unit_code) AS units,
           avg(epoch_us(next_at) - epoch_us(create_at)) / 1e6 AS mean_seconds
    FROM (
        SELECT *, lead(from_action) OVER unit AS to_action, lead(create_at) OVER unit AS next_at FROM events
        WINDOW unit AS (PARTITION BY unit_code ORDER BY create_at, from_action)
    )
    WHERE to_action IS NOT NULL GROUP BY ALL
"""

DELIVERY_ATTEMPTS = f"""
    WITH trips AS (
        SELECT unit_code, arrival, count(DISTINCT create_at) AS attempts
        FROM (
            SELECT *, min(create_at) FILTER (action = 'delivered') OVER (PARTITION BY unit_code) AS arrival
            FROM ({HISTORY})
        )
        WHERE action = 'out_for_delivery' AND create_at <= coalesce(arrival, create_at)
        GROUP BY ALL
    )
    SELECT venture, shipping_provider_name AS provider, attempts, count(*) AS packages, count(arrival) AS delivered
    FROM (SELECT DISTINCT package_id, venture, shipping_provider_name FROM ({SHIPPING_PROVIDERS}))
    JOIN trips ON unit_code = package_id
    GROUP BY ALL
"""

DAILY_BACKLOG = f"""
    SELECT venture, lm_node_name AS node, cut::DATE - 1 AS local_date, count(DISTINCT package_id) AS open_packages,
           count(DISTINCT package_id) FILTER (created_date < cut - INTERVAL 7 DAY) AS overdue_packages,
           min(created_date) AS oldest_created
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-01-22', INTERVAL 1 DAY)) AS cut
        FROM ({PACKAGES_WITH_TERMINAL_TIME})
    )
    WHERE created_date < cut
      AND coalesce(terminal_status >= cut, lower(state) NOT IN ({OUTCOMES}, 'package_cancelled'), true)
    GROUP BY ALL
"""

_DELIVERIES = f"""
    SELECT venture, current_lm_node_name AS node, courier_name, package_id,
           date_trunc('hour', {to_local_time_sql("lvl1_delivered_updated_ts")}) AS local_hour
    FROM ({SNAPSHOT}) WHERE node IS NOT NULL AND local_hour IS NOT NULL
"""

COURIER_PRODUCTIVITY = f"""
    SELECT venture, node, count(DISTINCT package_id) AS deliveries, count(DISTINCT courier_name) AS couriers,
           count(DISTINCT (courier_name, local_hour)) AS active_hours, deliveries / active_hours AS productivity
    FROM ({_DELIVERIES}) WHERE courier_name IS NOT NULL GROUP BY venture, node
"""

STATION_CAPACITY = f"""
    SELECT venture, node, local_hour::DATE AS local_date, start_hour,
           sum(if(hour(local_hour) // 8 * 8 = start_hour, orders, 0))::BIGINT AS deliveries,
           sum(if(hour(local_hour) // 8 * 8 = start_hour, ceil(orders / 2.5), 0))::BIGINT AS demand,
           ceil(demand / 8)::BIGINT AS capacity
    FROM (
        SELECT *, unnest([0, 8, 16]) AS start_hour
        FROM (SELECT venture, node, local_hour, count(DISTINCT package_id) AS orders FROM ({_DELIVERIES}) GROUP BY ALL)
    )
    GROUP BY venture, node, local_date, start_hour
"""

PROMISE_RATES = f"""
    WITH packages AS (
        SELECT package_id, venture, shipping_provider_name AS provider,
               min(order_creation_ts) AS ordered, min(lvl1_delivered_updated_ts) AS delivered
        FROM ({PACKAGES_WITH_TERMINAL_TIME}) GROUP BY ALL
    )
    SELECT venture, provider, promised_days, count(*) AS due,
           count(*) FILTER (delivered BETWEEN ordered AND ordered + to_days(promised_days)) AS kept,
           kept / due AS kept_rate
    FROM (SELECT *, unnest([1, 2, 3, 5, 7, 10, 14]) AS promised_days FROM packages)
    WHERE ordered + to_days(promised_days) <= '2024-01-22'
    GROUP BY venture, provider, promised_days
"""

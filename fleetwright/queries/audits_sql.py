"""DuckDB SQL reference queries for ``audits``."""

from fleetwright.queries.deliveries_sql import normalize_status_sql
from fleetwright.queries.weekly_extract_sql import (
    PACKAGES_WITH_TERMINAL_TIME,
    HISTORY,
    OUTCOMES,
    SNAPSHOT,
    build_extract_sql,
)

SOURCE_READINESS = """
    WITH arrived AS (
        SELECT 'package_snapshots' AS source, ds, NULL AS hh FROM package_snapshots
        UNION ALL SELECT 'trade_lines', ds, NULL FROM trade_lines
        UNION ALL SELECT 'status_history', ds, hh FROM status_history
        UNION ALL SELECT 'legacy_status_history', ds, hh FROM legacy_status_history
    ),
    needed AS (
        SELECT as_of, source, if(source LIKE '%history', '03', NULL) AS hh,
               strftime(date_trunc('week', as_of)::DATE - (hh IS NULL)::INT, '%Y%m%d') AS ds
        FROM (
            SELECT make_date(2024, 1, day) AS as_of,
                   unnest(['package_snapshots', 'trade_lines', 'status_history', 'legacy_status_history']) AS source
            FROM (SELECT unnest([10, 21, 22, 24, 31]) AS day)
        )
    )
    SELECT *, bool_and(row_count > 0) OVER (PARTITION BY as_of) AS ready
    FROM (
        SELECT as_of, n.source, n.ds, n.hh, count(a.ds) AS row_count
        FROM needed n LEFT JOIN arrived a ON a.source = n.source AND a.ds = n.ds AND a.hh IS NOT DISTINCT FROM n.hh
        GROUP BY ALL
    )
"""

EXTRACT_FUNNEL = f"""
    SELECT venture,
           CASE WHEN is_pre_apollo IS DISTINCT FROM 0 THEN 'pre_migration'
                WHEN state IS NULL OR lower(state) NOT IN ({OUTCOMES}) THEN 'status'
                WHEN package_type IS DISTINCT FROM 'Sales_order' THEN 'package_type'
                WHEN seller_type <> 'Normal' THEN 'seller'
                WHEN terminal_status IS NULL THEN 'no_terminal_time'
                WHEN terminal_status < '2024-01-15' THEN 'before_week'
                WHEN terminal_status > '2024-01-22' THEN 'after_week'
                ELSE 'kept' END AS outcome,
           count(*) AS row_count
    FROM ({PACKAGES_WITH_TERMINAL_TIME}) GROUP BY ALL
"""


def _build_second_week_sql(snapshot_ds: str, dump_ds: str) -> str:
    return f"""
        SELECT package_id, min(terminal_status) AS terminal, max(Delivered_Packages) AS delivered
        FROM ({build_extract_sql("2024-01-08", snapshot_ds, dump_ds)}) GROUP BY ALL
    """


RESTATEMENTS = f"""
    SELECT package_id,
           CASE WHEN a.terminal IS NULL THEN 'added' WHEN b.terminal IS NULL THEN 'dropped' ELSE 'changed' END
               AS difference,
           a.terminal AS reported_terminal, b.terminal AS restated_terminal,
           a.delivered AS reported_delivered, b.delivered AS restated_delivered
    FROM ({_build_second_week_sql("20240114", "20240115")}) a
    FULL JOIN ({_build_second_week_sql("20240121", "20240122")}) b USING (package_id)
    WHERE a.terminal IS DISTINCT FROM b.terminal OR a.delivered <> b.delivered
"""

SNAPSHOT_QUALITY = """
    WITH versions AS (
        SELECT ds, sum(n)::BIGINT AS distinct_rows, count(*) FILTER (n > 1) AS conflicting_packages
        FROM (SELECT ds, package_id, count(*) AS n FROM (SELECT DISTINCT * FROM package_snapshots) GROUP BY ALL)
        GROUP BY ds
    )
    SELECT ds, count(*) AS row_count, count(DISTINCT package_id) AS packages,
           count(*) - distinct_rows AS repeated_rows, conflicting_packages,
           count(*) - count(*) FILTER (venture IN ('BD', 'LK', 'MM', 'NP', 'PK')) AS unknown_venture,
           count(*) - count(*) FILTER (lvl1_current_status SIMILAR TO '[a-z_]+') AS odd_status,
           count(*) FILTER (lvl1_current_status = 'delivered' AND lvl1_delivered_updated_ts IS NULL)
               AS delivered_without_time,
           count(*) FILTER (lvl1_shipped_ts < order_creation_ts OR lvl1_delivered_updated_ts < lvl1_shipped_ts)
               AS time_disorder
    FROM package_snapshots JOIN versions USING (ds)
    GROUP BY ds, distinct_rows, conflicting_packages
"""

_EVENTS = """
    SELECT * FROM (
        SELECT 'current' AS source, unit_code AS package_id, action, create_at AS event_at, ds, hh
        FROM status_history
        UNION ALL SELECT 'legacy', package_id, status, created_at, ds, hh FROM legacy_status_history
    )
    WHERE package_id IS NOT NULL AND action IS NOT NULL AND event_at IS NOT NULL
"""

MIGRATION_GAPS = f"""
    WITH firsts AS (
        SELECT source, package_id, action, date_trunc('second', min(event_at)) AS moment
        FROM ({_EVENTS}) WHERE ds = '20240122' AND hh = '03' GROUP BY ALL
    ),
    c AS (SELECT * FROM firsts WHERE source = 'current'),
    l AS (SELECT * FROM firsts WHERE source = 'legacy')
    SELECT action, count(*) - count(l.moment) AS current_only, count(*) - count(c.moment) AS legacy_only,
           count(*) - current_only - legacy_only AS in_both, count(*) FILTER (c.moment <> l.moment) AS different_time,
           max(abs(date_diff('second', c.moment, l.moment))) AS max_gap_seconds
    FROM c FULL JOIN l USING (package_id, action)
    WHERE package_id IN (SELECT package_id FROM c INTERSECT SELECT package_id FROM l)
    GROUP BY action
"""

STATUS_MISMATCHES = f"""
    WITH last_events AS (
        SELECT unit_code, {normalize_status_sql("action")} AS event, create_at FROM ({HISTORY}) WHERE action IS NOT NULL
        QUALIFY create_at = max(create_at) OVER (PARTITION BY unit_code)
    )
    SELECT package_id, snapshot_status, min(event) AS last_action, create_at AS last_event_at
    FROM (SELECT DISTINCT package_id, {normalize_status_sql("lvl1_current_status")} AS snapshot_status FROM ({SNAPSHOT}))
    JOIN last_events ON unit_code = package_id
    GROUP BY ALL HAVING count(*) FILTER (event = snapshot_status) = 0
"""

_STATUSES = "SELECT package_id, ds, max(lvl1_current_status) AS status FROM package_snapshots GROUP BY ALL"

STATUS_CHANGES = f"""
    SELECT CASE WHEN a.ds IS NULL THEN 'added' WHEN b.ds IS NULL THEN 'removed'
                WHEN a.status IS NOT DISTINCT FROM b.status THEN 'same' ELSE 'changed' END AS movement,
           a.status AS old_status, b.status AS new_status, count(*) AS packages
    FROM (SELECT * FROM ({_STATUSES}) WHERE ds = '20240114') a
    FULL JOIN (SELECT * FROM ({_STATUSES}) WHERE ds = '20240121') b USING (package_id)
    GROUP BY ALL
"""

EVENT_LOG = f"""
    SELECT source, package_id, action, event_at, min(ds || hh) AS first_dump, max(ds || hh) AS last_dump
    FROM ({_EVENTS}) GROUP BY ALL
"""

PACKAGE_STATES = f"""
    SELECT package_id, last(status ORDER BY ds) AS current_status, min(ds) AS first_ds, max(ds) AS last_ds,
           coalesce(max(ds) FILTER (changed), min(ds)) AS status_since_ds, count(*) FILTER (changed) AS changes
    FROM (
        SELECT *, row_number() OVER package > 1 AND status IS DISTINCT FROM lag(status) OVER package AS changed
        FROM ({_STATUSES}) WINDOW package AS (PARTITION BY package_id ORDER BY ds)
    )
    GROUP BY package_id
"""

LATE_EVENTS = f"""
    WITH dumps AS (
        SELECT source, dump, lag(dump) OVER (PARTITION BY source ORDER BY dump) AS previous
        FROM (
            SELECT 'current' AS source, ds || hh AS dump FROM status_history
            UNION SELECT 'legacy', ds || hh FROM legacy_status_history
        )
    )
    SELECT source, dump, count(*) FILTER (first_dump = dump) AS new_events,
           count(*) FILTER (first_dump = dump AND delay > 0) AS late_events,
           max(delay) FILTER (first_dump = dump AND delay > 0) AS longest_delay_hours,
           count(*) FILTER (last_dump = previous) AS voided_events
    FROM (
        SELECT *, (epoch_us(strptime(previous, '%Y%m%d%H')) - epoch_us(event_at)) / 3.6e9 AS delay
        FROM dumps LEFT JOIN ({EVENT_LOG}) USING (source) WHERE previous IS NOT NULL
    )
    GROUP BY ALL
"""

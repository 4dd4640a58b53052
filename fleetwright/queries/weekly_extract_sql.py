"""DuckDB SQL equivalents of the ``weekly_extract`` queries."""

from fleetwright.functions.labels import (
    IN_HOUSE_SELLER_NAMES,
    NAMED_CITIES,
    PARTNER_NODES,
)

WRITE_OFFS = "'package_scrapped', 'package_damaged', 'package_lost'"
CLOSINGS = f"'package_closed', {WRITE_OFFS}"
OUTCOMES = f"'delivered', 'delivery_failed', 'on_the_way_back_to_shipper', 'returned_to_shipper', {CLOSINGS}"

SNAPSHOT = "SELECT * FROM package_snapshots WHERE ds = '20240121'"
HISTORY = "SELECT * FROM status_history WHERE ds = '20240122' AND hh = '03'"


def to_local_time_sql(column: str) -> str:
    """Build a SQL expression that converts a server timestamp to the local time of the row's venture."""
    offset_minutes = "MAP {'BD': 120, 'LK': 150, 'MM': 90, 'NP': 135, 'PK': 180}"
    return f"(date_trunc('second', {column}) - to_minutes(({offset_minutes})[venture]))"


def _build_enriched_snapshot_sql(ds: str) -> str:
    """Build a query that enriches one snapshot with local times and labels."""
    return f"""
        SELECT * REPLACE (
                   translate(courier_name, ',', '-') AS courier_name,
                   if(contains(payment_type, 'COD'), 'COD', 'Prepaid') AS payment_type
               ),
               {to_local_time_sql("order_creation_ts")} AS created_date,
               {to_local_time_sql("lvl2_in_success_in_sort_center_ts")} AS sort_date,
               {to_local_time_sql("lvl1_shipped_ts")} AS shipped_date,
               {to_local_time_sql("lvl1_delivered_updated_ts")} AS delivered_date,
               {to_local_time_sql("lvl1_delivery_failed_updated_ts")} AS delivery_failed_updated,
               {to_local_time_sql("lvl1_returned_to_shipper_updated_ts")} AS returned_to_shipper,
               {to_local_time_sql("lvl1_on_the_way_back_to_shipper_ts")} AS back_to_shipper,
               if(origin_type = 'Crossborder', origin_type, shipping_type) AS shipping_category,
               coalesce(
                   [city FOR city IN {list(NAMED_CITIES)} IF contains(address, city)][1],
                   string_split(address, '-')[1]
               ) AS destination_city,
               if(regexp_matches(seller_name, '{"|".join(IN_HOUSE_SELLER_NAMES)}'), 'DFresh/Sourceco', 'Normal')
                   AS seller_type,
               CASE WHEN NOT has_partners AND regexp_matches(carrier, 'DEX|MM-ShopEX')
                      OR has_partners AND contains(carrier, 'DEX') AND NOT at_partner
                      OR regexp_matches(carrier, 'Forree|For-WH') THEN 'DEX'
                    WHEN contains(carrier, 'LMP')
                      OR has_partners AND contains(carrier, 'DEX') AND at_partner THEN 'LMP'
                    ELSE '3PL' END AS shipping_provider_name
        FROM (
            SELECT *, lm_3pl_name AS carrier, lvl3_destination_address_name AS address,
                   venture = 'LK' AS has_partners, lm_node_name IN {PARTNER_NODES} AS at_partner
            FROM package_snapshots WHERE ds = '{ds}'
        )
    """


def _build_current_closings_sql(ds: str) -> str:
    return f"""
        SELECT unit_code,
               min(moment) FILTER (action = 'package_closed' OR action IN ({WRITE_OFFS}) AND moment >= '2021-04-01')
                   AS closed_updated,
               min(moment) FILTER (action = 'package_cancelled') AS cancelled_updated
        FROM (SELECT *, {to_local_time_sql("create_at")} AS moment FROM status_history)
        WHERE ds = '{ds}' AND hh = '03' AND action IN ({CLOSINGS}, 'package_cancelled')
        GROUP BY ALL
    """


def _build_legacy_closings_sql(ds: str) -> str:
    return f"""
        SELECT package_id,
               min(moment) FILTER (status = 'package_closed') AS closed_updated,
               min(moment) FILTER (status = 'package_cancelled') AS cancelled_updated
        FROM (SELECT *, {to_local_time_sql("created_at")} AS moment FROM legacy_status_history)
        WHERE ds = '{ds}' AND hh = '03' AND status IN ('package_closed', 'package_cancelled')
        GROUP BY ALL
    """


def _build_closings_sql(ds: str) -> str:
    return f"""
        SELECT coalesce(unit_code, l.package_id) AS package_id,
               ifnull(c.closed_updated, l.closed_updated) AS closed_updated,
               ifnull(c.cancelled_updated, l.cancelled_updated) AS cancelled_updated,
               CASE WHEN c.closed_updated IS NOT NULL THEN 'current'
                    WHEN l.closed_updated IS NOT NULL THEN 'legacy' END AS closed_source
        FROM ({_build_current_closings_sql(ds)}) c FULL JOIN ({_build_legacy_closings_sql(ds)}) l ON unit_code = l.package_id
        WHERE coalesce(unit_code, l.package_id) IS NOT NULL
    """


def _build_terminal_times_sql(snapshot_ds: str, dump_ds: str) -> str:
    """Build a query that adds the terminal timestamp to each row of an enriched snapshot."""
    return f"""
        SELECT *,
               CASE WHEN state = 'delivered' THEN 1
                    WHEN state = 'package_cancelled' THEN 2
                    WHEN state = 'delivery_failed' THEN 3
                    WHEN is_closed AND delivered_date < closed_updated THEN 4
                    WHEN is_closed AND failed < closed_updated THEN 5
                    WHEN is_closed THEN 6
                    WHEN turned_back < '2022-01-01' THEN 7
                    ELSE 8 END AS rule_no,
               CASE WHEN rule_no IN (1, 4) THEN delivered_date
                    WHEN rule_no = 2 THEN cancelled_updated
                    WHEN rule_no IN (3, 5, 7) THEN failed
                    WHEN rule_no = 6 THEN closed_updated
                    ELSE turned_back END AS terminal_status
        FROM (
            SELECT *, lvl1_current_status AS state, state IN ({CLOSINGS}) AS is_closed,
                   delivery_failed_updated AS failed,
                   coalesce(failed, back_to_shipper, returned_to_shipper) AS turned_back
            FROM ({_build_enriched_snapshot_sql(snapshot_ds)}) LEFT JOIN ({_build_closings_sql(dump_ds)}) USING (package_id)
        )
    """


def build_extract_sql(week_start: str, snapshot_ds: str, dump_ds: str) -> str:
    """Build the query for one week's extract from the given snapshot and history dump."""
    return f"""
        SELECT venture, courier_name, current_lm_node_name, shipping_type, shipping_category AS Shipping_Catgegory,
               fulfillment_type, origin_type, fm_3pl_name AS FMSP, shipping_provider_name AS LMSP,
               lvl1_current_status, tracking_number, package_id, terminal_status, destination_city,
               created_date AS order_created_at, shipped_date, delivered_date AS delivered_updated,
               delivery_failed_updated, seller_type, (state = 'delivered')::INT AS Delivered_Packages
        FROM ({_build_terminal_times_sql(snapshot_ds, dump_ds)})
        WHERE is_pre_apollo = 0 AND package_type = 'Sales_order' AND seller_type = 'Normal'
          AND lower(state) IN ({OUTCOMES})
          AND terminal_status BETWEEN DATE '{week_start}' AND DATE '{week_start}' + 7
    """


PACKAGES_WITH_TERMINAL_TIME = _build_terminal_times_sql("20240121", "20240122")

LOCAL_TIMES = f"""
    SELECT package_id, venture, created_date, sort_date, shipped_date, delivered_date,
           delivery_failed_updated, returned_to_shipper, back_to_shipper
    FROM ({_build_enriched_snapshot_sql("20240121")})
"""

SHIPPING_PROVIDERS = f"""
    SELECT package_id, venture, lm_3pl_name, lm_node_name, shipping_provider_name FROM ({_build_enriched_snapshot_sql("20240121")})
"""

PACKAGE_LABELS = f"""
    SELECT package_id, courier_name, shipping_category, payment_type, destination_city, seller_type
    FROM ({_build_enriched_snapshot_sql("20240121")})
"""

CURRENT_CLOSING_TIMES = _build_current_closings_sql("20240122")

LEGACY_CLOSING_TIMES = _build_legacy_closings_sql("20240122")

CLOSING_TIMES = _build_closings_sql("20240122")

TERMINAL_TIMES = f"SELECT package_id, lvl1_current_status, rule_no, terminal_status FROM ({PACKAGES_WITH_TERMINAL_TIME})"

WEEKLY_EXTRACT = build_extract_sql("2024-01-15", "20240121", "20240122")

EXPORTED_EXTRACT = (
    f"SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM ({WEEKLY_EXTRACT})"
)

BACKFILLED_WEEKS = " UNION ALL ".join(
    f"""
    SELECT DATE '{week_start}' AS week_start, package_id, venture, current_lm_node_name, LMSP,
           lvl1_current_status, terminal_status, Delivered_Packages
    FROM ({build_extract_sql(week_start, snapshot_ds, dump_ds)})
    """
    for week_start, snapshot_ds, dump_ds in [
        ("2024-01-01", "20240107", "20240108"),
        ("2024-01-08", "20240114", "20240115"),
        ("2024-01-15", "20240121", "20240122"),
    ]
)

FINISHED_PACKAGES = f"""
    SELECT package_id, venture, package_type, tracking_number, reship_flag, lvl1_current_status,
           lvl2_destination_address_name, ds
    FROM package_snapshots
    WHERE ds = '20240114' AND is_pre_apollo = 0 AND lower(lvl1_current_status) IN ({OUTCOMES})
"""

CROSSBORDER_FLAGS = """
    SELECT package_number, (count(*) FILTER (business_area = 'Crossborder') > 0)::INT AS origin_type,
           if(package_number IS NULL, 0, count(*)) AS item
    FROM trade_lines WHERE ds = '20240121' GROUP BY package_number
"""

ORIGIN_CONFLICTS = f"""
    SELECT package_id, p.origin_type, item AS line_count, t.origin_type AS trade_crossborder,
           if(p.origin_type = 'Crossborder', 1, 0) <> t.origin_type AS "conflict"
    FROM ({SNAPSHOT}) p LEFT JOIN ({CROSSBORDER_FLAGS}) t ON package_number = package_id
"""

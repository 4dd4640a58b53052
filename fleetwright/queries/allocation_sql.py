"""DuckDB SQL reference queries for ``allocation``. Overlapping shifts are solved by brute force."""

from fleetwright.queries.forecasts_sql import (
    PAIRS,
    RIDERS_REQUIRED,
    VALID_FORECAST,
    VALID_TARGETS,
    build_pairs_sql,
)

Shifts = list[tuple[int, int]]

BACK_TO_BACK = [(8, 15), (16, 23)]


def build_shift_totals_sql(shifts: Shifts, pairs_sql: str = PAIRS) -> str:
    """Build SQL for totals per warehouse day and shift, with a baseline capacity of ``ceil(demand / shift length)``."""
    starts, ends = (list(hours) for hours in zip(*shifts))
    return f"""
        SELECT warehouse, forecast_date, start_hour, end_hour,
               coalesce(sum(riders) FILTER (inside), 0)::BIGINT AS demand,
               coalesce(max(riders) FILTER (inside), 0) AS peak,
               count(DISTINCT forecast_hour) FILTER (inside) AS hours_present,
               ceil(demand / (end_hour - start_hour + 1))::BIGINT AS capacity
        FROM (
            SELECT *, forecast_hour BETWEEN start_hour AND end_hour AS inside
            FROM (SELECT *, unnest({starts}) AS start_hour, unnest({ends}) AS end_hour FROM ({pairs_sql}))
        )
        GROUP BY warehouse, forecast_date, start_hour, end_hour
    """


def build_capacity_changes_sql(pairs_sql: str) -> str:
    """Build SQL for the back-to-back shifts whose baseline capacity differs between ``pairs_sql`` and the original inputs."""
    return f"""
        SELECT warehouse, forecast_date, start_hour, standing.capacity AS old_capacity, other.capacity AS new_capacity
        FROM ({build_shift_totals_sql(BACK_TO_BACK)}) standing
        FULL JOIN ({build_shift_totals_sql(BACK_TO_BACK, pairs_sql)}) other USING (warehouse, forecast_date, start_hour)
        WHERE old_capacity IS DISTINCT FROM new_capacity
    """


def build_min_cost_plans_sql(shifts: Shifts, pairs_sql: str = PAIRS) -> str:
    """Build SQL that finds minimum-cost plans by enumerating the capacities of all shifts except the last.

    The last shift gets the smallest capacity that covers the remaining demand.
    """
    capacity_columns = [f"capacity_shift_{start}_{end}" for start, end in shifts]
    overlap_matrix = [
        [len(set(range(a, b + 1)) & set(range(c, d + 1))) for c, d in shifts]
        for a, b in shifts
    ]

    def build_supply_sql(row: list[int], columns: list[str]) -> str:
        return (
            "("
            + " + ".join(f"{hours} * {name}" for hours, name in zip(row, columns))
            + ")"
        )

    candidates_sql = "days"
    for shift_no, name in enumerate(capacity_columns[:-1], start=1):
        candidates_sql = f"(SELECT *, unnest(range(peak[{shift_no}] + 1)) AS {name} FROM {candidates_sql})"
    overlap_rows = list(enumerate(overlap_matrix, start=1))
    lower_bounds_sql = ", ".join(
        f"ceil((demand[{n}] - {build_supply_sql(row, capacity_columns[:-1])}) / {row[-1]})"
        for n, row in overlap_rows
        if row[-1]
    )
    order_by_sql = f"ORDER BY list_position({[list(shift) for shift in shifts]}, [start_hour, end_hour])"
    return f"""
        WITH days AS (
            SELECT warehouse, forecast_date, list(demand {order_by_sql}) AS demand, list(peak {order_by_sql}) AS peak
            FROM ({build_shift_totals_sql(shifts, pairs_sql)}) GROUP BY ALL
        ),
        best AS (
            SELECT warehouse, forecast_date, min(struct_pack(
                objective := {" + ".join(build_supply_sql(row, capacity_columns) for row in overlap_matrix)},
                headcount := {" + ".join(capacity_columns)},
                {", ".join(capacity_columns)}
            )) AS plan
            FROM (SELECT *, greatest(0, {lower_bounds_sql})::BIGINT AS {capacity_columns[-1]} FROM {candidates_sql})
            WHERE {capacity_columns[-1]} <= peak[{len(shifts)}]
              AND {" AND ".join(f"{build_supply_sql(row, capacity_columns)} >= demand[{n}]" for n, row in overlap_rows)}
            GROUP BY ALL
        )
        SELECT warehouse, forecast_date, {", ".join(f"plan.{name}" for name in capacity_columns)}, plan.headcount, plan.objective
        FROM days LEFT JOIN best USING (warehouse, forecast_date)
    """


VALIDATED_SKELETONS = """
    WITH parsed AS (
        SELECT skeleton, shift_no,
               CASE WHEN well_formed THEN trim(split_part(hours_text, ',', 1))::INT END AS start_hour,
               CASE WHEN well_formed THEN trim(split_part(hours_text, ',', 2))::INT END AS end_hour
        FROM (SELECT *, hours_text SIMILAR TO ' *[0-9][0-9]? *, *[0-9][0-9]? *' AS well_formed FROM shift_skeletons)
    ),
    checked AS (
        SELECT *, CASE WHEN start_hour IS NULL THEN 'malformed'
                       WHEN start_hour > 23 OR end_hour > 23 THEN 'out_of_range'
                       WHEN start_hour > end_hour THEN 'overnight'
                       WHEN shift_no > min(shift_no) OVER (PARTITION BY skeleton, start_hour, end_hour)
                       THEN 'duplicate' END AS problem
        FROM parsed
    )
    SELECT skeleton, shift_no, start_hour, end_hour,
           CASE WHEN problem IS NULL THEN 'capacity_shift_' || start_hour || '_' || end_hour END AS capacity_column,
           problem, bool_and(problem IS NULL) OVER (PARTITION BY skeleton) AS accepted
    FROM checked
"""

SHIFT_OVERLAP = f"""
    WITH RECURSIVE shifts AS (
        SELECT skeleton, shift_no, range(start_hour, end_hour + 1) AS hours FROM ({VALIDATED_SKELETONS}) WHERE accepted
    ),
    shared AS (
        SELECT skeleton, a.shift_no, b.shift_no AS other_shift_no,
               len(list_intersect(a.hours, b.hours))::INT AS shared_hours
        FROM shifts a JOIN shifts b USING (skeleton)
    ),
    chains AS (
        SELECT skeleton, shift_no, shift_no AS reached FROM shifts
        UNION
        SELECT c.skeleton, c.shift_no, s.other_shift_no
        FROM chains c JOIN shared s ON s.skeleton = c.skeleton AND s.shift_no = c.reached AND s.shared_hours > 0
    )
    SELECT shared.*, (sum(shared_hours) OVER (PARTITION BY skeleton, shift_no))::BIGINT AS weight, component
    FROM shared
    JOIN (SELECT skeleton, shift_no, min(reached) AS component FROM chains GROUP BY ALL) USING (skeleton, shift_no)
"""

SHIFT_DEMAND = f"SELECT * EXCLUDE (capacity) FROM ({build_shift_totals_sql([(6, 13), (12, 19), (16, 23)])})"

_BUFFERED_PAIRS = (
    f"SELECT * REPLACE (riders_buffered AS riders) FROM ({RIDERS_REQUIRED})"
)

DISJOINT_ALLOCATION = f"""
    SELECT warehouse, forecast_date, start_hour, demand, capacity,
           capacity * (end_hour - start_hour + 1) - demand AS slack,
           demand / nullif(demand + slack, 0) AS utilization,
           capacity <= peak AS within_bound
    FROM ({build_shift_totals_sql([(0, 5), (6, 15), (16, 23)], _BUFFERED_PAIRS)})
"""

_FULL_AND_HALF_DAYS = [(8, 20), (8, 13), (14, 20)]

FEWEST_RIDERS_ALLOCATION = build_min_cost_plans_sql(_FULL_AND_HALF_DAYS)

ALLOCATION_CHECK = f"""
    WITH shifts AS (
        SELECT totals.*, range(start_hour, end_hour + 1) AS hours,
               CASE WHEN start_hour = 14 THEN capacity_shift_14_20
                    WHEN end_hour = 13 THEN capacity_shift_8_13 ELSE capacity_shift_8_20 END AS planned
        FROM ({build_shift_totals_sql(_FULL_AND_HALF_DAYS)}) totals
        JOIN ({FEWEST_RIDERS_ALLOCATION}) USING (warehouse, forecast_date)
    )
    SELECT warehouse, forecast_date, a.start_hour, a.end_hour, a.demand,
           sum(b.planned * len(list_intersect(a.hours, b.hours)))::BIGINT AS supply,
           supply - a.demand AS slack, a.demand / nullif(supply, 0) AS utilization,
           sum(b.peak * len(list_intersect(a.hours, b.hours))) >= a.demand AS reachable
    FROM shifts a JOIN shifts b USING (warehouse, forecast_date)
    GROUP BY warehouse, forecast_date, a.start_hour, a.end_hour, a.demand
"""

_NORMALIZED_WAREHOUSE_NAME = "translate(warehouse, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _' || chr(160), 'abcdefghijklmnopqrstuvwxyz')"

_REPAIRED_TARGETS = f"""
    SELECT {_NORMALIZED_WAREHOUSE_NAME} AS name, min(warehouse) AS warehouse, min(city) AS city, min(productivity) AS productivity
    FROM ({VALID_TARGETS}) GROUP BY name
"""

_REPAIRED_FORECAST = f"""
    SELECT warehouse, forecast_date, forecast_hour, max(forecasted_orders) AS forecasted_orders
    FROM (SELECT {_NORMALIZED_WAREHOUSE_NAME} AS name, * EXCLUDE (warehouse) FROM ({VALID_FORECAST}))
    JOIN ({_REPAIRED_TARGETS}) USING (name)
    GROUP BY ALL
"""

REPAIRED_SHIFTS = build_capacity_changes_sql(
    build_pairs_sql(_REPAIRED_FORECAST, _REPAIRED_TARGETS)
)

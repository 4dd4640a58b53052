"""Tests that sketch-based approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from fleetwright.queries import deliveries
from tests.support import group_records, run_sql


def test_active_units_are_within_five_percent(spark, data_dir):
    scans = run_sql(
        data_dir,
        """SELECT venture, create_at::DATE AS day, unit_code FROM status_history
           WHERE venture IS NOT NULL AND day IS NOT NULL AND unit_code IS NOT NULL""",
    )
    units = {
        key: {row["unit_code"] for row in rows}
        for key, rows in group_records(scans, "venture", "day").items()
    }
    estimates = group_records(
        deliveries.approx_active_packages(spark, data_dir), "venture", "event_date"
    )
    assert estimates.keys() == units.keys()
    for (venture, day), (row,) in estimates.items():
        for column, window_days in {"units_day": 1, "units_week": 7}.items():
            exact_count = len(
                set().union(
                    *(
                        units.get((venture, day - timedelta(offset)), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lead_times = run_sql(
        data_dir,
        """SELECT unnest(['carrier', 'all']) AS level, unnest([lm_3pl_name, NULL]) AS carrier,
                  (epoch_us(lvl1_delivered_updated_ts) - epoch_us(order_creation_ts)) // 1000000 AS lead_time
           FROM package_snapshots WHERE ds = '20240121' AND lvl1_delivered_updated_ts >= order_creation_ts""",
    )
    groups = group_records(lead_times, "level", "carrier")
    estimates = group_records(
        deliveries.approx_lead_time_quantiles(spark, data_dir), "level", "carrier"
    )
    assert estimates.keys() == groups.keys()
    for key, (row,) in estimates.items():
        values = sorted(record["lead_time"] for record in groups[key])
        assert row["packages"] == len(values)
        assert row["p50_seconds"] <= row["p90_seconds"] <= row["p99_seconds"]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * len(values) + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )

"""Check that each query expressible in SQL exactly matches its reference SQL on realistic, edge-case and empty tables."""

import pytest

from fleetwright.queries import (
    allocation,
    allocation_sql,
    audits,
    audits_sql,
    capacity_plans,
    capacity_plans_sql,
    coverage,
    coverage_sql,
    deliveries,
    deliveries_sql,
    forecasts,
    forecasts_sql,
    streams,
    streams_sql,
    weekly_extract,
    weekly_extract_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    forecasts.riders_required: forecasts_sql.RIDERS_REQUIRED,
    forecasts.approx_rider_need_quantiles: forecasts_sql.RIDER_NEED_QUANTILES,
    forecasts.planning_grid: forecasts_sql.PLANNING_GRID,
    forecasts.forecast_densify: forecasts_sql.DENSE_FORECAST,
    forecasts.join_loss_report: forecasts_sql.JOIN_LOSSES,
    forecasts.forecast_sheet_ingest: forecasts_sql.FORECAST_SHEET_LINES,
    forecasts.utilization_sheet_ingest: forecasts_sql.LATEST_SHEET_PRODUCTIVITY,
    forecasts.forecast_revision_upsert: forecasts_sql.REVISED_FORECAST,
    forecasts.revision_notice_profile: forecasts_sql.REVISION_SIZES,
    allocation.skeleton_validation: allocation_sql.VALIDATED_SKELETONS,
    allocation.shift_overlap: allocation_sql.SHIFT_OVERLAP,
    allocation.shift_demand: allocation_sql.SHIFT_DEMAND,
    allocation.allocate_disjoint: allocation_sql.DISJOINT_ALLOCATION,
    allocation.allocate_fewest_riders: allocation_sql.FEWEST_RIDERS_ALLOCATION,
    allocation.allocation_check: allocation_sql.ALLOCATION_CHECK,
    allocation.input_repair_impact: allocation_sql.REPAIRED_SHIFTS,
    coverage.hourly_coverage: coverage_sql.HOURLY_COVERAGE,
    coverage.undersupply_spells: coverage_sql.UNDERSUPPLY_INTERVALS,
    coverage.order_wait_simulation: coverage_sql.QUEUE_WAITS,
    coverage.rider_transfers: coverage_sql.RIDER_TRANSFERS,
    coverage.city_capacity_rollup: coverage_sql.CITY_CAPACITY_ROLLUP,
    coverage.buffer_scenarios: coverage_sql.BUFFER_SCENARIOS,
    coverage.safe_buffer_search: coverage_sql.MAX_SAFE_BUFFER_PERCENTS,
    coverage.allocate_hourly_disjoint: coverage_sql.PEAK_STAFFING,
    coverage.shift_design_search: coverage_sql.CHEAPEST_HANDOVERS,
    capacity_plans.capacity_plan_run: capacity_plans_sql.RELAY_SUMMARY,
    capacity_plans.capacity_plan_details: capacity_plans_sql.PLAN_DETAILS,
    capacity_plans.capacity_details_csv_export: capacity_plans_sql.EXPORTED_DETAILS,
    capacity_plans.capacity_plan_from_sheets: capacity_plans_sql.SHEET_SUMMARY,
    capacity_plans.capacity_plan_resume: capacity_plans_sql.ALL_DAY_SUMMARY,
    capacity_plans.replan_after_revisions: capacity_plans_sql.REPLANNED_SHIFTS,
    weekly_extract.terminal_weekly_extract: weekly_extract_sql.WEEKLY_EXTRACT,
    weekly_extract.terminal_weekly_csv_export: weekly_extract_sql.EXPORTED_EXTRACT,
    weekly_extract.terminal_weekly_backfill: weekly_extract_sql.BACKFILLED_WEEKS,
    weekly_extract.package_snapshot_week: weekly_extract_sql.FINISHED_PACKAGES,
    weekly_extract.local_times: weekly_extract_sql.LOCAL_TIMES,
    weekly_extract.shipping_provider: weekly_extract_sql.SHIPPING_PROVIDERS,
    weekly_extract.package_labels: weekly_extract_sql.PACKAGE_LABELS,
    weekly_extract.status_history_first: weekly_extract_sql.CURRENT_CLOSING_TIMES,
    weekly_extract.status_history_legacy_first: weekly_extract_sql.LEGACY_CLOSING_TIMES,
    weekly_extract.closed_time_precedence: weekly_extract_sql.CLOSING_TIMES,
    weekly_extract.terminal_status: weekly_extract_sql.TERMINAL_TIMES,
    weekly_extract.trade_crossborder_flag: weekly_extract_sql.CROSSBORDER_FLAGS,
    weekly_extract.package_crossborder_join: weekly_extract_sql.ORIGIN_CONFLICTS,
    deliveries.success_rate_rollup: deliveries_sql.SUCCESS_RATE_ROLLUP,
    deliveries.success_rate_trend: deliveries_sql.SUCCESS_RATE_TREND,
    deliveries.station_excess_failures: deliveries_sql.EXCESS_FAILURES,
    deliveries.courier_failure_ranking: deliveries_sql.WORST_COURIERS,
    deliveries.lead_time_percentiles: deliveries_sql.LEAD_TIME_PERCENTILES,
    deliveries.delivery_promise_rates: deliveries_sql.PROMISE_RATES,
    deliveries.approx_failure_heavy_sellers: deliveries_sql.FAILURE_HEAVY_SELLERS,
    deliveries.status_transitions: deliveries_sql.STATUS_TRANSITIONS,
    deliveries.delivery_attempts: deliveries_sql.DELIVERY_ATTEMPTS,
    deliveries.open_backlog_daily: deliveries_sql.DAILY_BACKLOG,
    deliveries.courier_productivity: deliveries_sql.COURIER_PRODUCTIVITY,
    deliveries.node_capacity_plan: deliveries_sql.STATION_CAPACITY,
    audits.source_readiness: audits_sql.SOURCE_READINESS,
    audits.extract_funnel: audits_sql.EXTRACT_FUNNEL,
    audits.extract_restatements: audits_sql.RESTATEMENTS,
    audits.snapshot_quality_audit: audits_sql.SNAPSHOT_QUALITY,
    audits.history_migration_audit: audits_sql.MIGRATION_GAPS,
    audits.history_late_events: audits_sql.LATE_EVENTS,
    audits.snapshot_history_mismatch: audits_sql.STATUS_MISMATCHES,
    audits.snapshot_status_changes: audits_sql.STATUS_CHANGES,
    audits.history_dump_merge: audits_sql.EVENT_LOG,
    audits.package_state_upsert: audits_sql.PACKAGE_STATES,
    streams.stream_shift_capacity: streams_sql.SHIFT_CAPACITY,
    streams.stream_revision_shortfalls: streams_sql.REVISION_SHORTFALLS,
    streams.stream_terminal_extract: streams_sql.CLOSED_PACKAGES,
    streams.stream_hourly_outcomes: streams_sql.HOURLY_OUTCOMES,
    streams.stream_stalled_packages: streams_sql.STALLS,
    streams.stream_transit_times: streams_sql.TRANSIT_TIMES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])

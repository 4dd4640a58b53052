"""Physical plan tests for scalability: partition and column pruning, shuffle counts and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetwright.operators.common.joins import stream_lookup_join
from fleetwright.operators.common.sequences import with_next_event
from fleetwright.operators.forecast.riders import (
    compute_rider_load,
    get_warehouse_cities,
)
from fleetwright.operators.packages.extract import weekly_extract
from fleetwright.operators.packages.journeys import compute_status_transitions
from fleetwright.operators.packages.trade import flag_origin_conflicts
from fleetwright.operators.staffing.allocation import allocate
from fleetwright.operators.staffing.demand import compute_hourly_needs
from fleetwright.operators.staffing.transfers import transfer_idle_riders
from fleetwright.operators.staffing.waiting import compute_queue_waits
from fleetwright.plans.weekly import read_events
from fleetwright.queries import allocation, audits, coverage, deliveries, forecasts
from fleetwright.queries.defaults import BACK_TO_BACK, RELAY, WEEK
from fleetwright.queries.deliveries_sql import STATUS_TRANSITIONS, SUCCESS_RATE_ROLLUP
from fleetwright.queries.inputs import read_week_history
from fleetwright.sources.tables import (
    STATUS_HISTORY_TABLE,
    LEGACY_STATUS_HISTORY_TABLE,
    SNAPSHOTS_TABLE,
    read_planning_inputs,
)
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    settings,
    sorted_rows,
    corrupt_files,
)

# Simulate large inputs on small tables: disable auto-broadcast and lower the AQE skew join thresholds.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same ``key``."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    return spark.range(0, 90_000, numPartitions=8).withColumn("key", key)


def test_overlapping_shift_allocation_uses_one_large_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    plan = get_final_plan(
        allocate(compute_rider_load(*read_planning_inputs(spark, sample_dir)), RELAY)
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(warehouse#\d+, forecast_date", plan)
        )
        == 1
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "scans", "exchanges"),
    [(coverage.safe_buffer_search, 2, 5), (deliveries.delivery_attempts, 3, 7)],
)
def test_scan_and_shuffle_counts_with_auto_broadcast_disabled(
    spark, sample_dir, query, scans, exchanges
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (scans, exchanges)


def test_partition_size_stays_bounded_with_many_queues(spark):
    warehouses_df = spark.range(2000).select(
        F.col("id").cast("string").alias("warehouse")
    )
    hours_df = spark.range(20 * 24).selectExpr(
        "date_from_unix_date(int(id div 24)) AS forecast_date",
        "int(id % 24) AS forecast_hour",
        "2 - id % 3 AS need",
        "1L AS supply",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        waits_df = compute_queue_waits(warehouses_df.crossJoin(hours_df)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_stats = sorted_rows(
            waits_df.groupBy("task").agg(F.count("*") * 24, F.sum("need"))
        )
    assert max(input_row_count for _, input_row_count, _ in partition_stats) < 300_000
    assert sum(need for _, _, need in partition_stats) == 2000 * 20 * 24


def test_transfers_in_typical_city_do_not_shuffle_by_hour(spark, sample_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)",
        get_final_plan(coverage.rider_transfers(spark, sample_dir)),
    )
    assert len(shuffle_keys) == 1 and "forecast_hour" not in shuffle_keys[0]


def test_transfers_in_skewed_city_partition_by_lane_and_section_and_shuffle_hours_once(
    spark, sample_dir
):
    forecast_df, utilization_df = read_planning_inputs(spark, sample_dir)
    single_city_df = get_warehouse_cities(
        utilization_df.withColumn("city", F.lit("Alba"))
    )
    plan = get_final_plan(
        transfer_idle_riders(
            compute_hourly_needs(compute_rider_load(forecast_df, utilization_df)),
            single_city_df,
            BACK_TO_BACK,
            64,
        )
    )
    last_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+)#\w+, \d+\)", plan
    )
    # Daily rows and block totals are shuffled by lane; only the block totals are shuffled by pool and hour.
    assert sorted(last_shuffle_keys) == [
        "forecast_date",
        "forecast_hour",
        "lane",
        "lane",
        "lane",
        "section",
    ]


def test_snapshot_audit_does_not_shuffle_full_rows(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audit_df = audits.snapshot_quality_audit(spark, sample_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            audit_df._jdf.queryExecution(), "formatted"
        )
    column_counts = [
        int(count) for count in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    ]
    assert column_counts and max(column_counts) <= 7


def test_extract_prunes_partitions_outside_reporting_week(spark, sample_dir, tmp_path):
    input_dir = str(tmp_path)
    for table, partition_columns in {
        SNAPSHOTS_TABLE: ["ds"],
        STATUS_HISTORY_TABLE: ["ds", "hh"],
        LEGACY_STATUS_HISTORY_TABLE: ["ds", "hh"],
    }.items():
        table.read(spark, sample_dir).write.partitionBy(partition_columns).parquet(
            table.path(input_dir)
        )
    corrupt_files(
        path
        for path in tmp_path.rglob("part-*")
        if not re.search("ds=20240121|ds=20240122/hh=03", str(path))
    )
    assert_matches_sql(
        deliveries.success_rate_rollup(spark, input_dir),
        sample_dir,
        SUCCESS_RATE_ROLLUP,
    )


@pytest.mark.parametrize(
    "thresholds", [{}, LARGE_INPUT_CONFIG], ids=["broadcast", "shuffled"]
)
def test_extract_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys, thresholds
):
    with settings(spark, thresholds):
        extract_df = weekly_extract(
            SNAPSHOTS_TABLE.read(spark, sample_dir),
            read_events(spark, sample_dir),
            WEEK,
        )
        assert ("BroadcastHashJoin" in get_final_plan(extract_df)) == (not thresholds)
        extract_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_final_plan(deliveries.success_rate_rollup(spark, sample_dir))
    assert "lm_3pl_name" in plan and "tracking_number" not in plan


def test_hot_warehouse_triggers_skew_join_when_productivity_is_not_broadcast(
    spark, skewed
):
    warehouse_col = F.col("key").alias("warehouse")
    forecast_df = skewed.select(
        warehouse_col,
        F.lit(date(2024, 1, 8)).alias("forecast_date"),
        (F.col("id") % 24).cast("int").alias("forecast_hour"),
        F.col("id").alias("forecasted_orders"),
    )
    utilization_df = skewed.select(
        warehouse_col,
        F.lit("Alba").alias("city"),
        F.lit(2.0).alias("potenial_utilization"),
    )
    with settings(spark, LARGE_INPUT_CONFIG):
        assert "skew=true" in get_final_plan(
            allocate(compute_rider_load(forecast_df, utilization_df), RELAY)
        )


def test_hot_package_triggers_skew_join_against_aggregate(spark, skewed):
    snapshot_df = skewed.select(
        F.col("key").alias("package_id"),
        F.col("id").cast("string").alias("origin_type"),
    )
    trade_lines_df = skewed.select(
        F.col("key").alias("package_number"), F.lit("Local").alias("business_area")
    )
    with settings(spark, LARGE_INPUT_CONFIG):
        assert "skew=true" in get_final_plan(
            flag_origin_conflicts(snapshot_df, trade_lines_df)
        )


def test_salted_lookup_above_broadcast_limit_matches_plain_join(spark, awkward_dir):
    forecast_df, utilization_df = read_planning_inputs(spark, awkward_dir)
    utilization_df = utilization_df.drop("potenial_utilization")
    with settings(spark, LARGE_INPUT_CONFIG):
        salted_df = stream_lookup_join(
            forecast_df, utilization_df, ["warehouse"], broadcast_limit=10
        )
        assert "Broadcast" not in get_final_plan(salted_df)
        assert sorted_rows(salted_df) == sorted_rows(
            forecast_df.join(utilization_df, "warehouse")
        )


def test_finds_next_event_within_and_across_time_buckets(spark, skewed):
    events_df = skewed.withColumn(
        "at",
        F.expr("TIMESTAMP_NTZ '1969-12-31 23:00:00' + id DIV 7 * INTERVAL 1 SECOND"),
    )
    rows = sorted_rows(
        with_next_event(events_df, "key", "at", ["id"]).select(
            "key", "id", F.col("next.id").alias("then")
        )
    )
    assert [row[2] for row in rows] == [
        next_row[1] if row[0] == next_row[0] else None
        for row, next_row in zip(rows, [*rows[1:], (None,)])
    ]


def test_hot_key_isolation_preserves_status_transitions(spark, awkward_dir):
    transitions_df = compute_status_transitions(
        read_week_history(spark, awkward_dir, WEEK), hot_above=5
    )
    assert_matches_sql(transitions_df, awkward_dir, STATUS_TRANSITIONS)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (forecasts.approx_rider_need_quantiles, "forecasted_orders"),
        (coverage.fleet_limited_allocation, "forecasted_orders"),
        (deliveries.lead_time_percentiles, "order_creation_ts"),
        (deliveries.station_excess_failures, "lm_3pl_name"),
        (audits.snapshot_history_mismatch, "unit_code"),
    ],
)
def test_reused_large_table_is_scanned_once(spark, awkward_dir, query, column):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]", get_final_plan(query(spark, awkward_dir))
    )
    assert sum(column in columns for columns in scans) == 1


@pytest.mark.parametrize(
    "query",
    [
        forecasts.planning_grid,
        forecasts.warehouse_name_matches,
        allocation.shift_demand,
        coverage.skeleton_choice,
        deliveries.open_backlog_daily,
        deliveries.approx_failure_heavy_sellers,
    ],
    ids=lambda query: query.__name__,
)
def test_grids_ranges_and_totals_avoid_cross_joins(spark, awkward_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_final_plan(query(spark, awkward_dir))
    )

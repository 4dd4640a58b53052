"""Tests for planning job outputs, reruns, recovery after interruption and invalid input handling."""

import csv
from datetime import date, datetime
from math import ceil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwright.operators.forecast.revisions import apply_revisions
from fleetwright.operators.staffing.skeletons import SKELETON_BATCH_SIZE
from fleetwright.plans import capacity
from fleetwright.plans.revisions import StoredForecast, StoredPlan
from fleetwright.plans.sheets import (
    load_forecast_sheets,
    load_utilization_sheets,
    plan_from_sheets,
)
from fleetwright.queries.defaults import BACK_TO_BACK
from fleetwright.queries.forecasts_sql import REVISED_FORECAST
from fleetwright.shifts import InvalidSkeleton, Skeleton
from fleetwright.sources import files
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.tables import (
    CITY_SKELETONS_TABLE,
    ORDER_FORECAST_TABLE,
    REVISIONS_TABLE,
    INPUT_SHEETS_TABLE,
    SHIFT_SKELETONS_TABLE,
    UTILIZATION_TABLE,
    read_planning_inputs,
)
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    create_df,
    settings,
    sorted_rows,
    stopping_before,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (8, 9, 10))
MORNING_SKELETON = Skeleton(["8,9"])
TARGETS = [("A", "Alba", 2.0), ("B", "Brix", 1.0)]


def run_plan(
    spark,
    directory: Path,
    output_dir: str,
    forecast_rows: list,
    shifts=("8,9",),
    **options,
):
    input_dir = write_tables(
        directory, order_forecast=forecast_rows, warehouse_utilization=TARGETS
    )
    input_paths = ORDER_FORECAST_TABLE.path(input_dir), UTILIZATION_TABLE.path(
        input_dir
    )
    return capacity.plan_capacity(spark, *input_paths, output_dir, shifts, **options)


def test_writes_summary_details_and_infeasible_days(spark, tmp_path, output_dir):
    forecast_rows = [
        ("A", MONDAY, 3, 1),
        ("A", MONDAY, 8, 9),
        *[("B", TUESDAY, 9, 2)] * 5,
    ]
    result = run_plan(
        spark,
        tmp_path / "data",
        output_dir,
        forecast_rows,
        ["8,9", (9, 10)],
        buffer=0.5,
    )
    assert result.summary.columns == [
        "EW",
        "Date",
        "capacity_shift_8_9",
        "capacity_shift_9_10",
        "objective",
    ]
    assert sorted_rows(result.summary) == [
        ("A", MONDAY, 5, 0, 15),
        ("B", TUESDAY, None, None, None),
    ]
    assert sorted_rows(result.details.filter("Warehouse = 'A'")) == [
        (3, MONDAY, "A", 1, 1, None, None),
        (8, MONDAY, "A", 9, 9, 5, None),
        (9, MONDAY, "A", None, None, 5, 0),
        (10, MONDAY, "A", None, None, None, 0),
    ]
    assert sorted_rows(result.infeasible) == [
        ("B", TUESDAY, 8, 9, 20),
        ("B", TUESDAY, 9, 10, 20),
    ]


def test_every_hour_mode_covers_peak_demand(spark, tmp_path, output_dir):
    forecast_rows = [("B", MONDAY, 8, 3), ("B", MONDAY, 9, 9), ("B", MONDAY, 11, 2)]
    result = run_plan(
        spark,
        tmp_path / "data",
        output_dir,
        forecast_rows,
        ["8,9", "9,11"],
        every_hour=True,
    )
    assert sorted_rows(result.summary) == [("B", MONDAY, 7, 2, 20)]
    assert [row[-3:] for row in sorted_rows(result.details)] == [
        (3, 7, None),
        (9, 7, 2),
        (None, None, 2),
        (2, None, 2),
    ]
    assert result.infeasible.isEmpty()


def test_rerun_overwrites_all_previous_outputs(spark, tmp_path, output_dir):
    run_plan(spark, tmp_path / "first", output_dir, [("B", MONDAY, 9, 2)] * 5)
    result = run_plan(spark, tmp_path / "second", output_dir, [("A", TUESDAY, 8, 4)])
    assert sorted_rows(result.summary) == [("A", TUESDAY, 1, 2)]
    assert [path.name for path in Path(output_dir, "details").glob("Date=*")] == [
        "Date=2024-01-09"
    ]
    assert result.infeasible.isEmpty()


@pytest.mark.parametrize(
    "shifts",
    [[], ["22,6"], ["16,24"], ["8,15", "08,15"], ["8-15"], [(8, 12, 16)], [(8.5, 9)]],
)
def test_rejects_invalid_shifts_before_writing(spark, tmp_path, output_dir, shifts):
    with pytest.raises(InvalidSkeleton):
        run_plan(spark, tmp_path / "data", output_dir, [("A", MONDAY, 8, 4)], shifts)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("buffer", [0, -1, float("nan")])
def test_rejects_invalid_buffer_before_writing(spark, tmp_path, output_dir, buffer):
    with pytest.raises(ValueError, match="buffer"):
        run_plan(
            spark, tmp_path / "data", output_dir, [("A", MONDAY, 8, 4)], buffer=buffer
        )
    assert not Path(output_dir).exists()


def test_accepts_planner_column_names_and_types(spark, tmp_path, output_dir):
    forecast_path = tmp_path / "orders.parquet"
    utilization_path = tmp_path / "targets.csv"
    columns = {
        "Date": [datetime(2024, 1, 8)],
        "Hour": [8],
        "Warehouse": ['A, "old"'],
        "ForecastedOrders": [7],
    }
    pq.write_table(pa.table(columns), forecast_path)
    utilization_path.write_text(
        'PotentialUtilization,Warehouse,City\n1.5,"A, ""old""",Alba\n#REF!,B,Brix\n'
    )
    result = capacity.plan_capacity(
        spark, str(forecast_path), str(utilization_path), output_dir, ["8,9"]
    )
    assert sorted_rows(result.summary) == [('A, "old"', MONDAY, 3, 6)]
    with pytest.raises(ValueError, match="no column forecast_date"):
        capacity.plan_capacity(
            spark, str(utilization_path), str(utilization_path), output_dir, ["8,9"]
        )


def run_plan_from_files(
    spark, forecast_dir: Path, output_dir: str, shift: str
) -> capacity.SavedPlan:
    utilization_path = UTILIZATION_TABLE.path(
        write_tables(forecast_dir.with_name("targets"), warehouse_utilization=TARGETS)
    )
    return capacity.plan_capacity(
        spark, str(forecast_dir), utilization_path, output_dir, [shift]
    )


def test_csv_inputs_use_per_file_headers_and_preserve_fractional_orders(
    spark, tmp_path, output_dir
):
    forecast_dir = tmp_path / "my orders"
    forecast_dir.mkdir()
    early_lines = "".join(
        f"2024-01-08,{hour},A,{orders}\r\n"
        for hour, orders in [(8, "40.0"), (9, "40.5"), (10, "40")]
    )
    (forecast_dir / "early [1].csv").write_text(
        f"\ufeffDate,Hour,Warehouse,ForecastedOrders\r\n{early_lines}2024-01-08,8,A,2,5"
    )
    late_lines = "".join(f"{hour}.0,A,40.5,2024-01-08\n" for hour in range(11, 16))
    # Each of these lines has a deliberately invalid value.
    invalid_lines = "8,A,n/a,2024-01-08\n8,A,NaN,2024-01-08\n8.5,A,1,2024-01-08\n8,,1,2024-01-08\n8,A,1,2024-02-30\n"
    (forecast_dir / "late.csv").write_text(
        f"Hour,Warehouse,forecasted_orders,Date\n{late_lines}{invalid_lines}"
    )
    result = run_plan_from_files(spark, forecast_dir, output_dir, "8,15")
    assert sorted_rows(result.day_report()) == [("A", MONDAY, 323.0, 166, 4, 21, 168)]
    assert dict(sorted_rows(result.rejected_rows.groupBy("unfit_column").count())) == {
        "broken_line": 1,
        "warehouse": 1,
        "forecast_date": 1,
        "forecast_hour": 1,
        "forecasted_orders": 2,
    }
    assert result.rejected_rows.filter("cells LIKE '%n/a%'").count() == 1


def test_parquet_inputs_allow_mixed_column_names_and_fractional_orders(
    spark, tmp_path, output_dir
):
    forecast_dir = tmp_path / "orders"
    forecast_dir.mkdir()
    planner_columns = {
        "Warehouse": ["A"],
        "Date": [MONDAY],
        "Hour": [8],
        "ForecastedOrders": [2.9],
    }
    canonical_columns = {
        "warehouse": ["B"],
        "forecast_date": [MONDAY],
        "forecast_hour": [8],
        "forecasted_orders": [7],
    }
    pq.write_table(pa.table(planner_columns), forecast_dir / "planners.parquet")
    pq.write_table(pa.table(canonical_columns), forecast_dir / "declared.parquet")
    result = run_plan_from_files(spark, forecast_dir, output_dir, "8,8")
    assert sorted_rows(result.details) == [
        (8, MONDAY, "A", 2.9, 2, 2),
        (8, MONDAY, "B", 7.0, 7, 7),
    ]
    assert result.rejected_rows.isEmpty()


@pytest.mark.parametrize("rows_per_file", [capacity.MAX_SPREADSHEET_ROWS, 20])
def test_exported_details_are_sorted_by_warehouse_and_hour(
    spark, output_dir, rows_per_file
):
    def run_export(days: list[date], orders: int) -> None:
        rows = [
            (hour % 24, day, warehouse, orders)
            for hour in range(96, 0, -1)
            for warehouse in "BAC"
            for day in days
        ]
        details_df = spark.createDataFrame(
            pa.table(list(zip(*rows)), ["Hour", "Date", "Warehouse", "Riders"])
        )
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            capacity.export_details(details_df, output_dir, rows_per_file)

    run_export([MONDAY, TUESDAY], orders=1)
    run_export([TUESDAY], orders=2)
    for day, orders in ((MONDAY, "1"), (TUESDAY, "2")):
        paths = sorted(
            Path(output_dir, "details_csv", f"export_name={day}").glob("*.csv")
        )
        rows_by_file = [
            list(csv.DictReader(path.read_text().splitlines())) for path in paths
        ]
        expected = [
            (str(i // 4), str(day), warehouse, orders)
            for warehouse in "ABC"
            for i in range(96)
        ]
        assert [
            tuple(row.values()) for rows in rows_by_file for row in rows
        ] == expected
        each_warehouse_in_one_file = (
            sum(len({row["Warehouse"] for row in rows}) for rows in rows_by_file) == 3
        )
        assert each_warehouse_in_one_file == (rows_per_file > 96)


def test_details_partitions_are_sorted_by_warehouse_and_hour(
    spark, sample_dir, output_dir
):
    capacity.refresh_details(
        *read_planning_inputs(spark, sample_dir), output_dir, BACK_TO_BACK
    )
    partition_dirs = sorted(Path(output_dir, "details").glob("Date=*"))
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        f"Date=2024-01-{day:02d}" for day in range(8, 29)
    ]
    for partition_dir in partition_dirs:
        rows = [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [(row["Warehouse"], row["Hour"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_refresh_details_overwrites_only_affected_date_partitions(spark, output_dir):
    def run_refresh(*forecast_rows):
        inputs = create_df(spark, ORDER_FORECAST_TABLE, forecast_rows), create_df(
            spark, UTILIZATION_TABLE, TARGETS
        )
        return capacity.refresh_details(*inputs, output_dir, Skeleton(["8,8"]))

    run_refresh(("A", MONDAY, 8, 2), ("A", TUESDAY, 8, 4))
    assert sorted_rows(run_refresh(("B", TUESDAY, 8, 5))) == [
        (8, MONDAY, "A", 2, 1, 1),
        (8, TUESDAY, "B", 5, 5, 5),
    ]


def test_resumed_run_skips_completed_dates(spark, output_dir):
    def plan_remaining(orders: int, **options):
        forecast_df = create_df(
            spark,
            ORDER_FORECAST_TABLE,
            [("B", day, 8, orders) for day in (MONDAY, TUESDAY, WEDNESDAY)],
        )
        summary_df = capacity.plan_remaining_dates(
            forecast_df,
            create_df(spark, UTILIZATION_TABLE, TARGETS),
            output_dir,
            MORNING_SKELETON,
            dates_per_step=1,
            **options,
        )
        return sorted_rows(summary_df.select("Date", "capacity_shift_8_9"))

    with stopping_before(files, "create_marker", lambda _, path: str(TUESDAY) in path):
        plan_remaining(orders=2)
    assert list(Path(output_dir, "daily_summary", f"Date={TUESDAY}").glob("*.parquet"))
    assert plan_remaining(orders=4, through=MONDAY) == [(MONDAY, 1)]
    assert plan_remaining(orders=6) == [(MONDAY, 1), (TUESDAY, 3), (WEDNESDAY, 3)]
    mtimes_before = get_file_mtimes(output_dir)
    assert plan_remaining(orders=8) == [(MONDAY, 1), (TUESDAY, 3), (WEDNESDAY, 3)]
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize(
    ("skeleton", "buffer"), [(BACK_TO_BACK, 1), (MORNING_SKELETON, 0.9)]
)
def test_rejects_resume_with_different_settings(spark, output_dir, skeleton, buffer):
    inputs = create_df(spark, ORDER_FORECAST_TABLE, [("B", MONDAY, 8, 2)]), create_df(
        spark, UTILIZATION_TABLE, TARGETS
    )
    capacity.plan_remaining_dates(*inputs, output_dir, MORNING_SKELETON)
    with pytest.raises(ValueError, match="choose another output folder"):
        capacity.plan_remaining_dates(*inputs, output_dir, skeleton, buffer)


def test_reports_rejected_skeletons_and_partitions_plans_by_skeleton(spark, output_dir):
    skeleton_rows = [
        ("early", 1, "8,9"),
        ("late", 1, "9,9"),
        ("night", 1, "8,9"),
        ("night", 2, "22,6"),
    ]
    inputs = create_df(spark, ORDER_FORECAST_TABLE, [("B", MONDAY, 9, 4)]), create_df(
        spark, UTILIZATION_TABLE, TARGETS
    )
    result = capacity.plan_every_skeleton(
        *inputs, create_df(spark, SHIFT_SKELETONS_TABLE, skeleton_rows), output_dir
    )
    assert sorted_rows(result.plans.select("skeleton", "capacity")) == [
        ("early", 2),
        ("late", 4),
    ]
    assert sorted_rows(result.rejected_skeletons) == [("night", 2, "overnight")]
    assert {path.name for path in Path(output_dir, "plans").glob("skeleton=*")} == {
        "skeleton=early",
        "skeleton=late",
    }


def test_plans_multiple_batches_of_skeletons_with_arbitrary_names(spark, output_dir):
    names = [
        "",
        "Early",
        "early",
        "../up",
        "ঢাকা",
        "long " * 100,
        *map(str, range(SKELETON_BATCH_SIZE)),
    ]
    skeletons_df = create_df(
        spark,
        SHIFT_SKELETONS_TABLE,
        [(name, 1, f"0,{last_hour}") for last_hour, name in enumerate(names)],
    )
    forecast_df = create_df(
        spark, ORDER_FORECAST_TABLE, [(name, MONDAY, 0, 100) for name in names]
    )
    utilization_df = create_df(
        spark, UTILIZATION_TABLE, [(name, name, 1.0) for name in names]
    )
    expected = sorted(
        (name, ceil(100 / shift_length))
        for shift_length, name in enumerate(names, start=1)
    )

    skeleton_result = capacity.plan_every_skeleton(
        forecast_df.filter("warehouse = 'early'"),
        utilization_df,
        skeletons_df,
        output_dir,
    )
    assert sorted_rows(skeleton_result.plans.select("skeleton", "capacity")) == expected
    assert len(list(Path(output_dir, "plans").glob("skeleton=*"))) == len(names)

    city_skeletons_df = create_df(spark, CITY_SKELETONS_TABLE, zip(names, names))
    city_result = capacity.plan_by_city(
        forecast_df, utilization_df, skeletons_df, city_skeletons_df, output_dir
    )
    assert sorted_rows(city_result.plan.select("warehouse", "capacity")) == expected


def test_reports_warehouses_without_valid_skeleton(spark, output_dir):
    city_by_warehouse = {"A": "Alba", "B": "Brix", "C": "Cove", "D": "Dune", "E": None}
    result = capacity.plan_by_city(
        create_df(
            spark,
            ORDER_FORECAST_TABLE,
            [(warehouse, MONDAY, 8, 2) for warehouse in city_by_warehouse],
        ),
        create_df(
            spark,
            UTILIZATION_TABLE,
            [
                (warehouse, city, 1.0)
                for warehouse, city in {**city_by_warehouse, "Unused": None}.items()
            ],
        ),
        create_df(
            spark, SHIFT_SKELETONS_TABLE, [("early", 1, "8,9"), ("night", 1, "22,6")]
        ),
        create_df(
            spark,
            CITY_SKELETONS_TABLE,
            [("Alba", "early"), ("Brix", "night"), ("Cove", "summer")],
        ),
        output_dir,
    )
    assert sorted_rows(result.plan.select("warehouse", "capacity")) == [("A", 1)]
    assert dict(
        sorted_rows(result.unplanned_warehouses.select("warehouse", "problem"))
    ) == {
        "B": "rejected_skeleton",
        "C": "unknown_skeleton",
        "D": "no_skeleton",
        "E": "no_city",
    }


# Synthetic uploads that include deliberately invalid cells.
UPLOADS = [
    (
        1,
        "forecast",
        "Date\tHour\tWarehouse\tForecastedOrders\n2024-01-08\t8\tA\t9\n\n2024-01-08\t9\tA\t#REF!\n",
    ),
    (
        2,
        "utilization",
        "Warehouse\tCity\tPotentialUtilization\r\nA\tAlba\t1\r\nB\tBrix\t2,5\r\n",
    ),
    (
        3,
        "forecast",
        "Hour\tWarehouse\tforecasted_orders\tDate\n9\tA\t12\t2024-01-08\n9\tB\t5\t2024-01-08",
    ),
    (4, "utilization", "warehouse\tcity\tpotenial_utilization\nA\t\t2"),
    (5, "forecast", None),
]


def test_sheet_load_is_idempotent_and_order_independent(spark, output_dir):
    for uploads in (UPLOADS[2:], UPLOADS, UPLOADS[:2]):
        forecast_result = load_forecast_sheets(
            create_df(spark, INPUT_SHEETS_TABLE, uploads), output_dir
        )
        utilization_result = load_utilization_sheets(
            create_df(spark, INPUT_SHEETS_TABLE, uploads), output_dir
        )
    assert sorted_rows(forecast_result.accepted) == [
        (1, 2, "A", MONDAY, 8, 9),
        (3, 2, "A", MONDAY, 9, 12),
        (3, 3, "B", MONDAY, 9, 5),
    ]
    assert sorted_rows(utilization_result.accepted) == [("A", None, 2.0, 4, 2)]
    quarantine_columns = ["sheet_id", "line_no", "raw_text", "unfit_column"]
    assert sorted_rows(forecast_result.quarantined.select(quarantine_columns)) == [
        (1, 4, "2024-01-08\t9\tA\t#REF!", "forecasted_orders")
    ]
    assert sorted_rows(utilization_result.quarantined.select(quarantine_columns)) == [
        (2, 3, "B\tBrix\t2,5", "productivity")
    ]


def test_load_interrupted_between_table_writes_recovers_and_stays_idempotent(
    spark, output_dir
):
    with stopping_before(
        KeyedTable, "upsert", lambda table, _: table.path.endswith("quarantine")
    ):
        load_forecast_sheets(create_df(spark, INPUT_SHEETS_TABLE, UPLOADS), output_dir)
    result = load_forecast_sheets(
        create_df(spark, INPUT_SHEETS_TABLE, UPLOADS), output_dir
    )
    assert (result.accepted.count(), result.quarantined.count()) == (3, 1)
    mtimes_before = get_file_mtimes(output_dir)
    load_forecast_sheets(create_df(spark, INPUT_SHEETS_TABLE, UPLOADS), output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_plan_from_sheets_uses_latest_uploads_and_reports_unmatched_warehouses(
    spark, output_dir
):
    plan_from_sheets(
        create_df(spark, INPUT_SHEETS_TABLE, UPLOADS[:2]), output_dir, MORNING_SKELETON
    )
    result = plan_from_sheets(
        create_df(spark, INPUT_SHEETS_TABLE, UPLOADS[2:]), output_dir, MORNING_SKELETON
    )
    assert sorted_rows(result.summary) == [("A", MONDAY, 3, 6)]
    assert sorted_rows(result.lost_warehouses) == [("B", "no_utilization", 1, 0, 5)]


def test_handles_out_of_order_and_duplicate_revisions(spark, awkward_dir, output_dir):
    stored_forecast = StoredForecast(spark, output_dir)
    revisions_df = REVISIONS_TABLE.read(spark, awkward_dir)
    stored_forecast.load(ORDER_FORECAST_TABLE.read(spark, awkward_dir))
    for batch_filter in (
        "issued_at >= '2024-01-20'",
        "revision_id >= 300",
        "revision_id < 600",
        "revision_id < 600",
    ):
        StoredForecast(spark, output_dir).apply(revisions_df.filter(batch_filter))
    assert_matches_sql(stored_forecast.read(), awkward_dir, REVISED_FORECAST)
    assert_matches_sql(
        stored_forecast.quarantined(),
        awkward_dir,
        """SELECT DISTINCT * FROM forecast_revisions
           WHERE warehouse IS NULL OR forecast_date IS NULL OR forecast_hour IS NULL
              OR forecast_hour NOT BETWEEN 0 AND 23 OR forecasted_orders < 0""",
    )


def test_stale_revision_does_not_restore_deleted_hour(spark, output_dir):
    stored_forecast = StoredForecast(spark, output_dir)
    stored_forecast.load(
        create_df(
            spark, ORDER_FORECAST_TABLE, [("A", MONDAY, 8, 1), ("A", MONDAY, 8, 2)]
        )
    )
    stored_forecast.apply(
        create_df(
            spark, REVISIONS_TABLE, [(1, "A", MONDAY, 8, None, datetime(2024, 1, 6))]
        )
    )
    stored_forecast.apply(
        create_df(
            spark, REVISIONS_TABLE, [(2, "A", MONDAY, 8, 7, datetime(2024, 1, 5))]
        )
    )
    assert stored_forecast.read().isEmpty()


def test_incremental_replan_matches_full_recompute(spark, awkward_dir, tmp_path):
    forecast_df, utilization_df = read_planning_inputs(spark, awkward_dir)
    revisions_df = REVISIONS_TABLE.read(spark, awkward_dir)
    incremental_plan, full_plan = (
        StoredPlan(utilization_df, str(tmp_path / name), BACK_TO_BACK)
        for name in ("updated", "fresh")
    )
    incremental_plan.plan(forecast_df)
    incremental_plan.replan(apply_revisions(forecast_df, revisions_df), revisions_df)
    full_plan.plan(apply_revisions(forecast_df, revisions_df))
    assert sorted_rows(incremental_plan.read()) == sorted_rows(full_plan.read())


def test_replan_adds_and_removes_days_and_preserves_unrevised_days(spark, output_dir):
    stored_plan = StoredPlan(
        create_df(spark, UTILIZATION_TABLE, TARGETS), output_dir, MORNING_SKELETON
    )
    stored_plan.plan(
        create_df(
            spark, ORDER_FORECAST_TABLE, [("B", MONDAY, 8, 2), ("B", TUESDAY, 8, 0)]
        )
    )
    issued_at = datetime(2024, 1, 5)
    changes_df = stored_plan.replan(
        create_df(
            spark, ORDER_FORECAST_TABLE, [("B", MONDAY, 8, 100), ("B", WEDNESDAY, 8, 6)]
        ),
        create_df(
            spark,
            REVISIONS_TABLE,
            [
                (1, "B", TUESDAY, 8, None, issued_at),
                (2, "B", WEDNESDAY, 8, 6, issued_at),
            ],
        ),
    )
    assert sorted_rows(changes_df) == [
        ("B", TUESDAY, 8, 0, None),
        ("B", WEDNESDAY, 8, None, 3),
    ]
    assert sorted_rows(stored_plan.read()) == [
        ("B", MONDAY, 8, 1),
        ("B", WEDNESDAY, 8, 3),
    ]

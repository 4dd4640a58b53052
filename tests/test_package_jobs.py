"""Tests for package job outputs, idempotent reruns and recovery after interruption."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetwright.operators.packages.extract import EXTRACT_COLUMNS, weekly_extract
from fleetwright.plans import weekly
from fleetwright.plans.package_tables import (
    apply_new_snapshots,
    merge_new_dumps,
    store_snapshots,
)
from fleetwright.queries.audits_sql import EVENT_LOG, PACKAGE_STATES
from fleetwright.queries.defaults import AS_OF, BACKFILL_DATES, WEEK
from fleetwright.queries.weekly_extract import terminal_weekly_backfill
from fleetwright.queries.weekly_extract_sql import BACKFILLED_WEEKS, WEEKLY_EXTRACT
from fleetwright.sources import files
from fleetwright.sources.tables import (
    STATUS_HISTORY_TABLE,
    LEGACY_STATUS_HISTORY_TABLE,
    SNAPSHOTS_TABLE,
)
from fleetwright.weeks import Dump, ReportingWeek
from tests.awkward_tables import TEXTS
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    create_df,
    sorted_rows,
    corrupt_files,
    stopping_before,
    write_tables,
)


def make_delivered_package_row(
    package_id: str, server_time: datetime, **overrides
) -> dict:
    return {
        "package_id": package_id,
        "ds": "20240121",
        "venture": "PK",
        "is_pre_apollo": 0,
        "package_type": "Sales_order",
        "lvl1_current_status": "delivered",
        "lvl1_delivered_updated_ts": server_time,
        **overrides,
    }


@pytest.mark.parametrize("day", range(22, 29))
def test_all_days_of_week_map_to_same_reporting_week(day):
    week = ReportingWeek.as_of(date(2024, 1, day))
    assert (week.start, week.snapshot_ds, week.dump) == (
        date(2024, 1, 15),
        "20240121",
        Dump("20240122", "03"),
    )


def test_week_boundaries_are_inclusive_in_local_time(spark, tmp_path, output_dir):
    start = datetime(2024, 1, 15, 3)
    end = datetime(2024, 1, 22, 3, 0, 1)
    epsilon = timedelta(microseconds=1)
    server_times = {
        "too early": start - epsilon,
        "first": start,
        "last": end - epsilon,
        "too late": end,
    }
    input_dir = write_tables(
        tmp_path,
        package_snapshots=[
            make_delivered_package_row(*package) for package in server_times.items()
        ],
    )
    extract_df = weekly.extract_week(spark, input_dir, output_dir, AS_OF).select(
        "package_id", "terminal_status"
    )
    assert sorted_rows(extract_df) == [
        ("first", datetime(2024, 1, 15)),
        ("last", datetime(2024, 1, 22)),
    ]


def test_extract_supports_custom_venture_time_offsets(spark, tmp_path):
    package = make_delivered_package_row(
        "P1", datetime(2024, 1, 14, 23, 30), venture="JP"
    )
    input_dir = write_tables(tmp_path, package_snapshots=[package])
    snapshots_df = SNAPSHOTS_TABLE.read(spark, input_dir)
    events_df = weekly.read_events(spark, input_dir)
    extract_df = weekly_extract(
        snapshots_df, events_df, WEEK, minutes_behind={"JP": -60}
    )
    assert sorted_rows(extract_df.select("terminal_status")) == [
        (datetime(2024, 1, 15, 0, 30),)
    ]


@pytest.mark.parametrize("catalog_table", [None, "finished_packages"])
def test_extract_overwrites_entire_output_table(
    spark, awkward_dir, output_dir, catalog_table
):
    for as_of in (date(2024, 1, 17), AS_OF, AS_OF):
        extract_df = weekly.extract_week(
            spark, awkward_dir, output_dir, as_of, catalog_table
        )
    assert_matches_sql(extract_df, awkward_dir, WEEKLY_EXTRACT)


def test_csv_export_round_trips_strings_through_stdlib_reader(
    spark, awkward_dir, tmp_path, output_dir
):
    texts = [
        *TEXTS,
        '"',
        '""',
        "\r",
        "\t",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "NULL",
        "\\N",
        "x" * 5000,
    ]
    delivered_at = datetime(2024, 1, 16, 12)
    packages = [
        make_delivered_package_row(f"{i:02d}", delivered_at, tracking_number=text)
        for i, text in enumerate(texts)
    ]
    for input_dir in (awkward_dir, write_tables(tmp_path, package_snapshots=packages)):
        exported_df = weekly.export_extract(
            weekly.extract_week(spark, input_dir, output_dir, AS_OF), output_dir
        )
    rows = []
    for path in Path(output_dir, "weekly_extract_csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(EXTRACT_COLUMNS)
            rows += [
                (
                    row["package_id"],
                    row["tracking_number"] or None,
                    row["terminal_status"],
                )
                for row in reader
            ]
    assert sorted(rows) == [
        (f"{i:02d}", text or None, "2024-01-16 09:00:00")
        for i, text in enumerate(texts)
    ]
    assert sorted_rows(exported_df.select("package_id", "tracking_number")) == [
        row[:2] for row in sorted(rows)
    ]


def test_resumed_backfill_skips_completed_weeks_and_rewrites_partial_week(
    spark, awkward_dir, output_dir
):
    with stopping_before(files, "create_marker", lambda _, path: "2024-01-08" in path):
        weekly.backfill_weeks(spark, awkward_dir, output_dir, BACKFILL_DATES)
    completed_dir, partial_dir = (
        Path(output_dir, "weekly_extracts", f"week_start=2024-01-0{day}")
        for day in (1, 8)
    )
    completed_mtimes = get_file_mtimes(completed_dir)
    partial_mtimes = get_file_mtimes(partial_dir)
    assert_matches_sql(
        terminal_weekly_backfill(spark, awkward_dir, output_dir),
        awkward_dir,
        BACKFILLED_WEEKS,
    )
    assert get_file_mtimes(completed_dir) == completed_mtimes
    assert (
        partial_mtimes
        and not partial_mtimes.keys() & get_file_mtimes(partial_dir).keys()
    )


def test_backfill_redo_overwrites_only_target_week_even_with_empty_input(
    spark, awkward_dir, empty_dir, output_dir
):
    before = sorted_rows(
        weekly.backfill_weeks(spark, awkward_dir, output_dir, BACKFILL_DATES)
    )
    after = sorted_rows(
        weekly.backfill_weeks(spark, empty_dir, output_dir, [AS_OF], redo=True)
    )
    assert after == [row for row in before if row[0] != WEEK.start] != before


def test_snapshot_reload_overwrites_only_its_date_partition(spark, output_dir):
    def store_packages(*packages):
        rows = [{"package_id": package_id, "ds": ds} for package_id, ds in packages]
        return store_snapshots(
            create_df(spark, SNAPSHOTS_TABLE, rows), output_dir
        ).select("package_id", "ds")

    store_packages(("P1", "20240114"), ("P1", "20240121"))
    assert sorted_rows(store_packages(("P2", "20240121"))) == [
        ("P1", "20240114"),
        ("P2", "20240121"),
    ]


def test_dumps_merge_exactly_once_despite_reordering_and_interruption(
    spark, awkward_dir, output_dir
):
    events_df = weekly.read_events(spark, awkward_dir)
    merge_new_dumps(events_df.filter("hh = '02' AND source = 'current'"), output_dir)
    with stopping_before(files, "create_marker", lambda _, path: "20240115" in path):
        merge_new_dumps(events_df, output_dir)
    event_log = merge_new_dumps(events_df.filter("ds > '20240108'"), output_dir)
    assert_matches_sql(event_log.events, awkward_dir, EVENT_LOG)
    incomplete_df = events_df.filter(
        "package_id IS NULL OR action IS NULL OR event_at IS NULL"
    )
    assert sorted_rows(event_log.quarantined) == sorted_rows(incomplete_df)
    mtimes_before = get_file_mtimes(output_dir)
    merge_new_dumps(events_df, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_batched_dump_merge_resumes_after_last_completed_batch(
    spark, awkward_dir, output_dir
):
    events_df = weekly.read_events(spark, awkward_dir)
    with stopping_before(files, "create_marker", lambda _, path: "20240122" in path):
        merge_new_dumps(events_df, output_dir, dumps_per_step=2)
    altered_df = events_df.withColumn(
        "package_id",
        F.when(F.col("ds") == "20240122", F.col("package_id")).otherwise("gone"),
    )
    assert_matches_sql(
        merge_new_dumps(altered_df, output_dir, dumps_per_step=4).events,
        awkward_dir,
        EVENT_LOG,
    )


def test_snapshots_are_applied_exactly_once_despite_interruption(
    spark, awkward_dir, output_dir
):
    snapshots_df = SNAPSHOTS_TABLE.read(spark, awkward_dir)
    with stopping_before(files, "create_marker", lambda _, path: "20240121" in path):
        apply_new_snapshots(snapshots_df, output_dir)
    apply_new_snapshots(snapshots_df, output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    states_df = apply_new_snapshots(snapshots_df.filter("ds = '20240114'"), output_dir)
    assert_matches_sql(states_df, awkward_dir, PACKAGE_STATES)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_rejects_out_of_order_snapshot(spark, awkward_dir, output_dir):
    snapshots_df = SNAPSHOTS_TABLE.read(spark, awkward_dir)
    apply_new_snapshots(snapshots_df.filter("ds = '20240114'"), output_dir)
    with pytest.raises(ValueError, match="20240107 is older"):
        apply_new_snapshots(snapshots_df, output_dir)


def test_rerun_does_not_read_already_merged_partitions(spark, tmp_path, output_dir):
    event = ("P1", "PK", "shipped", datetime(2024, 1, 5), "20240108", "03")
    input_dir = tmp_path / "data"
    table_specs = {
        SNAPSHOTS_TABLE: ({"package_id": "P1", "ds": "20240107"}, ["ds"]),
        STATUS_HISTORY_TABLE: (event, ["ds", "hh"]),
        LEGACY_STATUS_HISTORY_TABLE: (event, ["ds", "hh"]),
    }
    for table, (row, partition_columns) in table_specs.items():
        create_df(spark, table, [row]).write.partitionBy(partition_columns).parquet(
            table.path(str(input_dir))
        )
    for _ in range(2):
        assert (
            merge_new_dumps(
                weekly.read_events(spark, str(input_dir)), output_dir
            ).events.count()
            == 2
        )
        assert (
            apply_new_snapshots(
                SNAPSHOTS_TABLE.read(spark, str(input_dir)), output_dir
            ).count()
            == 1
        )
        corrupt_files(input_dir.rglob("part-*"))

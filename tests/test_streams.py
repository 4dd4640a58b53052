"""Test that streaming results match batch results regardless of input batching, ordering and restarts."""

import shutil
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fleetwright.queries import streams, streams_sql
from fleetwright.queries.defaults import ALL_DAY, WEEK
from fleetwright.sources import files
from fleetwright.sources.tables import (
    ORDER_FORECAST_TABLE,
    STATUS_HISTORY_TABLE,
    REVISIONS_TABLE,
    UTILIZATION_TABLE,
)
from fleetwright.streaming import capacity, tracking
from fleetwright.streaming.runner import StreamJob
from tests.support import (
    add_file,
    assert_matches_sql,
    sorted_rows,
    corrupt_files,
    stopping_after,
    stopping_before,
    write_tables,
)

STREAMS = {
    streams.stream_shift_capacity: (ORDER_FORECAST_TABLE, streams_sql.SHIFT_CAPACITY),
    streams.stream_revision_shortfalls: (
        REVISIONS_TABLE,
        streams_sql.REVISION_SHORTFALLS,
    ),
    streams.stream_terminal_extract: (
        STATUS_HISTORY_TABLE,
        streams_sql.CLOSED_PACKAGES,
    ),
    streams.stream_hourly_outcomes: (STATUS_HISTORY_TABLE, streams_sql.HOURLY_OUTCOMES),
    streams.stream_stalled_packages: (STATUS_HISTORY_TABLE, streams_sql.STALLS),
    streams.stream_transit_times: (STATUS_HISTORY_TABLE, streams_sql.TRANSIT_TIMES),
}


def make_january_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def run_query_after_event(
    spark, query, data_dir: str, output_dir: str, action: str, event_time: datetime
) -> list[tuple]:
    add_file(
        data_dir,
        STATUS_HISTORY_TABLE,
        [("P1", "PK", action, event_time, "20240122", "03")],
    )
    return sorted_rows(query(spark, data_dir, output_dir))


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_restarts_do_not_lose_or_duplicate_records(
    spark, awkward_dir, tmp_path, output_dir, query
):
    table, sql = STREAMS[query]
    data_dir = str(
        shutil.copytree(
            awkward_dir,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(table.file_name),
        )
    )
    rows = pq.read_table(table.path(awkward_dir)).to_pylist()
    Random(3).shuffle(rows)
    add_file(data_dir, table, rows[0::3])
    query(spark, data_dir, output_dir)
    add_file(data_dir, table, rows[1::3])
    with stopping_before(files, "create_marker"):
        query(spark, data_dir, output_dir)
    add_file(data_dir, table, rows[2::3])
    with stopping_after(StreamJob, "_on_batch"):
        query(spark, data_dir, output_dir)
    assert_matches_sql(query(spark, data_dir, output_dir), awkward_dir, sql)


def test_running_stream_ingests_new_files_and_deduplicates_events(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path)
    job = tracking.build_hourly_outcomes_job(
        STATUS_HISTORY_TABLE.stream(spark, data_dir, batch_bytes=1), output_dir
    )
    streaming_query = job.start(interval="100 milliseconds")
    try:
        for unit_code, action in [
            ("P1", "delivered"),
            ("P1", "delivered"),
            ("P2", "delivery_failed"),
        ]:
            add_file(
                data_dir,
                STATUS_HISTORY_TABLE,
                [
                    (
                        unit_code,
                        "PK",
                        action,
                        make_january_timestamp(16, 12),
                        "20240122",
                        "03",
                    )
                ],
            )
            streaming_query.processAllAvailable()
        assert "rocksdb" in streaming_query.lastProgress.json
    finally:
        streaming_query.stop()
    assert sorted_rows(job.result.read()) == [
        ("PK", make_january_timestamp(16, 9), 1, 1, 0.5)
    ]
    assert len(list(Path(job.folder, "checkpoint", "commits").glob("[0-9]*"))) == 4


def test_late_events_shorten_then_retract_stall(spark, tmp_path, output_dir):
    query_args = (
        spark,
        streams.stream_stalled_packages,
        write_tables(tmp_path),
        output_dir,
    )
    assert run_query_after_event(*query_args, "created", make_january_timestamp(1)) == [
        ("P1", make_january_timestamp(1), None)
    ]
    assert run_query_after_event(
        *query_args, "delivered", make_january_timestamp(8)
    ) == [("P1", make_january_timestamp(1), make_january_timestamp(8))]
    assert run_query_after_event(*query_args, "shipped", make_january_timestamp(4)) == [
        ("P1", make_january_timestamp(4), make_january_timestamp(8))
    ]
    assert (
        run_query_after_event(
            *query_args, "out_for_delivery", make_january_timestamp(5)
        )
        == []
    )


def test_late_shipping_event_matches_previously_received_delivery(
    spark, tmp_path, output_dir
):
    query_args = (
        spark,
        streams.stream_transit_times,
        write_tables(tmp_path),
        output_dir,
    )
    assert (
        run_query_after_event(*query_args, "delivered", make_january_timestamp(3)) == []
    )
    assert run_query_after_event(*query_args, "shipped", make_january_timestamp(4)) == [
        ("P1", make_january_timestamp(4), None, None)
    ]
    assert run_query_after_event(*query_args, "shipped", make_january_timestamp(2)) == [
        ("P1", make_january_timestamp(2), make_january_timestamp(3), 86400)
    ]


def test_late_terminal_events_move_close_time_within_and_out_of_week(
    spark, tmp_path, output_dir
):
    package = {
        "package_id": "P1",
        "ds": "20240121",
        "is_pre_apollo": 0,
        "package_type": "Sales_order",
    }
    data_dir = write_tables(
        tmp_path,
        package_snapshots=[package | {"lvl1_current_status": "package_lost"}],
        legacy_status_history=[
            (
                "P1",
                "PK",
                "package_closed",
                make_january_timestamp(16, 3),
                "20240122",
                "03",
            )
        ],
    )
    query_args = (spark, streams.stream_terminal_extract, data_dir, output_dir)
    assert run_query_after_event(
        *query_args, "package_cancelled", make_january_timestamp(17, 3)
    ) == [("P1", "package_lost", make_january_timestamp(16))]
    assert run_query_after_event(
        *query_args, "package_lost", make_january_timestamp(18, 3)
    ) == [("P1", "package_lost", make_january_timestamp(18))]
    assert (
        run_query_after_event(
            *query_args, "package_closed", make_january_timestamp(14, 3)
        )
        == []
    )


def test_newer_revision_clears_alert_and_stale_revision_is_ignored(
    spark, tmp_path, output_dir
):
    slot = ("A", date(2024, 1, 22), 9)
    data_dir = write_tables(
        tmp_path,
        order_forecast=[(*slot, 16)],
        warehouse_utilization=[("A", "Alba", 1.0)],
    )

    def run_query_after_revision(
        revision_id: int, orders: int | None, issued_at: datetime
    ) -> list[tuple]:
        add_file(data_dir, REVISIONS_TABLE, [(revision_id, *slot, orders, issued_at)])
        return sorted_rows(
            streams.stream_revision_shortfalls(spark, data_dir, output_dir)
        )

    assert run_query_after_revision(1, 5, make_january_timestamp(19)) == [
        (*slot, 1, 5, 2)
    ]
    assert run_query_after_revision(2, None, make_january_timestamp(21)) == []
    assert run_query_after_revision(3, 9, make_january_timestamp(20)) == []


def test_different_weeks_and_streams_can_share_output_dir(spark, tmp_path, output_dir):
    package = {"package_id": "P1", "is_pre_apollo": 0, "package_type": "Sales_order"}
    events = [
        ("shipped", 2, "20240115"),
        ("package_lost", 9, "20240115"),
        ("package_lost", 16, "20240122"),
    ]
    data_dir = write_tables(
        tmp_path,
        package_snapshots=[
            package | {"lvl1_current_status": "package_lost", "ds": f"202401{day}"}
            for day in (14, 21)
        ],
        status_history=[
            ("P1", "PK", action, make_january_timestamp(day, 3), ds, "03")
            for action, day, ds in events
        ],
    )
    for week, day in ((WEEK, 16), (WEEK.previous, 9)):
        result_df = streams.stream_terminal_extract(spark, data_dir, output_dir, week)
        assert sorted_rows(result_df) == [
            ("P1", "package_lost", make_january_timestamp(day))
        ]
    assert sorted_rows(streams.stream_transit_times(spark, data_dir, output_dir)) == [
        ("P1", make_january_timestamp(2, 3), None, None)
    ]


def test_stream_rejects_restart_with_changed_settings(spark, empty_dir, output_dir):
    capacity.build_shift_capacity_job(
        ORDER_FORECAST_TABLE.stream(spark, empty_dir),
        UTILIZATION_TABLE.read(spark, empty_dir),
        output_dir,
        ALL_DAY,
    )
    with pytest.raises(ValueError, match="choose another output folder"):
        streams.stream_shift_capacity(spark, empty_dir, output_dir)


def test_single_event_batch_reads_only_affected_bucket(spark, tmp_path, output_dir):
    shipped_events = [
        (f"P{i}", "PK", "shipped", make_january_timestamp(2), "20240122", "03")
        for i in range(40)
    ]
    data_dir = write_tables(tmp_path, status_history=shipped_events)
    job = tracking.build_transit_times_job(
        STATUS_HISTORY_TABLE.stream(spark, data_dir), output_dir, buckets=4
    )
    (target_bucket,) = job.result.buckets_of(job.catch_up().filter("unit_code = 'P1'"))
    corrupt_files(
        path
        for path in Path(output_dir).rglob("bucket=*/part-*")
        if path.parent.name != f"bucket={target_bucket}"
    )
    add_file(
        data_dir,
        STATUS_HISTORY_TABLE,
        [("P1", "PK", "delivered", make_january_timestamp(3), "20240122", "03")],
    )
    job.start().awaitTermination()
    delivered_df = job.result.only([target_bucket]).read().dropna()
    assert sorted_rows(delivered_df) == [
        ("P1", make_january_timestamp(2), make_january_timestamp(3), 86400)
    ]

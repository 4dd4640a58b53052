"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path

import pytest

from fleetwright import cli
from fleetwright.queries.weekly_extract_sql import WEEKLY_EXTRACT
from tests.support import assert_matches_sql, sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_planning_from_text_files(tmp_path, output_dir, capsys):
    forecast_path = tmp_path / "orders.tsv"
    utilization_path = tmp_path / "targets.csv"
    forecast_path.write_text(
        "Hour\tWarehouse\tforecasted_orders\tDate\n8\tA\t36\t2024-01-08\n"
    )
    utilization_path.write_text("warehouse,city,potenial_utilization\nA,Alba,2\n")
    input_args = [
        "--forecast",
        str(forecast_path),
        "--utilization",
        str(utilization_path),
    ]
    cli.main(
        [
            "plan",
            *input_args,
            "--output",
            output_dir,
            "--shift",
            "8,11",
            "--buffer",
            "0.5",
            "--csv",
        ]
    )
    assert "1 warehouse days saved, 0 of them" in capsys.readouterr().out
    (csv_path,) = Path(output_dir, "summary_csv").glob("*.csv")
    assert (
        csv_path.read_text()
        == "EW,Date,capacity_shift_8_11,objective\nA,2024-01-08,9,36\n"
    )


def test_weekly_extract_and_backfill(spark, awkward_dir, output_dir):
    dir_args = ["--data", awkward_dir, "--output", output_dir]
    cli.main(["extract", *dir_args, "--as-of", "2024-01-28", "--csv"])
    cli.main(["backfill", *dir_args, "--as-of", "2024-01-17", "2024-01-22"])
    for subdir in ("weekly_extract", "weekly_extracts/week_start=2024-01-15"):
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{subdir}"), awkward_dir, WEEKLY_EXTRACT
        )
    assert list(Path(output_dir, "weekly_extract_csv").glob("*.csv"))


def test_query_accepts_option_overrides(spark, awkward_dir, output_dir):
    cli.main(
        [
            "query",
            "shift_demand",
            "--data",
            awkward_dir,
            "--output",
            output_dir,
            "--shift",
            "3,4",
        ]
    )
    output_df = spark.read.parquet(f"{output_dir}/shift_demand")
    assert sorted_rows(output_df.select("start_hour", "end_hour").distinct()) == [
        (3, 4)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["shift_demand", "--shift", "22,6"], "overnight"),
        (["planning_grid", "--buffer", "0.9"], "takes no --buffer"),
        (["rider_roster", "--set", "days=5"], "it has: working_days"),
    ],
)
def test_invalid_options_exit_with_error_message(
    awkward_dir, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        cli.main(["query", *arguments, "--data", awkward_dir])
    assert message in capsys.readouterr().err


def test_set_option_overrides_numeric_parameter(spark, awkward_dir, output_dir):
    cli.main(
        [
            "query",
            "courier_failure_ranking",
            "--data",
            awkward_dir,
            "--output",
            output_dir,
            "--set",
            "places=1",
        ]
    )
    assert sorted_rows(
        spark.read.parquet(f"{output_dir}/courier_failure_ranking")
        .select("place")
        .distinct()
    ) == [(1,)]


def test_missing_input_error_includes_path(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "planning_grid", "--data", str(tmp_path)])
    assert (
        f"no input at file:{tmp_path}/order_forecast.parquet" in capsys.readouterr().err
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_available_queries().keys()
    assert "riders_required" in descriptions and all(descriptions.values())

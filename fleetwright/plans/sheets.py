"""Load the planners' uploaded sheets into typed tables and build capacity plans from them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.forecast import sheets as parsing
from fleetwright.operators.forecast.checks import find_join_mismatches
from fleetwright.operators.forecast.riders import compute_rider_load
from fleetwright.operators.staffing.allocation import allocate
from fleetwright.operators.staffing.views import build_summary_view
from fleetwright.shifts import Skeleton
from fleetwright.sources import files
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.outputs import overwrite_parquet
from fleetwright.sources.scratch import materialize


class LoadedSheets(NamedTuple):
    """The contents of the typed table and its quarantine table after a load."""

    accepted: DataFrame
    quarantined: DataFrame


class SavedSheetPlan(NamedTuple):
    """The saved summary and the forecast warehouses that have no productivity target."""

    summary: DataFrame
    lost_warehouses: DataFrame


def load_forecast_sheets(sheets: DataFrame, output_dir: str) -> LoadedSheets:
    """Load new sheets into ``sheet_forecast``, quarantining rejected lines. Already loaded sheets are skipped."""
    parse = parsing.parse_forecast_sheets
    table = _open_sheet_keyed_table(
        parsing.get_accepted_lines(parse(sheets)),
        files.join_path(output_dir, "sheet_forecast"),
    )
    return _load_new_sheets(sheets, "forecast", parse, table, table.upsert)


def load_utilization_sheets(sheets: DataFrame, output_dir: str) -> LoadedSheets:
    """Store each warehouse's latest target in ``sheet_productivity``, regardless of load order."""
    parse = parsing.parse_utilization_sheets
    schema = parsing.get_latest_productivity(parse(sheets)).schema
    table = KeyedTable(
        sheets.sparkSession,
        files.join_path(output_dir, "sheet_productivity"),
        schema,
        ["warehouse"],
    )

    def merge_latest(new_lines: DataFrame) -> None:
        table.replace(
            parsing.get_latest_productivity(table.read().unionByName(new_lines))
        )

    return _load_new_sheets(sheets, "utilization", parse, table, merge_latest)


def plan_from_sheets(
    sheets: DataFrame, output_dir: str, skeleton: Skeleton, buffer: float = 1.0
) -> SavedSheetPlan:
    """Load the forecast and utilization sheets, then overwrite ``summary`` and ``lost_warehouses``."""
    latest_forecast = parsing.get_latest_forecast(
        load_forecast_sheets(sheets, output_dir).accepted
    )
    forecast = materialize(
        latest_forecast.drop("sheet_id", "line_no"), "latest-forecast"
    )
    targets = load_utilization_sheets(sheets, output_dir).accepted
    utilization = targets.withColumnRenamed("productivity", "potenial_utilization")
    summary = build_summary_view(
        allocate(compute_rider_load(forecast, utilization, buffer), skeleton), skeleton
    )
    unmatched_warehouses = find_join_mismatches(forecast, utilization).filter(
        F.col("forecast_rows") > 0
    )
    return SavedSheetPlan(
        overwrite_parquet(
            summary.sortWithinPartitions("Date", "EW"), output_dir, "summary"
        ),
        overwrite_parquet(unmatched_warehouses, output_dir, "lost_warehouses"),
    )


def _load_new_sheets(
    sheets: DataFrame,
    kind: str,
    parse: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    write_accepted: Callable[[DataFrame], None],
) -> LoadedSheets:
    """Parse sheets not yet marked as loaded, pass accepted lines to ``write_accepted`` and quarantine the rest.

    Sheets are marked as loaded last, so an interrupted load is retried on the next run. The writes are idempotent.
    """
    incoming_sheets = sheets.filter(F.col("sheet_kind") == kind)
    loaded_sheets = _open_sheet_keyed_table(
        incoming_sheets.select("sheet_id"), f"{table.path}_loaded"
    )
    new_sheets = incoming_sheets.join(loaded_sheets.read(), "sheet_id", "left_anti")
    lines = parse(new_sheets)
    quarantine = _open_sheet_keyed_table(
        parsing.get_rejected_lines(lines), f"{table.path}_quarantine"
    )
    if not new_sheets.isEmpty():
        lines = materialize(lines, "sheet-lines")
        write_accepted(parsing.get_accepted_lines(lines))
        quarantine.upsert(parsing.get_rejected_lines(lines))
        loaded_sheets.upsert(new_sheets)
    return LoadedSheets(table.read(), quarantine.read())


def _open_sheet_keyed_table(template_df: DataFrame, path: str) -> KeyedTable:
    return KeyedTable(template_df.sparkSession, path, template_df.schema, ["sheet_id"])

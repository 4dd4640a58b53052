"""Parse the planners' uploaded sheets, which are tab-separated text with a header row.

Missing or invalid cells become null, and lines with a null required column are not ``accepted``.
Parsing never raises, so a malformed sheet can't fail a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import floor_div
from fleetwright.functions.rules import first_match
from fleetwright.functions.text import null_if_blank, parse_cell
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import DAY_KEY

# Accepted header aliases for each column.
FORECAST_HEADERS = {
    "warehouse": ["Warehouse"],
    "forecast_date": ["Date"],
    "forecast_hour": ["Hour"],
    "forecasted_orders": ["ForecastedOrders", "forecasted_orders"],
}
UTILIZATION_HEADERS = {
    "warehouse": ["Warehouse", "warehouse"],
    "city": ["City", "city"],
    "productivity": ["PotentialUtilization", "potenial_utilization"],
}

# Regex patterns for validating cell values.
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_OF_DAY_PATTERN = "[01]?[0-9]|2[0-3]"
INTEGER_PATTERN = "[0-9]{1,9}"
DECIMAL_PATTERN = r"[0-9]{1,9}(\.[0-9]{1,9})?"

LINES_PER_BLOCK = 10_000


def parse_forecast_sheets(sheets: DataFrame) -> DataFrame:
    """Parse forecast sheets into one row per data line, with the four forecast columns."""
    cells_df = _extract_cells(sheets, "forecast", FORECAST_HEADERS)
    typed_df = cells_df.withColumns(
        {
            "warehouse": null_if_blank(F.col("warehouse")),
            "forecast_date": parse_cell(
                F.col("forecast_date"), ISO_DATE_PATTERN, "date"
            ),
            "forecast_hour": parse_cell(
                F.col("forecast_hour"), HOUR_OF_DAY_PATTERN, "int"
            ),
            "forecasted_orders": parse_cell(
                F.col("forecasted_orders"), INTEGER_PATTERN, "bigint"
            ),
        }
    )
    return _validate_required_columns(typed_df, required=list(FORECAST_HEADERS))


def parse_utilization_sheets(sheets: DataFrame) -> DataFrame:
    """Parse utilization sheets into one row per data line, with ``warehouse, city, productivity``."""
    cells_df = _extract_cells(sheets, "utilization", UTILIZATION_HEADERS)
    typed_df = cells_df.withColumns(
        {
            "warehouse": null_if_blank(F.col("warehouse")),
            "city": null_if_blank(F.col("city")),
            "productivity": F.nullifzero(
                parse_cell(F.col("productivity"), DECIMAL_PATTERN, "double")
            ),
        }
    )
    return _validate_required_columns(typed_df, required=["warehouse", "productivity"])


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines to load, with their typed values, sheet ID and line number."""
    return lines.filter("accepted").drop("raw_text", "unfit_column", "accepted")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with ``raw_text``, any parsed values and the first invalid column."""
    return lines.filter(~F.col("accepted")).drop("accepted")


def get_latest_forecast(accepted_lines: DataFrame) -> DataFrame:
    """Return the latest sheet's rows for each warehouse and date, so a new upload overwrites whole days."""
    latest_sheets_df = accepted_lines.groupBy(*DAY_KEY).agg(
        F.max("sheet_id").alias("sheet_id")
    )
    return lookup_join(
        accepted_lines, latest_sheets_df, [*DAY_KEY, "sheet_id"], "left_semi"
    )


def get_latest_productivity(accepted_lines: DataFrame) -> DataFrame:
    """Return the latest accepted line for each warehouse, by sheet ID and then line number."""
    latest_line = F.max(F.struct("sheet_id", "line_no", "city", "productivity")).alias(
        "line"
    )
    return (
        accepted_lines.groupBy("warehouse")
        .agg(latest_line)
        .select(
            "warehouse",
            "line.city",
            "line.productivity",
            "line.sheet_id",
            "line.line_no",
        )
    )


def _extract_cells(
    sheets: DataFrame, sheet_kind: str, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Split sheets of ``sheet_kind`` into non-empty data lines, with a string column per ``headers`` key."""
    header = F.split(F.regexp_extract("sheet_text", r"\A([^\n]*?)\r?\n", 1), "\t")
    positions = {
        name: _find_header_position(header, aliases)
        for name, aliases in headers.items()
    }
    lines_df = (
        sheets.filter(F.col("sheet_kind") == sheet_kind)
        .withColumns(positions)
        .select(
            "sheet_id",
            *positions,
            F.posexplode(F.split("sheet_text", r"\r?\n")).alias("at", "raw_text"),
        )
        .filter((F.col("at") > 0) & (F.col("raw_text") != ""))
        # Repartition by block of lines so that large sheets are parsed in parallel.
        .repartition("sheet_id", floor_div(F.col("at"), LINES_PER_BLOCK))
        .withColumn("cells", F.split("raw_text", "\t"))
    )
    return lines_df.select(
        "sheet_id",
        (F.col("at") + 1).alias("line_no"),
        *(F.try_element_at("cells", F.col(name)).alias(name) for name in headers),
        "raw_text",
    )


def _find_header_position(header: Column, aliases: Sequence[str]) -> Column:
    """Return the 1-based position of the first header cell in ``aliases``, or null if none matches."""
    matches = F.transform(header, lambda cell: cell.isin(*aliases))
    return F.nullifzero(F.array_position(matches, True)).cast("int")


def _validate_required_columns(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``unfit_column`` (the first null required column) and the ``accepted`` flag.

    ``raw_text`` is retained only for rejected lines.
    """
    first_invalid_column = first_match(
        (F.col(name).isNull(), name) for name in required
    )
    is_accepted = F.col("unfit_column").isNull()
    validated_df = lines.withColumn("unfit_column", first_invalid_column)
    return validated_df.withColumns(
        {"accepted": is_accepted, "raw_text": F.when(~is_accepted, F.col("raw_text"))}
    )

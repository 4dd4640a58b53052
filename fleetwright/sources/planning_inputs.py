"""Read the forecast and utilization inputs from Parquet or CSV, resolving known column aliases.

Column order and names may vary between files in a directory. Fractional order counts are preserved,
and every invalid row is returned with its rejection reason.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from fleetwright.functions.arithmetic import all_of
from fleetwright.functions.rules import is_false_or_null, first_match
from fleetwright.operators.forecast.riders import has_valid_productivity
from fleetwright.shifts import LAST_HOUR
from fleetwright.sources import files

# Canonical column names mapped to the aliases used in planners' files.
FORECAST_ALIASES = {
    "warehouse": "Warehouse",
    "forecast_date": "Date",
    "forecast_hour": "Hour",
    "forecasted_orders": "ForecastedOrders",
}
UTILIZATION_ALIASES = {
    "warehouse": "Warehouse",
    "city": "City",
    "potenial_utilization": "PotentialUtilization",
}

TEXT_SEPARATORS = {".csv": ",", ".tsv": "\t"}

# Above this limit a double can't represent every integer exactly. It also rules out infinity and NaN.
MAX_ORDERS = 2**53

# Captures lines whose field count differs from the header's. A decimal comma would otherwise truncate the value.
CORRUPT_RECORD_COLUMN = "broken_line"


class PlanningInput(NamedTuple):
    """Valid rows, and rejected rows with their first invalid column (``unfit_column``) and raw values (``cells``)."""

    accepted: DataFrame
    rejected: DataFrame


def read_forecast(spark: SparkSession, path: str) -> PlanningInput:
    """Read and validate the hourly order forecast. Orders are doubles unless the source type is integral."""
    raw_df = _load_raw(spark, path, FORECAST_ALIASES)
    has_integer_orders = isinstance(
        raw_df.schema["forecasted_orders"].dataType, IntegralType
    )
    hour = F.col("forecast_hour").try_cast("double")
    casts = {
        "warehouse": F.col("warehouse").cast("string"),
        "forecast_date": F.col("forecast_date").try_cast("date"),
        "forecast_hour": F.when(hour == F.rint(hour), hour.try_cast("int")),
        "forecasted_orders": F.col("forecasted_orders").try_cast(
            "bigint" if has_integer_orders else "double"
        ),
    }
    checks = {
        "warehouse": F.col("warehouse").isNotNull(),
        "forecast_date": F.col("forecast_date").isNotNull(),
        "forecast_hour": F.col("forecast_hour").between(0, LAST_HOUR),
        "forecasted_orders": F.col("forecasted_orders").between(0, MAX_ORDERS),
    }
    return _split_by_validity(raw_df, casts, checks)


def read_utilization(spark: SparkSession, path: str) -> PlanningInput:
    """Read and validate the productivity per warehouse."""
    casts = {
        "warehouse": F.col("warehouse").cast("string"),
        "city": F.col("city").cast("string"),
        "potenial_utilization": F.col("potenial_utilization").try_cast("double"),
    }
    checks = {
        "warehouse": F.col("warehouse").isNotNull(),
        "potenial_utilization": has_valid_productivity(),
    }
    return _split_by_validity(
        _load_raw(spark, path, UTILIZATION_ALIASES), casts, checks
    )


def _split_by_validity(
    raw_df: DataFrame, casts: Mapping[str, Column], checks: Mapping[str, Column]
) -> PlanningInput:
    checks = {CORRUPT_RECORD_COLUMN: F.col(CORRUPT_RECORD_COLUMN).isNull(), **checks}
    typed_df = raw_df.withColumns({**casts, "cells": F.to_json(F.struct("*"))})
    flagged_df = typed_df.withColumn(
        "unfit_column",
        first_match((is_false_or_null(check), name) for name, check in checks.items()),
    )
    accepted_df = typed_df.filter(all_of(checks.values())).select(*casts)
    return PlanningInput(accepted_df, flagged_df.dropna(subset="unfit_column"))


def _load_raw(spark: SparkSession, path: str, aliases: Mapping[str, str]) -> DataFrame:
    """Load the raw values under their canonical column names."""
    for suffix, separator in TEXT_SEPARATORS.items():
        if path.rstrip("/").lower().endswith(suffix) or files.has_glob_match(
            spark, files.join_path(path, f"*{suffix}")
        ):
            return _load_text(spark, path, separator, aliases)
    df = spark.read.option("mergeSchema", True).parquet(path)
    return _resolve_column_aliases(
        df.select("*", F.lit(None).cast("string")), df.columns, aliases, path
    )


def _load_text(
    spark: SparkSession, path: str, separator: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Load delimited files with one scan per distinct header, as Spark applies one header to all files in a scan."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    first_block_df = lines_df.filter(F.col("file_block_start") == 0).withColumn(
        "at", F.monotonically_increasing_id()
    )
    headers_df = (
        first_block_df.filter(F.col("value") != "")
        .groupBy("file_path")
        .agg(F.min_by("value", "at").alias("header"))
    )
    scans = [
        spark.createDataFrame(
            [], _build_string_schema([*aliases, CORRUPT_RECORD_COLUMN])
        ).limit(0)
    ]
    for header, uris in sorted(
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    ):
        column_names = next(csv.reader([header], delimiter=separator))
        reader = spark.read.schema(
            _build_string_schema(
                [
                    *(f"cell_{i}" for i in range(len(column_names))),
                    CORRUPT_RECORD_COLUMN,
                ]
            )
        )
        reader = reader.options(
            header=True,
            escape='"',
            multiLine=True,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        df = reader.csv(
            [files.escape_glob(unquote(uri)) for uri in sorted(uris)], sep=separator
        )
        scans.append(_resolve_column_aliases(df, column_names, aliases, min(uris)))
    return reduce(DataFrame.unionByName, scans)


def _build_string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _resolve_column_aliases(
    df: DataFrame, header: list[str], aliases: Mapping[str, str], path: str
) -> DataFrame:
    """Coalesce each column's aliases into its canonical name. Raise ``ValueError`` if a column is missing.

    ``df`` must contain the columns listed in ``header``, followed by the corrupt record column.
    """
    df = df.toDF(*map(str, range(len(header))), CORRUPT_RECORD_COLUMN)
    columns = []
    for name, alias in aliases.items():
        matches = [
            str(i)
            for i, source_name in enumerate(header)
            if source_name.strip().lower() in (name, alias.lower())
        ]
        if not matches:
            raise ValueError(f"{path} has no column {name} or {alias}")
        columns.append(F.coalesce(*matches).alias(name))
    return df.select(*columns, CORRUPT_RECORD_COLUMN)

"""Input tables. Each is stored in the data directory as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetwright.sources import files, schemas

MICRO_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class InputTable:
    """A named Parquet input table with an explicit schema."""

    name: str
    schema: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        return files.join_path(data_dir, self.file_name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a file stream, limiting each micro-batch to roughly ``batch_bytes``."""
        path = self.path(data_dir)
        if files.is_file(spark, path):
            # The file stream source accepts a directory or a glob pattern, but not a single file path.
            path = files.join_path(
                files.escape_glob(str(data_dir)), f"{{{self.file_name}}}"
            )
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
        )


ORDER_FORECAST_TABLE = InputTable("order_forecast", schemas.ORDER_FORECAST_SCHEMA)
UTILIZATION_TABLE = InputTable(
    "warehouse_utilization", schemas.WAREHOUSE_UTILIZATION_SCHEMA
)
REVISIONS_TABLE = InputTable("forecast_revisions", schemas.FORECAST_REVISIONS_SCHEMA)
INPUT_SHEETS_TABLE = InputTable("input_sheets", schemas.INPUT_SHEETS_SCHEMA)
SHIFT_SKELETONS_TABLE = InputTable("shift_skeletons", schemas.SHIFT_SKELETONS_SCHEMA)
CITY_SKELETONS_TABLE = InputTable("city_skeletons", schemas.CITY_SKELETONS_SCHEMA)
SNAPSHOTS_TABLE = InputTable("package_snapshots", schemas.PACKAGE_SNAPSHOTS_SCHEMA)
TRADE_LINES_TABLE = InputTable("trade_lines", schemas.TRADE_LINES_SCHEMA)
STATUS_HISTORY_TABLE = InputTable("status_history", schemas.STATUS_HISTORY_SCHEMA)
LEGACY_STATUS_HISTORY_TABLE = InputTable(
    "legacy_status_history", schemas.LEGACY_STATUS_HISTORY_SCHEMA
)


def read_planning_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the order forecast and warehouse utilization tables, which planning always uses together."""
    return ORDER_FORECAST_TABLE.read(spark, data_dir), UTILIZATION_TABLE.read(
        spark, data_dir
    )

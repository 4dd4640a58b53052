"""Parquet tables partitioned by day, week or dump and updated with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.sources import files

FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with the given ``schema``, stored at ``path`` in ``<column>=<value>`` partition directories."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        writer = df.select(self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.column)


class ResumableTable(PartitionedTable):
    """A date-partitioned table that tracks which partitions were fully written.

    A completion marker is created only after the data is written. It is stored in the partition directory
    and removed when the partition is overwritten, so a partial write is never treated as complete.
    """

    def finished_dates(self) -> set[date]:
        prefix = f"{self.column}="
        return {
            date.fromisoformat(name.removeprefix(prefix))
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix)
            and files.exists(
                self.spark, files.join_path(self.path, name, FINISHED_MARKER)
            )
        }

    def read(self) -> DataFrame:
        """Read only the completed partitions."""
        completed_dates = self.finished_dates()
        if not completed_dates:
            return self.spark.createDataFrame([], self.schema)
        return super().read().filter(F.col(self.column).isin(sorted(completed_dates)))

    def save_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` and mark them complete, truncating any with no rows in ``df``."""
        partition_dirs = [
            files.join_path(self.path, f"{self.column}={day.isoformat()}")
            for day in dates
        ]
        files_by_partition = {
            partition_dir: files.list_names(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        self.replace_partitions(df)
        for partition_dir, previous_files in files_by_partition.items():
            if (
                previous_files
                and files.list_names(self.spark, partition_dir) == previous_files
            ):
                df.drop(self.column).limit(0).write.parquet(
                    partition_dir, mode="overwrite"
                )
            files.create_marker(
                self.spark, files.join_path(partition_dir, FINISHED_MARKER)
            )

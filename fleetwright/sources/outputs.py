"""Overwrite-mode writers for job outputs. Each output has its own name under the job's output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwright.sources import files

# RFC 4180 quoting (expected by reporting tools), no whitespace trimming, and timestamps without a time zone.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def overwrite_parquet(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet output ``name`` and read it back."""
    path = files.join_path(output_dir, name)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_catalog_table(df: DataFrame, table_name: str) -> DataFrame:
    """Overwrite a table in the session catalog and read it back."""
    df.write.saveAsTable(table_name, format="parquet", mode="overwrite")
    return df.sparkSession.table(table_name)


def overwrite_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the CSV export ``name`` (if partitioned, only the partitions in ``df``) and read it all back."""
    path = files.join_path(output_dir, name)
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", partitionOverwriteMode="dynamic"
    )
    writer.save(path, "csv", mode="overwrite", partitionBy=partition_by)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Empty strings are read as null, and malformed records raise an error."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )

"""SparkSession factory with the project's default configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def build_session(app_name: str = "fleetwright") -> SparkSession:
    """Get or create a session with the Spark UI disabled. ``spark-submit`` or cluster config overrides the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""Job directories that are reused across runs and validated against the settings they were created with."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from fleetwright.sources import files

SETTINGS_FILE = "_settings.json"


def ensure_job_folder(
    spark: SparkSession, output_dir: str, job_name: str, **settings: object
) -> str:
    """Get or create the job's directory under ``output_dir``. Raise ``ValueError`` if its stored settings differ.

    Resuming from saved results with different settings would silently mix incompatible outputs.
    """
    job_dir = files.join_path(output_dir, job_name)
    settings_path = files.join_path(job_dir, SETTINGS_FILE)
    requested = {name: str(value) for name, value in settings.items()}
    if not files.exists(spark, settings_path):
        files.create_text(spark, settings_path, json.dumps(requested))
    elif (stored := json.loads(files.read_text(spark, settings_path))) != requested:
        raise ValueError(
            f"{job_dir} was made with {stored}, not {requested}: choose another output folder"
        )
    return job_dir

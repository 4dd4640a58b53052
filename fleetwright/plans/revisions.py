"""Incrementally apply forecast revisions to the stored forecast and shift plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.revisions import (
    get_invalid_revisions,
    is_valid_revision,
    get_latest_revisions,
)
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    compute_rider_load,
    filter_valid_forecast,
)
from fleetwright.operators.staffing.allocation import allocate_disjoint_shifts
from fleetwright.operators.staffing.views import diff_capacities
from fleetwright.shifts import Skeleton
from fleetwright.sources import files, schemas
from fleetwright.sources.job_folder import ensure_job_folder
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.scratch import materialize

SHIFT_PLAN_SCHEMA = (
    "warehouse string, forecast_date date, start_hour int, capacity bigint"
)


class StoredForecast:
    """A forecast table that is updated by merging batches of revisions.

    Each revised slot stores its revision, and withdrawn slots are kept as tombstones. Out-of-order
    older revisions and replayed batches therefore have no effect.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = StructType.fromDDL(schemas.FORECAST_REVISIONS_SCHEMA)
        self._slots = KeyedTable(
            spark, files.join_path(output_dir, "forecast"), schema, SLOT_KEY
        )
        self._quarantine = KeyedTable(
            spark,
            files.join_path(output_dir, "invalid_revisions"),
            schema,
            ["revision_id"],
        )

    def load(self, forecast: DataFrame) -> None:
        """Overwrite the table with the valid rows of ``forecast``."""
        null_revision_columns = {
            "revision_id": F.lit(None).cast("long"),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
        }
        self._slots.replace(
            filter_valid_forecast(forecast).withColumns(null_revision_columns)
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert revised slots and soft-delete withdrawn ones. Only changed slots are written."""
        self._quarantine.insert_missing(get_invalid_revisions(revisions))
        version = F.struct("issued_at", "revision_id")
        revised_slots = self._slots.read().filter(F.col("revision_id").isNotNull())
        incoming = get_latest_revisions(revisions).join(
            revised_slots.select(*SLOT_KEY, version.alias("stored")),
            list(SLOT_KEY),
            "left",
        )
        self._slots.upsert(
            incoming.filter(F.col("stored").isNull() | (version > F.col("stored")))
        )

    def read(self) -> DataFrame:
        """Return the current forecast, including the ``revision_id`` of each revised row."""
        active_slots = self._slots.read().filter(F.col("forecasted_orders").isNotNull())
        return active_slots.select(*SLOT_KEY, "forecasted_orders", "revision_id")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


class StoredPlan:
    """A stored plan of disjoint shifts that is recomputed only for revised warehouse days."""

    def __init__(
        self,
        utilization: DataFrame,
        output_dir: str,
        skeleton: Skeleton,
        buffer: float = 1.0,
    ) -> None:
        self._utilization = utilization
        self._skeleton = skeleton
        self._buffer = buffer
        path = ensure_job_folder(
            utilization.sparkSession,
            output_dir,
            "shift_plan",
            shifts=skeleton,
            buffer=float(buffer),
        )
        self._days = KeyedTable(
            utilization.sparkSession,
            path,
            StructType.fromDDL(SHIFT_PLAN_SCHEMA),
            DAY_KEY,
        )

    def plan(self, forecast: DataFrame) -> None:
        """Plan all days and overwrite the stored plan."""
        self._days.replace(self._allocate(forecast))

    def replan(self, forecast: DataFrame, revisions: DataFrame) -> DataFrame:
        """Upsert or delete the days affected by ``revisions``. ``forecast`` must already include the revisions.

        Returns the shifts whose capacity changed. Capacity is null where a day has no plan.
        """
        revised_days = materialize(
            revisions.filter(is_valid_revision()).select(*DAY_KEY).distinct(),
            "revised-days",
        )
        old_plan = lookup_join(self.read(), revised_days, DAY_KEY, "left_semi")
        self._days.upsert(
            self._allocate(lookup_join(forecast, revised_days, DAY_KEY, "left_semi")),
            clear=revised_days,
        )
        return diff_capacities(
            old_plan, lookup_join(self.read(), revised_days, DAY_KEY, "left_semi")
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _allocate(self, forecast: DataFrame) -> DataFrame:
        return allocate_disjoint_shifts(
            compute_rider_load(forecast, self._utilization, self._buffer),
            self._skeleton,
        )

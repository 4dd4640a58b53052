"""Find each event's successor without putting a key's whole history into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import floor_div
from fleetwright.functions.clock import to_ordinal_seconds

SLICE_SECONDS = 60


def with_next_event(
    events: DataFrame, key: str, time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of ``time_col`` and ``tiebreakers`` from the key's next event, if any.

    Events must be distinct. They are first ordered within time slices. Only the first and last event of
    each slice then enter a window over the whole key, so its partition size is bounded by the time range.
    """
    order_cols = [time_col, *tiebreakers]
    event = F.struct(*order_cols)
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_cols)
    sliced = events.withColumn(
        "_slice", floor_div(to_ordinal_seconds(F.col(time_col)), SLICE_SECONDS)
    )
    linked = sliced.withColumns(
        {
            "next": F.lead(event).over(slice_window),
            "_before": F.lag(time_col).over(slice_window),
        }
    )
    is_interior = F.col("_before").isNotNull() & F.col("next").isNotNull()
    # Interior events keep their slice; boundary events get a null slice so they share one partition per key.
    regrouped = linked.withColumn("_slice", F.when(is_interior, F.col("_slice")))
    return regrouped.withColumn(
        "next", F.coalesce("next", F.lead(event).over(slice_window))
    ).drop("_slice", "_before")

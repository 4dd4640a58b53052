"""Match the units of two queues in FIFO order, without exploding to one row per unit or using a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_fifo_queues(
    batches: DataFrame, partition_keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Split two queues at every batch boundary in either one and match the batches that overlap.

    Each input row is a batch, described in either ``left_col`` or ``right_col``, with the 1-based
    ``position`` of its last unit. Each column's values must ascend in queue order. Each row becomes the
    segment ending at that position, with its length in ``units`` (possibly 0) and both columns filled.
    Past the end of the shorter queue, that queue's column is null.
    """
    desc_window = Window.partitionBy(*partition_keys).orderBy(F.desc("position"))
    running_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    backfilled_cols = {
        queue_col: F.min(queue_col).over(running_window)
        for queue_col in (left_col, right_col)
    }
    units = F.col("position") - F.lead("position", default=0).over(desc_window)
    return batches.withColumns({**backfilled_cols, "units": units})

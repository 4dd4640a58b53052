"""Jobs that maintain the persistent package tables: daily snapshots, the event log and package state."""

from __future__ import annotations

import logging
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.operators.packages.histories import (
    EVENT_KEYS,
    filter_by_dumps,
    filter_incomplete_events,
    merge_into_log,
)
from fleetwright.operators.packages.snapshots import (
    PACKAGE_STATE_SCHEMA,
    update_package_state,
)
from fleetwright.sources import files, schemas
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.partitioned_table import PartitionedTable
from fleetwright.sources.tables import SNAPSHOTS_TABLE
from fleetwright.weeks import Dump

logger = logging.getLogger(__name__)

# All dumps in a batch are recorded in one file name, so the file name length limits the batch size.
MAX_DUMPS_PER_BATCH = 4

EVENT_LOG_SCHEMA = """
    source string, package_id string, action string, event_at timestamp_ntz,
    first_dump string, last_dump string
"""


class EventLog(NamedTuple):
    """The stored events and the incomplete rows that were quarantined."""

    events: DataFrame
    quarantined: DataFrame


def store_snapshots(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``ds`` partitions present in ``snapshots`` and return the full table.

    The table has the same name and schema as the input table, so ``output_dir`` can be used as a data directory.
    """
    schema = StructType.fromDDL(schemas.PACKAGE_SNAPSHOTS_SCHEMA)
    table = PartitionedTable(
        snapshots.sparkSession, SNAPSHOTS_TABLE.path(output_dir), schema, "ds"
    )
    table.replace_partitions(snapshots)
    return table.read()


def merge_new_dumps(
    events: DataFrame, output_dir: str, dumps_per_step: int = 1
) -> EventLog:
    """Merge unprocessed dumps into ``event_log``, oldest first, deduplicating events.

    Each dump is recorded in the same step that merges it, so a restart resumes from the next dump. If one
    source's dump arrives after the other's, it is merged separately. Dumps are full copies that touch every
    event, so each step rewrites the log; increase ``dumps_per_step`` to process a backlog faster. If the
    history tables are partitioned by dump, merged partitions are pruned.
    """
    if not 1 <= dumps_per_step <= MAX_DUMPS_PER_BATCH:
        raise ValueError(
            f"a step merges 1 to {MAX_DUMPS_PER_BATCH} dumps, not {dumps_per_step}"
        )
    spark = events.sparkSession
    event_log = KeyedTable(
        spark,
        files.join_path(output_dir, "event_log"),
        StructType.fromDDL(EVENT_LOG_SCHEMA),
        EVENT_KEYS,
    )
    dump_key = ["source", "ds", "hh"]
    quarantine = KeyedTable(
        spark, files.join_path(output_dir, "event_quarantine"), events.schema, dump_key
    )
    merged_dumps = [
        name.split(" ")
        for batch_id in event_log.applied_batches()
        for name in batch_id.split(",")
    ]
    merged_keys = [
        f"{source} {ds} {hh}" for ds, hh, *sources in merged_dumps for source in sources
    ]
    events = events.filter(~F.concat_ws(" ", *dump_key).isin(merged_keys))
    new_dumps = (
        events.select(dump_key)
        .distinct()
        .groupBy("ds", "hh")
        .agg(F.sort_array(F.collect_list("source")))
    )
    dump_names = {
        Dump(ds, hh): " ".join([ds, hh, *sources])
        for ds, hh, sources in new_dumps.collect()
    }
    for batch in batched(sorted(dump_names), dumps_per_step):
        batch_id = ",".join(dump_names[dump] for dump in batch)
        quarantine.upsert(filter_incomplete_events(filter_by_dumps(events, batch)))
        event_log.replace(merge_into_log(event_log.read(), events, batch), batch_id)
        logger.info("merged dumps %s into %s", batch_id, event_log.path)
    return EventLog(event_log.read(), quarantine.read())


def apply_new_snapshots(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Apply unprocessed snapshots to ``package_state``, oldest first, and return the updated table.

    Status changes can only be counted in order, so a snapshot older than one already applied is rejected.
    If the snapshots are partitioned by day, applied partitions are pruned.
    """
    path = files.join_path(output_dir, "package_state")
    state = KeyedTable(
        snapshots.sparkSession,
        path,
        StructType.fromDDL(PACKAGE_STATE_SCHEMA),
        ["package_id"],
    )
    applied_days = state.applied_batches()
    new_days = sorted(
        ds
        for (ds,) in snapshots.filter(~F.col("ds").isin(applied_days))
        .select("ds")
        .distinct()
        .collect()
    )
    if applied_days and new_days and new_days[0] < max(applied_days):
        raise ValueError(
            f"snapshot {new_days[0]} is older than {max(applied_days)}: rebuild into a new folder"
        )
    for ds in new_days:
        state.replace(update_package_state(state.read(), snapshots, ds), ds)
        logger.info("applied snapshot %s to %s", ds, path)
    return state.read()

"""Shared runner that applies the updated rows of a streaming aggregation to a result table.

Late rows must never be dropped, so there are no watermarks and state is retained indefinitely, in
RocksDB unless the session configures another state store. Unlike ``dropDuplicates`` and per-key
stateful functions, aggregations use a map-side combine, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwright.sources import files
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.outputs import overwrite_parquet

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains ``result``, with its checkpoint and tables in a dedicated ``folder``.

    ``apply`` receives the rows of ``aggregate`` updated by a micro-batch, and the batch name. On restart,
    Spark replays the in-flight batch with the same rows and name, so ``apply`` must be idempotent.
    If it is omitted, the updated rows are upserted directly.
    """

    aggregate: DataFrame
    result: KeyedTable
    folder: str
    apply: Callable[[DataFrame, str], None] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.aggregate.writeStream.outputMode("update")
            .option("checkpointLocation", files.join_path(self.folder, "checkpoint"))
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        # The query copies the session config on start, so the caller's config can be restored immediately.
        conf = self.aggregate.sparkSession.conf
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the stored result."""
        self.start().awaitTermination()
        return self.result.read()

    def _on_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch {batch_id}"
        if self.apply is None:
            self.result.upsert(changes_df, batch_name)
            return
        # Materialize the changes so they are computed once and can be joined in the caller's session. The
        # streaming session disables adaptive query execution, and therefore skew join handling.
        overwrite_parquet(changes_df, self.folder, "last_changes")
        materialized_df = self.result.spark.read.schema(changes_df.schema).parquet(
            files.join_path(self.folder, "last_changes")
        )
        self.apply(materialized_df, batch_name)

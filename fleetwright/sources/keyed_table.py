"""Merge-on-read upserts on plain Parquet: changes are appended, and reads return the latest rows per key.

Each write goes to a new directory and becomes visible only once its commit marker exists. An interrupted
write leaves the table unchanged, and write cost scales with the size of the changes rather than the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources import files

WHOLE, CHANGES = "whole", "changes"
TOMBSTONE_FIELD = StructField("_cleared", BooleanType())


class Commit(NamedTuple):
    """A committed write. All four fields are encoded in its marker's file name."""

    number: int
    kind: str
    folder: str
    batch: str

    @classmethod
    def from_marker(cls, name: str) -> Commit:
        number, kind, folder, batch_id = name.split("-", 3)
        return cls(int(number), kind, folder, unquote(batch_id))

    @property
    def marker(self) -> str:
        return (
            f"{self.number:09d}-{self.kind}-{self.folder}-{quote(self.batch, safe='')}"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with the given ``schema``, stored at ``path``.

    A key may have multiple rows, but key columns must not be null. A commit can record its input
    ``batch_id`` so that a restarted job knows which batches were applied. After ``compact_after`` upserts
    the table is compacted with a full rewrite to keep reads fast.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later commits don't affect the returned DataFrame."""
        commits = self._current_writes()
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._scan(commits)
        if len(commits) > 1:
            latest_commits_df = (
                self._scan(commits[1:])
                .groupBy(*self.key)
                .agg(F.max("_write").alias("_latest"))
            )
            df = lookup_join(df, latest_commits_df, self.key, "left")
            df = df.filter(
                F.col("_latest").isNull() | (F.col("_write") == F.col("_latest"))
            )
        return df.filter(F.col(TOMBSTONE_FIELD.name).isNull()).select(self.schema.names)

    def applied_batches(self) -> set[str]:
        return {commit.batch for commit in self._writes()}

    def replace(self, df: DataFrame, batch_id: str = "unnamed") -> None:
        """Overwrite the table with ``df``, which may be derived from ``read()``."""
        self._commit(df.select(self.schema.names), WHOLE, batch_id)

    def initialize(self, df: DataFrame) -> None:
        """Populate the table with ``df`` if it has no commits yet."""
        if not self._writes():
            self.replace(df)

    def upsert(
        self, df: DataFrame, batch_id: str = "unnamed", clear: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in ``df``, and delete keys that are in ``clear`` but not in ``df``."""
        changes_df = df.select(self.schema.names)
        if clear is not None:
            tombstones_df = clear.select(
                *self.key, F.lit(True).alias(TOMBSTONE_FIELD.name)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, CHANGES, batch_id)
        self._compact(batch_id)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self.upsert(df.join(self.read(), list(self.key), "left_anti"))

    def superseded_folders(self) -> list[str]:
        """Return the data directories that new reads no longer need. Deletion is left to a retention job."""
        active_commits = self._current_writes()
        return [
            self._data(commit.folder)
            for commit in self._writes()
            if commit not in active_commits
        ]

    def _compact(self, batch_id: str) -> None:
        if len(self._current_writes()) > self.compact_after:
            self.replace(self.read(), batch_id)

    def _commit(self, df: DataFrame, kind: str, batch_id: str) -> None:
        next_number = max((commit.number for commit in self._writes()), default=0) + 1
        commit = Commit(next_number, kind, self._save(df), batch_id)
        files.create_marker(
            self.spark, files.join_path(self.path, "writes", commit.marker)
        )

    def _save(self, df: DataFrame) -> str:
        """Write ``df`` to a new data directory and return the directory name."""
        folder = uuid.uuid4().hex
        df.write.parquet(self._data(folder))
        return folder

    def _writes(self) -> list[Commit]:
        markers = files.list_names(self.spark, files.join_path(self.path, "writes"))
        return [Commit.from_marker(name) for name in markers]

    def _current_writes(self) -> list[Commit]:
        """Return the latest full overwrite, if any, and all subsequent commits."""
        commits = self._writes()
        last_overwrite = max(
            (commit.number for commit in commits if commit.kind == WHOLE), default=0
        )
        return [commit for commit in commits if commit.number >= last_overwrite]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._rows_of, commits))

    def _rows_of(self, commit: Commit) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(self._data(commit.folder)).withColumn(
            "_write", F.lit(commit.number)
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, TOMBSTONE_FIELD])

    def _data(self, folder: str) -> str:
        return files.join_path(self.path, "data", folder)

"""A hash-bucketed keyed table, so small updates read and compact only the affected buckets."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.sources.keyed_table import WHOLE, KeyedTable, Commit

DEFAULT_NUM_BUCKETS = 32

# A commit's buckets are encoded as a bitmask in its directory name, which limits the bucket count.
MAX_BUCKETS = 512


@dataclass(frozen=True)
class BucketedTable(KeyedTable):
    """A keyed table hash-partitioned into ``buckets`` buckets on the first key column.

    If ``scope`` is set, both reads and writes are restricted to those buckets.
    """

    buckets: int = DEFAULT_NUM_BUCKETS
    scope: frozenset[int] | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"a table has 1 to {MAX_BUCKETS} buckets, not {self.buckets}"
            )

    def buckets_of(self, df: DataFrame) -> frozenset[int]:
        return frozenset(
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        )

    def only(self, buckets: Iterable[int]) -> BucketedTable:
        return replace(self, scope=frozenset(buckets))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets))

    def _in_scope(self) -> set[int]:
        return set(range(self.buckets) if self.scope is None else self.scope)

    def _save(self, df: DataFrame) -> str:
        folder = (
            f"{uuid.uuid4().hex}_{sum(1 << bucket for bucket in self._in_scope()):x}"
        )
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(self._data(folder), partitionBy="bucket")
        return folder

    def _live_buckets(self) -> dict[Commit, set[int]]:
        """Map each active commit, oldest first, to the buckets in which it has not been superseded."""
        buckets_by_commit, remaining_buckets = {}, self._in_scope()
        for commit in reversed(self._writes()):
            bucket_mask = int(commit.folder.rpartition("_")[2], 16)
            if active_buckets := {
                bucket for bucket in remaining_buckets if bucket_mask >> bucket & 1
            }:
                buckets_by_commit[commit] = active_buckets
                if commit.kind == WHOLE:
                    remaining_buckets -= active_buckets
        return dict(reversed(buckets_by_commit.items()))

    def _current_writes(self) -> list[Commit]:
        return list(self._live_buckets())

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        buckets_by_commit = self._live_buckets()
        commit_dfs = (
            self._rows_of(commit).filter(
                F.col("bucket").isin(buckets_by_commit[commit])
            )
            for commit in commits
        )
        return reduce(DataFrame.unionByName, commit_dfs)

    def _stored_schema(self) -> StructType:
        return super()._stored_schema().add("bucket", "integer")

    def _compact(self, batch_id: str) -> None:
        commit_counts = Counter(
            bucket for buckets in self._live_buckets().values() for bucket in buckets
        )
        if buckets_to_compact := [
            bucket
            for bucket, count in commit_counts.items()
            if count > self.compact_after
        ]:
            self.only(buckets_to_compact).replace(
                self.only(buckets_to_compact).read(), batch_id
            )

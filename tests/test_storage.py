"""Tests for keyed tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from fleetwright.sources import files, scratch
from fleetwright.sources.bucketed_table import BucketedTable
from fleetwright.sources.keyed_table import KeyedTable
from tests.support import sorted_rows, stopping_before


@pytest.fixture
def table(spark, output_dir):
    return KeyedTable(
        spark,
        output_dir,
        StructType.fromDDL("key string, value bigint"),
        ["key"],
        compact_after=3,
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pa.table(dict(zip(["key", "value"], zip(*pairs))))
    )


def test_read_returns_only_latest_rows_per_key(table, rows):
    assert table.read().isEmpty()
    table.replace(rows(("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", 4)))
    table.upsert(rows(("b", 5), ("d", 6), ("d", 7)), clear=rows(("b", 0), ("c", 0)))
    assert sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("d", 6),
        ("d", 7),
    ]


def test_uncommitted_write_is_not_visible(table, rows):
    table.replace(rows(("a", 1)), "first/batch: 1-2")
    with stopping_before(files, "create_marker"):
        table.upsert(rows(("a", 2)), "second")
    assert sorted_rows(table.read()) == [("a", 1)]
    assert table.applied_batches() == {"first/batch: 1-2"}


def test_compaction_preserves_rows_batch_ids_and_earlier_snapshots(table, rows):
    table.upsert(rows(("a", 0), ("gone", 0)), "0")
    snapshot_df = table.read()
    for batch_id in range(1, 6):
        table.upsert(rows(("a", batch_id)), str(batch_id), clear=rows(("gone", 0)))
    assert sorted_rows(table.read()) == [("a", 5)]
    assert sorted_rows(snapshot_df) == [("a", 0), ("gone", 0)]
    assert table.applied_batches() == set("012345")
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(directory).name for directory in table.superseded_folders()}
    assert (
        len(active_dirs) == 3
        and len(superseded_dirs) == 4
        and not active_dirs & superseded_dirs
    )


def test_compacts_only_frequently_updated_bucket(table, rows):
    bucketed_table = BucketedTable(
        table.spark, table.path, table.schema, table.key, compact_after=2, buckets=4
    )
    initial_rows = [(key, 0) for key in "abcdefgh"]
    bucketed_table.upsert(rows(*initial_rows))
    (hot_bucket,) = bucketed_table.buckets_of(rows(("a", 0)))
    for value in (1, 2):
        bucketed_table.only([hot_bucket]).upsert(rows(("a", value)))
    assert sorted_rows(bucketed_table.read()) == [("a", 2), *initial_rows[1:]]
    assert len(bucketed_table.superseded_folders()) == 2
    bucket_dirs = [path.name for path in Path(table.path).rglob("bucket=*")]
    assert all(
        bucket_dirs.count(name) == (4 if name == f"bucket={hot_bucket}" else 1)
        for name in bucket_dirs
    )


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda directory: setattr(context, "folder", directory)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert scratch.make_scratch_path(
        make_stub_session("yarn", "hdfs:///shared"), "plan"
    ).startswith("hdfs:///shared/plan-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(make_stub_session(master, None))


def test_local_mode_falls_back_to_single_temp_dir():
    session = make_stub_session("local[2]", None)
    assert Path(scratch.get_scratch_root(session)).is_dir()
    assert scratch.get_scratch_root(session) == scratch.get_scratch_root(session)

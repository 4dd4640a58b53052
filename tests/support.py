"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetwright.sources import tables
from fleetwright.sources.tables import InputTable

TABLES = [value for value in vars(tables).values() if isinstance(value, InputTable)]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

STOP_MESSAGE = "stopped by the test"

Rows = Iterable[tuple | dict]


def create_arrow_table(table: InputTable, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing columns are null."""
    fields = (field.split() for field in table.schema.split(","))
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: InputTable, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def add_file(data_dir: Path | str, table: InputTable, rows: Rows) -> None:
    """Atomically add a Parquet file to the table's directory."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **rows_by_table: Rows) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in TABLES:
        add_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    rows = (tuple(record.values()) for record in collect_records(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_records(result: DataFrame | pa.Table, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in collect_records(result):
        groups[tuple(record[key] for key in keys)].append(record)
    return dict(groups)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite the files with invalid data so that any job reading them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_text("made up for the test: reading this file fails")


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@contextmanager
def stopping_before(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch the function to raise before any call whose arguments satisfy ``when``, and expect the job to fail."""
    original_func = getattr(owner, name)

    def fail_or_call(*args):
        if when(*args):
            raise RuntimeError(STOP_MESSAGE)
        return original_func(*args)

    with mock.patch.object(owner, name, fail_or_call), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


@contextmanager
def stopping_after(owner: object, name: str) -> Iterator[None]:
    """Patch the function to raise after its first call completes, and expect the job to fail."""
    original_func = getattr(owner, name)

    def call_then_fail(*args):
        original_func(*args)
        raise RuntimeError(STOP_MESSAGE)

    with mock.patch.object(owner, name, call_then_fail), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield

"""Helpers and small corpora for the LLM tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright.llm.tables import DOCUMENTS, PAGES

Document = tuple[int | None, str | None]

# Column names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    *(
        "doc_order",
        "_doc_order",
        "Doc_Variant",
        "fields",
        "spans",
        "shared",
        "utf8",
        "dropped",
        "rows",
        "root",
    ),
    *(
        "node",
        "count",
        "hash",
        "line",
        "given",
        "digest",
        "candidates",
        "features",
        "_key_hash",
        "odd.name",
    ),
)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string", partitions)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_NAMES, *output_columns)}
    )


def assert_input_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def generate_text(words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"wö{rng.randrange(vocabulary)}" for _ in range(words))


def awkward_corpus() -> list[Document]:
    """Return a corpus with duplicate texts, rows and IDs, shared passages, repetition, nulls and one very long text."""
    passage = generate_text(120, 1)
    duplicate_text = generate_text(200, 2)
    long_text = generate_text(30_000, 3)
    return [
        (5, f"{generate_text(40, 4)}\n{passage}\t{generate_text(40, 5)}"),
        (3, f"{generate_text(10, 6)} {passage}"),
        (-7, f"  {passage[:400]}\x0b\x0c{generate_text(70, 7)}\u00a0\r\n"),
        *((doc_id, duplicate_text) for doc_id in (20, 12, 31)),
        (40, duplicate_text.replace(duplicate_text.split()[100], "changed")),
        (41, "again " * 400),
        (42, "again " * 90 + "and " + "again " * 60),
        (43, "a" * 5000),
        (44, generate_text(600, 8, vocabulary=2)),
        (45, generate_text(600, 9, vocabulary=2)),
        (50, long_text),
        (51, f"{long_text[-3000:]} {long_text[:3000]}"),
        *[(60, f"{generate_text(80, 10)} {passage}")] * 3,
        (61, generate_text(90, 11)),
        (61, f"{generate_text(90, 11)} more"),
        (70, None),
        (71, ""),
        (72, " \n "),
        (73, "short"),
        (None, f"{passage} {generate_text(60, 12)}"),
        (None, None),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = {node: {node} for node in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        min(
            (ids[member] for member in components[node] if ids[member] is not None),
            default=None,
        )
        for node in components
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, PAGES):
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()

"""Shared helpers and conventions for document operators.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

- All input rows and columns are preserved. Existing columns with the output names are overwritten.
- Null text is treated as empty, and null ids sort last.
- Rows with the same id and text are the same document and get the same result.
- Rows with the same id but different text are different documents.
- Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ("doc_order", "doc_variant")
DOC_KEY_SCHEMA = "doc_order bigint, doc_variant int"

_NULL_ID_SORT_KEY = 2**63 - 1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def key_columns(key_names: tuple[str, ...] = DOC_KEY) -> list[Column]:
    sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias(key_names[0]), F.hash(text_bytes()).alias(key_names[1])]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as binary."""
    return docs_df.select(*key_columns(), text_bytes().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_doc_key(docs_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join ``attributes_df``, which must have at most one row per ``DOC_KEY``. Unmatched documents get nulls."""
    join_keys = tuple(unique_column_name(docs_df, name) for name in DOC_KEY)
    value_columns = [name for name in attributes_df.columns if name not in DOC_KEY]
    keyed_df = docs_df.select("*", *key_columns(join_keys)).drop(*value_columns)
    return keyed_df.join(
        attributes_df.withColumnsRenamed(dict(zip(DOC_KEY, join_keys))),
        list(join_keys),
        "left",
    ).drop(*join_keys)


def hash_join_on_doc_key(docs_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Run ``join_on_doc_key`` as a shuffle hash join, for a narrow ``attributes_df`` covering most documents.

    Documents are the streamed side, so their text is never sorted or spilled. The hint also prevents
    broadcasting the attributes, whose size may be underestimated because of compression.
    """
    return join_on_doc_key(docs_df, attributes_df.hint("shuffle_hash"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, overwriting any column with the same name."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_preserving_columns(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters documents or rewrites ``text``, returning only the original columns.

    The original columns are packed into a struct so that columns added by ``transform`` cannot overwrite them.
    """
    transformed_df = transform(
        docs_df.select("doc_id", "text", F.struct("*").alias("given"))
    )
    columns = (
        F.col("text") if name.lower() == "text" else F.col("given")[name]
        for name in docs_df.columns
    )
    return transformed_df.select(*columns).toDF(*docs_df.columns)

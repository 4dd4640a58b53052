"""Drop boilerplate lines shared by many documents, such as menus and footers.

Two Bloom filters identify line hashes seen at least twice (``bloom.build_duplicate_filter``). Only these
candidate lines are shuffled. They are then counted by text rather than by hash, so the result is exact.

Python workers only hash lines and return Bloom filter words or line numbers. Lines are removed with built-in
functions, because round-tripping full texts through a worker fills its socket buffers in both directions and
can deadlock the task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import get_lengths, lengths_to_offsets, hash_words
from fleetwright.llm.batches import limit_arrow_batches
from fleetwright.llm.bloom import (
    MAX_FILTER_BYTES,
    build_duplicate_filter,
    might_contain,
)
from fleetwright.llm.documents import (
    DOC_KEY,
    hash_join_on_doc_key,
    unique_column_name,
    select_keyed_texts,
    text_bytes,
)
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

# Maps each byte to one character, so splitting preserves bytes that are not valid UTF-8.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop lines whose key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.

    Lines are split on line feeds. A line's key is its text with ASCII whitespace trimmed and A-Z lowercased.
    With ``keep_first``, each key's first occurrence in the document with the lowest id is retained.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``. A null or empty text counts as one empty
    line, and texts are never truncated. Duplicate rows count as one document, different texts with the same id
    count as separate documents, and null ids sort last. Existing output columns are overwritten.
    """
    if min_documents < 2:
        raise ValueError("a common line is in at least two documents")
    candidates = materialize(
        suspected_lines(docs, max_filter_bytes).filter(F.length("line") >= min_length),
        "lines",
    )
    common_lines = find_common_lines(candidates, min_documents)
    is_first = F.struct(*DOC_KEY, F.col("numbers")[0].alias("number")) == F.col("first")
    line_numbers = F.when(
        is_first & keep_first, F.slice("numbers", 2, F.size("numbers"))
    ).otherwise(F.col("numbers"))
    dropped_col = unique_column_name(docs, "dropped")
    dropped_by_doc = (
        lookup_join(candidates, materialize(common_lines, "common-lines"), ["line"])
        .groupBy(*DOC_KEY)
        .agg(F.flatten(F.collect_set(line_numbers)).alias(dropped_col))
    )
    output_columns = {
        "n_lines": _line_count(),
        "n_dropped": F.coalesce(
            F.array_size(F.array_distinct(dropped_col)), F.lit(0)
        ).cast("bigint"),
        "kept_text": _drop_lines(F.col(dropped_col)),
    }
    return (
        hash_join_on_doc_key(docs, dropped_by_doc)
        .withColumns(output_columns)
        .drop(dropped_col)
    )


def suspected_lines(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``DOC_KEY``, ``line`` key and line ``numbers`` for each candidate duplicate, with no false negatives."""
    limit_arrow_batches(docs.sparkSession)
    texts = select_keyed_texts(docs)
    total_lines = docs.agg(F.sum(_line_count())).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        texts.select("text"), total_lines, max_filter_bytes, hashes_of=_hash_lines
    )
    with_candidates = texts.withColumn(
        "suspects",
        _candidate_line_numbers(
            docs.sparkSession.sparkContext.broadcast(duplicate_filter)
        ),
    )

    def add_line_keys(lines: Column) -> Column:
        return F.transform(
            "suspects",
            lambda line_numbers: F.struct(
                _line_key(lines[line_numbers[0]]), line_numbers
            ),
        )

    keyed_candidates = F.when(F.size("suspects") > 0, _apply_to_lines(add_line_keys))
    return with_candidates.select(
        *DOC_KEY, F.inline(keyed_candidates).alias("line", "numbers")
    )


def find_common_lines(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``line`` key that meets ``min_documents``, with its ``documents`` count and ``first`` position."""
    positions = candidates.select(
        "line", F.struct(*DOC_KEY, F.col("numbers")[0].alias("number")).alias("place")
    ).distinct()
    counts = positions.groupBy("line").agg(
        F.count("*").alias("documents"), F.min("place").alias("first")
    )
    return counts.filter(F.col("documents") >= min_documents)


def _normalize_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        [line.strip() for line in text.lower().split(b"\n")]
        for text in texts.to_pylist()
    ]


def _hash_lines(batch: pa.RecordBatch) -> np.ndarray:
    return hash_words(list(chain.from_iterable(_normalize_lines(batch["text"]))))


def _find_candidate_lines(texts: pa.Array, twice_seen: np.ndarray) -> pa.Array:
    keys_by_text = _normalize_lines(texts)
    keys = list(chain.from_iterable(keys_by_text))
    offsets = lengths_to_offsets(get_lengths(keys_by_text))
    hits = np.flatnonzero(might_contain(twice_seen, hash_words(keys)))
    rows = np.searchsorted(offsets, hits, "right") - 1
    line_numbers = [defaultdict(list) for _ in keys_by_text]
    for hit, row, line_number in zip(
        hits.tolist(), rows.tolist(), (hits - offsets[rows]).tolist()
    ):
        line_numbers[row][keys[hit]].append(line_number)
    return pa.array(
        [list(by_key.values()) for by_key in line_numbers],
        pa.list_(pa.list_(pa.int32())),
    )


def _candidate_line_numbers(twice_seen: Broadcast) -> Column:
    """Return the line numbers in ``text``, grouped by key, for keys that may be in the Bloom filter."""

    @F.arrow_udf("array<array<int>>")
    def find_candidates(texts: pa.Array) -> pa.Array:
        return _find_candidate_lines(texts, twice_seen.value)

    return find_candidates("text")


def _line_count() -> Column:
    num_newlines = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return F.coalesce(num_newlines, F.lit(0)).cast("bigint") + 1


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply the array-valued ``func`` to the array of lines in ``text``, decoded as one character per byte.

    Binding the lines to a lambda argument splits the text once instead of once per line lookup.
    """
    return F.flatten(
        F.transform(
            F.array(F.split(F.decode(text_bytes(), _SINGLE_BYTE_ENCODING), "\n")), func
        )
    )


def _latin1_to_utf8(latin1_text: Column) -> Column:
    return F.encode(latin1_text, _SINGLE_BYTE_ENCODING).cast("string")


def _line_key(line: Column) -> Column:
    return _latin1_to_utf8(
        F.translate(F.btrim(line, F.lit(whitespace)), ascii_uppercase, ascii_lowercase)
    )


def _drop_lines(dropped_line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_numbers
        )
        return F.transform(kept_line_numbers, lambda line_number: lines[line_number])

    filtered_text = _latin1_to_utf8(F.array_join(_apply_to_lines(filter_lines), "\n"))
    return F.when(dropped_line_numbers.isNotNull(), filtered_text).otherwise(
        text_bytes().cast("string")
    )

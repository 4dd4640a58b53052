"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``k`` match in at least two of any ``k + 2`` blocks. Distinct
fingerprints are therefore self-joined on each pair of blocks, and their distance is verified. Oversized
buckets are split recursively on their remaining bits, so no matching pair is missed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwright.llm.batches import limit_arrow_batches
from fleetwright.llm.components import label_components
from fleetwright.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    hash_join_on_doc_key,
    unique_column_name,
    key_columns,
    text_bytes,
)
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_JOIN_BUCKET_SIZE = 256
MAX_HAMMING_DISTANCE = 8

_SHARED_BLOCKS = 2
_BUCKET_KEY = ["bits", "table"]
_TABLES_BY_PARENT_SCHEMA = (
    "map<string, array<struct<table int, mask bigint, must_differ array<bigint>>>>"
)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if at most ``max_distance`` bits differ. Null and blank texts have fingerprint
    zero and are matched like any other. Texts are never truncated. Duplicate rows are preserved and
    get the same result. Null ids are ignored when taking the minimum, so ``component_id`` is null only if
    every id in the component is null. Existing columns with the output names are overwritten.
    """
    return join_on_doc_key(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance).select(
            *DOC_KEY, "fingerprint", "component_id"
        ),
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with ties broken by text hash."""
    grouped_df = _group_near_duplicates(docs, shingle_words, max_distance)
    count_col = unique_column_name(docs, "rows")
    first_keys_df = grouped_df.groupBy("root").agg(
        F.min(F.struct(*DOC_KEY, F.col("rows").alias(count_col))).alias("first")
    )
    representatives_df = hash_join_on_doc_key(
        docs, materialize(first_keys_df.select("first.*"), "kept-documents")
    )
    # Limit the cost of dropDuplicates to rows that are known to have duplicates.
    deduplicated_df = representatives_df.filter(F.col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        representatives_df.filter(F.col(count_col) == 1)
        .unionByName(deduplicated_df)
        .drop(count_col)
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return simhash(text_bytes())


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    largest_bucket: int = MAX_JOIN_BUCKET_SIZE,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair within Hamming distance ``max_distance`` once."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    # A bucket with no more free bits than blocks can't be split, but never exceeds this size.
    largest_bucket = max(largest_bucket, 2 ** (max_distance + _SHARED_BLOCKS))
    pending_df = fingerprints_df.select("fingerprint", F.lit(0).alias("parent"))
    parents, pair_dfs = {0: _HashTable(mask=0, must_differ=[])}, []
    while parents:
        tables = [
            (parent_id, table)
            for parent_id, parent in parents.items()
            for table in parent.splits(max_distance)
        ]
        bucketed_df = _explode_to_tables(pending_df, tables)
        bucket_sizes_df = bucketed_df.groupBy(*_BUCKET_KEY).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(F.col("count") > largest_bucket).select(
                *_BUCKET_KEY
            ),
            "crowded-blocks",
        )
        pair_dfs.append(
            _find_verified_pairs(
                lookup_join(bucketed_df, oversized_df, _BUCKET_KEY, "left_anti"),
                max_distance,
            )
        )
        if parents := {
            table_id: tables[table_id][1]
            for (table_id,) in oversized_df.select("table").distinct().collect()
        }:
            members_df = lookup_join(
                bucketed_df, oversized_df, _BUCKET_KEY, "left_semi"
            )
            pending_df = materialize(
                members_df.select("fingerprint", F.col("table").alias("parent")),
                "crowded-fingerprints",
            )
    return reduce(DataFrame.union, pair_dfs)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the row count (``rows``), ``fingerprint``, component ``root`` and ``component_id`` per ``DOC_KEY``."""
    limit_arrow_batches(docs.sparkSession)
    hashed_df = docs.select(
        *key_columns(), "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    hashed_df = materialize(
        hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("rows")),
        "fingerprints",
    )
    nodes_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-nodes",
    )
    components_df = label_components(
        nodes_df.withColumnRenamed("fingerprint", "node"),
        find_near_duplicate_pairs(nodes_df, max_distance),
    )
    return lookup_join(
        hashed_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


class _HashTable(NamedTuple):
    """A hash table whose join key is the fingerprint bits selected by ``mask``.

    A near-duplicate pair can collide in several tables. To emit it only once, it is assigned to the table that
    excludes the blocks where it differs and otherwise only the lowest blocks. A table therefore emits a pair
    only if it differs in every block of ``must_differ``.
    """

    mask: int
    must_differ: list[int]

    def splits(self, max_distance: int) -> Iterator[_HashTable]:
        """Yield the child tables, each extending the mask with two blocks of the remaining bits."""
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not self.mask >> bit & 1
        ]
        num_blocks = max_distance + _SHARED_BLOCKS
        blocks = [
            np.uint64(sum(free_bits[offset::num_blocks])).view(np.int64).item()
            for offset in range(num_blocks)
        ]
        for excluded in combinations(range(num_blocks), max_distance):
            included_mask = sum(
                block for index, block in enumerate(blocks) if index not in excluded
            )
            must_differ = [
                blocks[index]
                for position, index in enumerate(excluded)
                if index != position
            ]
            yield _HashTable(self.mask | included_mask, self.must_differ + must_differ)


def _explode_to_tables(
    fingerprints_df: DataFrame, tables: list[tuple[int, _HashTable]]
) -> DataFrame:
    """Explode each fingerprint into one row per child table of its ``parent``, with the join key in ``bits``."""
    tables_by_parent = defaultdict(list)
    for table_id, (parent_id, table) in enumerate(tables):
        tables_by_parent[parent_id].append({"table": table_id, **table._asdict()})
    child_tables = F.from_json(
        F.lit(json.dumps(tables_by_parent)), _TABLES_BY_PARENT_SCHEMA
    )[F.col("parent").cast("string")]
    exploded_df = fingerprints_df.select("fingerprint", F.inline(child_tables))
    return exploded_df.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _find_verified_pairs(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    right_df = bucketed_df.select(*_BUCKET_KEY, F.col("fingerprint").alias("other"))
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    is_assigned_table = F.forall(
        "must_differ", lambda block: diff_bits.bitwiseAND(block) != 0
    )
    is_match = (F.col("fingerprint") < F.col("other")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    return (
        bucketed_df.join(right_df, _BUCKET_KEY)
        .filter(is_match & is_assigned_table)
        .select("fingerprint", "other")
    )

"""Find all string pairs within edit distance 2, using blocking to avoid a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a match is identical
outside those two. Each segment pair yields a blocking key (``block``), the hash of the other segments, and
only strings that share a key are compared. Oversized blocks, such as those caused by a long common substring,
are split by repeating this step on the removed segments (``rest``) until none remain. No match is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import floor_div
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 8
BLOCK_SPLIT_THRESHOLD = 32

# All length changes, in characters, that two edits can cause in the two affected segments.
SEGMENT_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def find_fuzzy_matches(
    queries: DataFrame,
    references: DataFrame,
    split_threshold: int = BLOCK_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return each query ``text`` with every reference ``match`` within two edits, and the edit ``distance``.

    Both inputs must have a single, deduplicated ``text`` column. A block is split if both sides have more
    than ``split_threshold`` strings in it, which keeps the number of comparisons linear in the input size.
    """
    initial_cols = {"block": F.lit(0).cast("long"), "rest": F.col("text")}
    queries, references = queries.withColumns(initial_cols), references.withColumns(
        initial_cols
    )
    candidates = []
    while True:
        queries, references = _generate_blocking_keys(
            queries, SEGMENT_LENGTH_DELTAS
        ), _generate_blocking_keys(references, [(0, 0)])
        oversized_blocks = materialize(
            _find_oversized_blocks(queries, references, split_threshold),
            "crowded-blocks",
        )
        small_block_refs = lookup_join(
            references, oversized_blocks, ["block"], "left_anti"
        ).select("block", F.col("text").alias("match"))
        candidates.append(
            lookup_join(queries.select("block", "text"), small_block_refs, ["block"])
        )
        if oversized_blocks.isEmpty():
            break
        queries, references = (
            materialize(
                lookup_join(side, oversized_blocks, ["block"], "left_semi").distinct(),
                "crowded-texts",
            )
            for side in (queries, references)
        )
    distance = F.levenshtein("text", "match", MAX_EDITS)
    scored_pairs = reduce(DataFrame.unionByName, candidates).select(
        "text", "match", distance.alias("distance")
    )
    return scored_pairs.filter(F.col("distance") >= 0).distinct()


def _generate_blocking_keys(
    df: DataFrame, length_deltas: Iterable[tuple[int, int]]
) -> DataFrame:
    """Generate a blocking key for each way to remove two segments, resized by ``length_deltas``, from ``rest``."""
    segment_pairs = ", ".join(
        f"struct({first}, {second})"
        for first, second in combinations(range(NUM_SEGMENTS), 2)
    )
    delta_pairs = ", ".join(
        f"struct({first}, {second})" for first, second in length_deltas
    )
    first, second, first_delta, second_delta = map(
        F.col, ["first", "second", "first_growth", "second_growth"]
    )
    reference_length = F.col("known_length")
    splits = (
        df.selectExpr(
            "*", f"inline(array({delta_pairs})) AS (first_growth, second_growth)"
        )
        .withColumn("known_length", F.length("rest") - first_delta - second_delta)
        .filter(reference_length >= 0)
        .selectExpr("*", f"inline(array({segment_pairs})) AS (first, second)")
    )
    boundaries = [
        F.lit(0),
        floor_div(reference_length * first, NUM_SEGMENTS),
        floor_div(reference_length * (first + 1), NUM_SEGMENTS) + first_delta,
        floor_div(reference_length * second, NUM_SEGMENTS) + first_delta,
        floor_div(reference_length * (second + 1), NUM_SEGMENTS)
        + first_delta
        + second_delta,
        reference_length + first_delta + second_delta,
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substring("rest", start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    )
    return splits.filter(
        (boundaries[1] <= boundaries[2]) & (boundaries[3] <= boundaries[4])
    ).select(
        "text",
        F.xxhash64(
            "block", reference_length, first, second, prefix, middle, suffix
        ).alias("block"),
        F.concat(first_segment, second_segment).alias("rest"),
    )


def _find_oversized_blocks(
    queries: DataFrame, references: DataFrame, split_threshold: int
) -> DataFrame:
    """Return oversized blocks that can be split further. Strings differing in only two characters always match."""

    def find_large_blocks(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("block")
            .count()
            .filter(F.col("count") > split_threshold)
            .select("block")
        )

    large_reference_blocks = find_large_blocks(
        references.filter(F.length("rest") > MAX_EDITS)
    )
    return find_large_blocks(
        lookup_join(queries, large_reference_blocks, ["block"], "left_semi")
    )

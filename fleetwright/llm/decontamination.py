"""Detect benchmark contamination in documents using spaced seeds, which tolerate some word substitutions.

A seed hashes the tokens at the 1 positions of a fixed mask and ignores those at the 0 positions. Document
and benchmark seeds are joined on the hash, and their surrounding tokens are then compared position by
position. A Bloom filter of the benchmark seeds prunes nearly all of the corpus before the join.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    chain_hashes,
    get_lengths,
    concat_ranges,
    lengths_to_offsets,
    hash_words,
)
from fleetwright.llm.batches import (
    limit_arrow_batches,
    to_list_array,
    slice_by_text_size,
)
from fleetwright.llm.bloom import build_filter, might_contain
from fleetwright.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    text_bytes,
)
from fleetwright.sources.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+")
_SEED_SCHEMA = "hash bigint, tokens int, context array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any set of substitution positions, some mask must fit in the window with
    no substitution at its 1 positions. This guarantees there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if not all(
            re.fullmatch("1([01]*1)?", mask) and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is made of 0 and 1, begins and ends with 1, and is no longer than the window"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap an item in ``benchmark_df`` (integer ``item_id``, ``text``).

    Tokens are runs of letters and digits, compared after Unicode normalisation and case folding. Items too
    short for an overlap must match in full. Items shorter than every mask are inconclusive and are ignored.

    Adds ``contaminated``, the sorted ``item_ids`` and ``best_overlap``, the maximum number of matching tokens
    in a window. Null and empty texts never match, and texts are never truncated. Duplicate rows are preserved
    and get the same result. An item with a null id counts as contamination but is omitted from ``item_ids``.
    Existing columns with the output names are overwritten.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    overlaps_df = (
        find_overlaps(docs_df, benchmark_df, seeds)
        .groupBy(*DOC_KEY)
        .agg(item_ids, F.max("equal").alias("best_overlap"))
    )
    return join_on_doc_key(
        docs_df, materialize(overlaps_df, "contaminated")
    ).withColumns(
        {
            "contaminated": F.col("best_overlap").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "best_overlap": F.coalesce("best_overlap", F.lit(0)),
        }
    )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``DOC_KEY``, ``item_id`` and the matching token count (``equal``) for each seed match in an overlap."""
    limit_arrow_batches(docs_df.sparkSession)
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    item_seeds_df = items_df.mapInArrow(
        partial(_extract_seeds, seeds=seeds, padding=0),
        f"item_id bigint, {_SEED_SCHEMA}",
    )
    item_seeds_df = materialize(
        item_seeds_df.withColumnRenamed("context", "item_context"), "benchmark-seeds"
    )
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        build_filter(item_seeds_df)
    )
    extract_candidates = partial(
        _extract_seeds, seeds=seeds, padding=1, wanted=bloom_filter
    )
    candidates_df = select_keyed_texts(docs_df).mapInArrow(
        extract_candidates, f"{DOC_KEY_SCHEMA}, {_SEED_SCHEMA}"
    )
    scored_df = (
        candidates_df.drop("tokens")
        .join(item_seeds_df, "hash")
        .withColumn("equal", _max_matching_tokens(seeds))
    )
    min_matches = F.least("tokens", F.lit(seeds.window - seeds.substitutions))
    return scored_df.filter(F.col("equal") >= min_matches).select(
        *DOC_KEY, "item_id", "equal"
    )


def tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def _extract_seeds(
    batches: Iterable[pa.RecordBatch],
    seeds: SpacedSeeds,
    padding: int,
    wanted: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds and surrounding token hashes, optionally pruned by the Bloom filter ``wanted``.

    Texts are padded at both ends with ``padding``, which must differ between the join sides so it never matches.
    """
    for batch in slice_by_text_size(batches):
        token_hashes = [
            hash_words(tokenize(text)) for text in batch["text"].to_pylist()
        ]
        lengths = get_lengths(token_hashes)
        text_starts = lengths_to_offsets(lengths + seeds.window) + seeds.window
        tokens = np.full(
            text_starts[-1] + lengths[-1] + seeds.window, padding, np.uint64
        )
        tokens[concat_ranges(text_starts, lengths)] = np.concatenate(token_hashes)
        for mask_index, offsets in enumerate(seeds.offsets):
            seed_starts = concat_ranges(
                text_starts, np.maximum(lengths - offsets[-1], 0)
            )
            shifted = (
                tokens[offset : len(tokens) - offsets[-1] + offset]
                for offset in offsets
            )
            seed_hashes = chain_hashes(
                reduce(chain_hashes, shifted), np.uint64(mask_index)
            )[seed_starts]
            if wanted is not None:
                is_candidate = might_contain(wanted.value, seed_hashes)
                seed_starts = seed_starts[is_candidate]
                seed_hashes = seed_hashes[is_candidate]
            row_indices = np.searchsorted(text_starts, seed_starts, "right") - 1
            context = tokens.view(np.int64)[
                seed_starts[:, None] + np.arange(-seeds.lead, seeds.window)
            ]
            yield (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("hash", pa.array(seed_hashes.view(np.int64)))
                .append_column("tokens", pa.array(lengths[row_indices], pa.int32()))
                .append_column("context", to_list_array(context))
            )


def _max_matching_tokens(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching tokens in any window of the document and item contexts."""
    positions = range(seeds.lead + seeds.window)
    matches = [
        (F.col("context")[position] == F.col("item_context")[position]).cast("int")
        for position in positions
    ]
    window_counts = (
        reduce(add, matches[start : start + seeds.window])
        for start in range(seeds.lead + 1)
    )
    return F.array_max(F.array(*window_counts))

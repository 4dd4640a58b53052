"""Blocked Bloom filters over 64-bit hashes.

A filter is an array of 64-bit words whose length is a power of two. Each hash sets bits in a single
word, so a lookup takes one memory read, and a filter can be sharded or folded to half its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import run_starts

# Size cap for broadcast filters. An overloaded filter has more false positives but no false negatives.
MAX_FILTER_BYTES = 64 * 1024**2
NUM_PROBES = 4
SHARD_WORDS = 2**18


def next_power_of_two(min_value: int) -> int:
    return 1 << max(min_value - 1, 0).bit_length()


def locate_bits(
    hashes: np.ndarray, words: int, probes: int = NUM_PROBES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each hash in a filter of length ``words``."""
    hashes = hashes.view(np.uint64)
    masks = np.uint64(1) << (hashes >> np.uint64(58))
    for probe in range(1, probes):
        masks |= np.uint64(1) << ((hashes >> np.uint64(58 - 6 * probe)) & np.uint64(63))
    return hashes.view(np.int64) & (words - 1), masks


def might_contain(
    bloom: np.ndarray, hashes: np.ndarray, probes: int = NUM_PROBES
) -> np.ndarray:
    word_idx, masks = locate_bits(hashes, len(bloom), probes)
    return bloom.take(word_idx) & masks == masks


def build_filter(
    hashes_df: DataFrame, probes: int = NUM_PROBES, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build a Bloom filter from the ``hash`` column, using one to two words per row, capped at ``max_bytes``."""
    words = min(next_power_of_two(hashes_df.count()), _max_words_for_bytes(max_bytes))
    mask = reduce(
        Column.bitwiseOR,
        (F.expr(f"1L << int((hash >>> {58 - 6 * n}) & 63)") for n in range(probes)),
    )
    word_masks = (
        hashes_df.groupBy(F.col("hash").bitwiseAND(words - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bloom = np.zeros(words, np.uint64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
    return bloom


def build_duplicate_filter(
    df: DataFrame,
    expected: int,
    max_bytes: int = MAX_FILTER_BYTES,
    shard_words: int = SHARD_WORDS,
    hashes_of: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: batch["hashes"]
    .flatten()
    .to_numpy(),
) -> np.ndarray:
    """Build a Bloom filter containing every hash that occurs at least twice in ``df``.

    ``hashes_of`` extracts the hashes from a record batch. By default it flattens the ``hashes`` array column.

    Each hash is inserted into a seen-once filter, and any of its bits already set there are added to a
    seen-twice filter. Each task builds partial filters for its rows, and these are merged per shard, so the
    seen-once filter scales with the ``expected`` number of hashes without having to fit on one machine.
    Only the seen-twice filter is collected to the driver, folded to a quarter of its size, or smaller if
    needed to fit ``max_bytes``.
    """
    words = next_power_of_two(expected // 2)
    output_words = min(max(words // 4, 1), _max_words_for_bytes(max_bytes))
    shards = min(max(words // shard_words, 1), output_words)
    build = partial(
        _build_partial_filters, hashes_of=hashes_of, words=words, shards=shards
    )
    partials_df = df.mapInArrow(
        build, "shard int, word binary, once binary, twice binary"
    )
    merge = partial(
        _merge_partial_filters,
        words=words // shards,
        folded_words=output_words // shards,
    )
    merged_df = (
        partials_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge, "shard int, twice binary")
    )
    bloom = np.zeros((output_words // shards, shards), np.uint64)
    for shard, seen_twice in merged_df.collect():
        bloom[:, shard] = np.frombuffer(seen_twice, np.uint64)
    return bloom.ravel()


def _max_words_for_bytes(num_bytes: int) -> int:
    return 1 << max((num_bytes // 8).bit_length() - 1, 0)


def _build_partial_filters(
    batches: Iterable[pa.RecordBatch],
    hashes_of: Callable[[pa.RecordBatch], np.ndarray],
    words: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield sparse seen-once and seen-twice filters for each batch, with one row per non-empty shard."""
    for batch in batches:
        word_idx, masks = locate_bits(hashes_of(batch), words)
        # Assign words to shards round-robin so each shard can be folded independently.
        unique_idx, seen_once, seen_twice = _aggregate_word_bits(
            word_idx % shards * (words // shards) + word_idx // shards, masks
        )
        shard, word_idx = np.divmod(unique_idx, words // shards)
        starts = run_starts(shard)
        if len(starts):
            serialized = (
                [part.tobytes() for part in np.split(column, starts[1:])]
                for column in (word_idx, seen_once, seen_twice)
            )
            yield pa.record_batch(
                [shard[starts].astype(np.int32), *serialized],
                ["shard", "word", "once", "twice"],
            )


def _aggregate_word_bits(
    word_idx: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word indices and, for each, the bits set at least once and at least twice."""
    unique_idx, group_ids = np.unique(word_idx, return_inverse=True)
    seen_once, seen_twice = np.zeros((2, len(unique_idx)), np.uint64)
    order = np.argsort(group_ids)
    group_ids, masks = group_ids[order], masks[order]
    # Merge each word's adjacent entries pairwise (a tree reduction), so a hot hash needs few iterations.
    while len(group_ids) > len(unique_idx):
        duplicate_idx = np.flatnonzero(group_ids[1:] == group_ids[:-1]) + 1
        right_idx = duplicate_idx[
            (duplicate_idx - run_starts(group_ids)[group_ids[duplicate_idx]]) % 2 == 1
        ]
        np.bitwise_or.at(
            seen_twice, group_ids[right_idx], masks[right_idx] & masks[right_idx - 1]
        )
        masks[right_idx - 1] |= masks[right_idx]
        group_ids = np.delete(group_ids, right_idx)
        masks = np.delete(masks, right_idx)
    seen_once[group_ids] = masks
    return unique_idx, seen_once, seen_twice


def _merge_partial_filters(
    batches: Iterable[pa.RecordBatch], words: int, folded_words: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, partial_filters in groupby(rows, key=lambda row: row["shard"]):
        seen_once, seen_twice = np.zeros((2, words), np.uint64)
        for partial_filter in partial_filters:
            word_idx, partial_once, partial_twice = (
                np.frombuffer(partial_filter[name], np.uint64)
                for name in ("word", "once", "twice")
            )
            seen_twice[word_idx] |= partial_twice | (seen_once[word_idx] & partial_once)
            seen_once[word_idx] |= partial_once
        folded = np.bitwise_or.reduce(seen_twice.reshape(-1, folded_words))
        yield pa.record_batch(
            [pa.array([shard], pa.int32()), [folded.tobytes()]], ["shard", "twice"]
        )

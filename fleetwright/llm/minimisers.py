"""Compute minimisers for sliding windows over a corpus.

A window is a fixed number of consecutive symbols (words or bytes) in one document. Its minimiser is the
minimum hash of its n-grams, so identical windows always share a minimiser and adjacent windows usually do.

Frequent n-grams rank last. A window that only partly overlaps a common passage therefore takes its minimiser
from the text outside the passage, instead of sharing one with every other document that contains it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    chain_hashes,
    run_start_mask,
    get_lengths,
    concat_ranges,
    sliding_window_reduce,
    lengths_to_offsets,
)
from fleetwright.llm.batches import SLICE_BYTES, slice_by_text_size
from fleetwright.llm.bloom import build_filter, might_contain
from fleetwright.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from fleetwright.sources.scratch import materialize

# These settings only affect how work is partitioned. They never change the results.
SLICE_FREQUENCY_THRESHOLD = 3
CORPUS_FREQUENCY_THRESHOLD = 100
MAX_FREQUENT_GRAMS = 2**22


@dataclass(frozen=True)
class WindowScheme(ABC):
    """Defines how text is split into symbols and how windows in a bucket are compared."""

    window: int
    gram: int

    # Whether a window can count as a duplicate of an earlier window in the same document.
    within_document = False
    # Delimiter between packed symbols.
    separator = b""

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a window needs at least one symbol, and a minimiser at most as many as a window"
            )

    @property
    def grams_per_window(self) -> int:
        return self.window - self.gram + 1

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into symbols."""

    @abstractmethod
    def pack(self, symbols: Sequence) -> bytes:
        """Serialise symbols to a byte string that round-trips through ``split``."""

    @abstractmethod
    def hashes(self, texts: list[Sequence]) -> np.ndarray:
        """Return a 64-bit hash of each symbol, concatenated across texts."""

    @abstractmethod
    def classify(self, strings: list[bytes]) -> np.ndarray:
        """Assign each window of the packed strings a small non-negative id, equal if and only if the windows are."""


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser. The minimiser is negative if its n-gram is frequent.

    Only a ``periodic`` run, where the minimiser's n-gram recurs, can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    periodic: np.ndarray

    def take(self, indexer: np.ndarray) -> MinimiserRuns:
        return MinimiserRuns(*(column[indexer] for column in self))

    def at_most(self, max_windows: int) -> MinimiserRuns:
        """Split the runs into chunks of at most ``max_windows`` windows."""
        chunk_counts = -(-self.windows // max_windows)
        runs = self.take(np.repeat(np.arange(len(chunk_counts)), chunk_counts))
        offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_windows
        return runs._replace(
            start=runs.start + offsets,
            windows=np.minimum(runs.windows - offsets, max_windows),
        )


def find_runs(
    texts: list[Sequence], scheme: WindowScheme, frequent: np.ndarray
) -> MinimiserRuns:
    """Find minimiser runs by hashing the concatenated texts, excluding windows that cross a text boundary."""
    gram_hashes = sliding_window_reduce(chain_hashes, scheme.hashes(texts), scheme.gram)
    ranks = gram_hashes >> np.uint64(1)
    ranks[might_contain(frequent, gram_hashes, probes=1)] |= np.uint64(2**63)
    minimisers = sliding_window_reduce(np.minimum, ranks, scheme.grams_per_window)

    lengths = get_lengths(texts)
    text_offsets = lengths_to_offsets(lengths)
    window_limits = text_offsets + np.maximum(lengths - scheme.window + 1, 0)
    is_run_start = run_start_mask(minimisers)
    for boundaries in (text_offsets, window_limits):
        is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    recurrences = np.flatnonzero(
        (ranks[scheme.grams_per_window - 1 :] == minimisers) & ~is_run_start
    )
    is_periodic = np.zeros(len(starts), bool)
    is_periodic[np.searchsorted(starts, recurrences) - 1] = True
    run_lengths = np.diff(starts, append=len(is_run_start))
    runs = MinimiserRuns(
        text_indices,
        starts - text_offsets[text_indices],
        run_lengths,
        minimisers[starts].view(np.int64),
        is_periodic,
    )
    return runs.take(starts < window_limits[text_indices])


def build_frequent_gram_filter(texts: DataFrame, scheme: WindowScheme) -> np.ndarray:
    """Build a Bloom filter of the most frequent n-grams, counting them only in slices where they repeat.

    Duplicates of a long text never share a slice, so they are counted across the task's whole partition.
    """

    def count_repeated_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        long_text_counts = Counter()
        for batch in slice_by_text_size(batches):
            batch_texts = batch["text"].to_pylist()
            for text in [text for text in batch_texts if len(text) > SLICE_BYTES // 8]:
                long_text_counts[hash(text)] += 1
                if long_text_counts[hash(text)] % SLICE_FREQUENCY_THRESHOLD == 0:
                    batch_texts += [text] * (SLICE_FREQUENCY_THRESHOLD - 1)
            symbol_hashes = scheme.hashes([scheme.split(text) for text in batch_texts])
            gram_hashes = np.sort(
                sliding_window_reduce(chain_hashes, symbol_hashes, scheme.gram).view(
                    np.int64
                )
            )
            shifted = gram_hashes[SLICE_FREQUENCY_THRESHOLD - 1 :]
            repeated, match_counts = np.unique(
                shifted[shifted == gram_hashes[: len(shifted)]], return_counts=True
            )
            yield pa.record_batch(
                {
                    "hash": repeated,
                    "times": match_counts + SLICE_FREQUENCY_THRESHOLD - 1,
                }
            )

    counts = (
        texts.mapInArrow(count_repeated_grams, "hash bigint, times bigint")
        .groupBy("hash")
        .agg(F.sum("times").alias("times"))
    )
    level = F.floor(F.log(1.1, "times")).alias("level")
    frequent = materialize(
        counts.filter(F.col("times") >= CORPUS_FREQUENCY_THRESHOLD).select(
            "hash", level
        ),
        "frequent-grams",
    )
    histogram = sorted(frequent.groupBy("level").count().collect(), reverse=True)
    num_levels = np.searchsorted(
        np.cumsum([count for _, count in histogram]), MAX_FREQUENT_GRAMS, "right"
    )
    return build_filter(
        frequent.filter(
            F.col("level").isin([level for level, _ in histogram[:num_levels]])
        ),
        probes=1,
    )


def find_shared_minimisers(
    texts: DataFrame, scheme: WindowScheme, frequent: Broadcast
) -> DataFrame:
    """Return ``DOC_KEY`` and each document's ``minimisers`` that occur in multiple runs, without shuffling text."""
    list_minimisers = partial(_list_minimisers, scheme=scheme, frequent=frequent)
    return (
        texts.mapInArrow(list_minimisers, f"{DOC_KEY_SCHEMA}, minimiser bigint")
        .withColumn("runs", F.count("*").over(Window.partitionBy("minimiser")))
        .filter(F.col("runs") > 1)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("minimiser").alias("minimisers"))
    )


def _list_minimisers(
    batches: Iterable[pa.RecordBatch], scheme: WindowScheme, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run, skipping frequent minimisers because they are always treated as shared."""
    for batch in slice_by_text_size(batches):
        runs = find_runs(
            [scheme.split(text) for text in batch["text"].to_pylist()],
            scheme,
            frequent.value,
        )
        runs = runs.take(runs.minimiser >= 0)
        yield batch.select(DOC_KEY).take(runs.text).append_column(
            "minimiser", pa.array(runs.minimiser)
        )

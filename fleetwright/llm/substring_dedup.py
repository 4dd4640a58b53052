"""Deduplicate passages across documents using super-k-mer partitioning of word windows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import concat_ranges, sliding_window_reduce, hash_words
from fleetwright.llm.minimisers import WindowScheme
from fleetwright.llm.super_kmers import remove_repeats


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser_words: int = 8
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace, and words are compared without normalisation. Windows are matched
    against the original input, before any removal. ``minimiser_words`` affects partitioning (see the
    ``super_kmers`` module) but never the result.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and ``kept_text``,
    the remaining words joined by single spaces. Nothing is removed from texts that are null, empty or shorter
    than a window. Rows with the same id, including null, are not deduplicated against each other, and null ids
    sort last. Texts are never truncated. Existing columns with the output names are overwritten.
    """
    deduplicated_df = remove_repeats(
        docs, WordWindows(window, min(minimiser_words, window)), "n_words", "kept_text"
    )
    return deduplicated_df.withColumn("kept_text", F.col("kept_text").cast("string"))


class WordWindows(WindowScheme):
    """Word-level window scheme that identifies equal windows by sorting."""

    separator = b" "

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def pack(self, symbols: Sequence[bytes]) -> bytes:
        return self.separator.join(symbols)

    def hashes(self, texts: list[Sequence[bytes]]) -> np.ndarray:
        return hash_words(list(chain.from_iterable(texts)))

    def classify(self, strings: list[bytes]) -> np.ndarray:
        """Dictionary-encode the words, then rank the windows by prefix doubling so equal windows share a rank."""
        words = pc.split_pattern(pa.array(strings, pa.binary()), self.separator)
        word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
        ranks = sliding_window_reduce(_rank_pairs, word_ids, self.window)
        offsets = words.offsets.to_numpy()
        return ranks[concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)]


def _rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique((first << 32) | second, return_inverse=True)[1]

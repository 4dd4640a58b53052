"""Deduplicate byte substrings using suffix arrays built column by column.

The construction (``collection_bwt``) rewrites the whole Burrows-Wheeler transform (BWT) once per column,
which suits many short strings. Documents are therefore split into overlapping fragments, which the
``super_kmers`` module partitions so that equal substrings land in the same collection. Each collection gets
its own BWT, longest common prefix (LCP) array and suffix array. Adjacent suffixes with a long enough common
prefix identify the duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fleetwright.llm.arrays import (
    get_lengths,
    concat_ranges,
    lengths_to_offsets,
    hash_words,
)
from fleetwright.llm.collection_bwt import build_index
from fleetwright.llm.minimisers import WindowScheme
from fleetwright.llm.super_kmers import remove_repeats
from fleetwright.sources import files
from fleetwright.sources.scratch import make_scratch_path

_BYTE_HASHES = hash_words([bytes([byte]) for byte in range(256)])


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap but never span documents, and are matched against the original input, before any removal.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ranges of byte offsets, end exclusive) and
    ``kept_bytes``, which is binary because a removal may split a character. Nothing is removed from texts
    that are null, empty or too short, and texts are never truncated. Duplicate rows count as one document.
    Different texts with the same id are ordered by hash, and null ids sort last. Existing columns with
    the output names are overwritten.

    Each iteration's files are written to the session's checkpoint directory, which PyArrow must be able to open.
    """
    scratch_uri = files.to_absolute_uri(
        docs.sparkSession, make_scratch_path(docs.sparkSession, "transforms")
    )
    return remove_repeats(
        docs,
        ByteWindows(min_length, (min_length + 2) // 3, scratch_uri),
        "n_bytes",
        "kept_bytes",
    )


@dataclass(frozen=True)
class ByteWindows(WindowScheme):
    """Byte-level window scheme that identifies equal windows using suffix and LCP arrays."""

    folder: str
    within_document = True

    def split(self, text: bytes) -> bytes:
        return text

    def pack(self, symbols: bytes) -> bytes:
        return symbols

    def hashes(self, texts: list[bytes]) -> np.ndarray:
        return _BYTE_HASHES.take(np.frombuffer(b"".join(texts), np.uint8))

    def classify(self, strings: list[bytes]) -> np.ndarray:
        index = build_index(strings, self.folder)
        class_ids = np.empty(len(index.suffixes), np.int64)
        class_ids[index.suffixes] = np.cumsum(index.common_prefix < self.window)
        lengths = get_lengths(strings)
        return class_ids[
            concat_ranges(lengths_to_offsets(lengths), lengths - self.window + 1)
        ]

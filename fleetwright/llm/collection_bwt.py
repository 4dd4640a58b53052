"""Build the Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of many strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). Each round inserts one more suffix of every string, from
the last column to the first. Suffixes are never compared: the position of ``cX`` is derived from the
position of ``X`` and the number of preceding occurrences of ``c`` in the BWT. The partial BWT and LCP
array are stored in a file, which each round reads once, block by block, while writing the next file.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from fleetwright.llm.arrays import get_lengths, lengths_to_offsets

BLOCK_RECORDS = 2**18

# Each record packs a BWT symbol into its low byte and the LCP value into the higher bits.
_SYMBOL_BITS = 8
_ALPHABET = np.arange(256, dtype=np.uint8)


class SuffixIndex(NamedTuple):
    """Suffix array and LCP array over the non-empty suffixes of all strings."""

    # Start offset of each suffix in the concatenated strings, in sorted suffix order.
    suffixes: np.ndarray
    # Length in bytes of the prefix shared with the previous suffix.
    common_prefix: np.ndarray


class _RoundUpdate(NamedTuple):
    """Changes for one round: the symbols to insert, sorted by position, and the LCP values to set."""

    places: np.ndarray
    symbols: np.ndarray
    prefix_places: np.ndarray
    prefixes: np.ndarray


def build_index(
    strings: Sequence[bytes], folder: str, block_size: int = BLOCK_RECORDS
) -> SuffixIndex:
    """Build a suffix index using a temporary subdirectory of ``folder`` (a path or URI) that is deleted afterwards."""
    lengths = get_lengths(strings)
    max_length = int(lengths.max(initial=0))
    length_order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)[length_order]
    lengths = lengths[length_order]
    # Append a sentinel byte that serves as the symbol before the first string.
    text = np.frombuffer(b"".join([*strings, b"\0"]), np.uint8)
    dtype = np.min_scalar_type((max_length + 1) << _SYMBOL_BITS)

    histogram = np.zeros(len(_ALPHABET), np.int64)
    active_offsets = symbols = ranks = lcp_ranks = lcp_values = np.zeros(0, np.int64)
    n_records = 0
    with _RoundFileStore(folder) as store:
        for column in range(max_length, -1, -1):
            # A string becomes active with its empty suffix. Empty suffixes sort first, in insertion order.
            n_active = np.count_nonzero(lengths >= column)
            positions = np.concatenate(
                [np.arange(len(active_offsets), n_active), n_active + ranks]
            )
            active_offsets = np.concatenate(
                [
                    offsets[len(active_offsets) : n_active],
                    active_offsets[np.argsort(symbols, kind="stable")],
                ]
            )
            symbols = text[active_offsets + (column - 1)]
            histogram += np.bincount(symbols, minlength=len(_ALPHABET))
            n_records += n_active

            extender = _SuffixExtender(lengths_to_offsets(histogram))
            update = _RoundUpdate(positions, symbols, n_active + lcp_ranks, lcp_values)
            with store.next_round() as (source, target):
                for start in range(0, n_records, block_size):
                    records, inserted = _merge_block(
                        source, dtype, update, start, min(start + block_size, n_records)
                    )
                    target.write(records)
                    extender.scan(
                        records, inserted, more=start + block_size < n_records
                    )
            ranks, lcp_ranks, lcp_values = extender.result()
        records = np.frombuffer(store.read_last(), dtype)
    suffixes = _build_suffix_array(
        records.astype(np.uint8), positions, active_offsets, len(text) - 1
    )
    return SuffixIndex(suffixes, records[len(strings) :] >> _SYMBOL_BITS)


def _merge_block(
    source: pa.NativeFile, dtype: np.dtype, update: _RoundUpdate, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in ``[start, end)`` after applying ``update``, and a mask of the inserted records."""
    insert_slice = slice(*np.searchsorted(update.places, [start, end]))
    inserted = np.zeros(end - start, bool)
    inserted[update.places[insert_slice] - start] = True
    records = np.empty(end - start, dtype)
    records[~inserted] = np.frombuffer(
        source.read(
            (len(records) - (insert_slice.stop - insert_slice.start)) * dtype.itemsize
        ),
        dtype,
    )
    records[update.places[insert_slice] - start] = update.symbols[insert_slice]
    in_block = (update.prefix_places >= start) & (update.prefix_places < end)
    lcp_indices = update.prefix_places[in_block] - start
    records[lcp_indices] = records[lcp_indices].astype(np.uint8) | (
        update.prefixes[in_block] << _SYMBOL_BITS
    )
    return records, inserted


class _SuffixExtender:
    """Computes, in one pass over the BWT, the rank of each new suffix once its symbol is prepended.

    The suffix ``cX`` is preceded by ``cY``, where ``Y`` is the last suffix before ``X`` whose symbol is ``c``.
    Their LCP is one more than the minimum LCP between ``Y`` and ``X``.
    """

    def __init__(self, first_rank: np.ndarray):
        self.next_rank = first_rank
        # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
        self.since_last = np.full(len(_ALPHABET), -1)
        self.found = [np.zeros((3, 0), np.int64)]

    def scan(self, records: np.ndarray, inserted: np.ndarray, more: bool) -> None:
        symbols = records.astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(symbols, _ALPHABET, sorter=order)
        counts = np.diff(bucket_starts, append=len(order))
        rank_offsets = self.next_rank - bucket_starts

        # Inserting a suffix changes its own LCP and that of its successor, which may be in a later block.
        is_new = inserted.take(order)
        stale = is_new.copy()
        stale[1:] |= is_new[:-1]
        stale[bucket_starts[(counts > 0) & (self.since_last >= 0)]] = True
        stale = np.flatnonzero(stale)
        positions = order[stale]
        stale_symbols = symbols[positions]
        is_bucket_start = stale == bucket_starts[stale_symbols]
        min_lcp = _range_min_lcp(
            records, np.where(is_bucket_start, 0, order[stale - 1] + 1), positions
        )
        min_lcp = np.where(
            is_bucket_start,
            np.minimum(min_lcp, self.since_last[stale_symbols]),
            min_lcp,
        )
        ranks = stale + rank_offsets[stale_symbols]
        self.found.append((ranks[is_new[stale]], ranks, min_lcp + 1))

        if more:
            self.next_rank = self.next_rank + counts
            self.since_last = np.minimum(self.since_last, records.min() >> _SYMBOL_BITS)
            tail_starts = order[(bucket_starts + counts - 1)[counts > 0]] + 1
            padded = np.append(records, np.iinfo(records.dtype).max).astype(
                records.dtype
            )
            self.since_last[counts > 0] = _range_min_lcp(
                padded, tail_starts, np.full_like(tail_starts, len(records))
            )

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted ranks of the new suffixes, the ranks whose LCP changed, and their new LCP values.

        Ranks count only non-empty suffixes.
        """
        ranks, lcp_ranks, lcp_values = map(np.concatenate, zip(*self.found))
        return np.sort(ranks), lcp_ranks, lcp_values


def _range_min_lcp(
    records: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each inclusive range of records."""
    # Sort by descending start, since ``reduceat`` would otherwise also reduce the gaps between ranges.
    descending_order = np.argsort(starts)[::-1]
    bounds = np.stack(
        [starts[descending_order], ends[descending_order]], axis=1
    ).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[descending_order] = np.minimum.reduceat(records, bounds)[::2]
    return np.minimum(minima, records[ends]) >> _SYMBOL_BITS


def _build_suffix_array(
    bwt: np.ndarray, positions: np.ndarray, offsets: np.ndarray, n_suffixes: int
) -> np.ndarray:
    """Build the suffix array by traversing the BWT from each full string's position to its empty suffix."""
    has_symbol = np.ones(len(bwt), bool)
    has_symbol[positions] = False
    order = np.argsort(bwt, kind="stable")
    next_suffix_rank = order[has_symbol[order]] - len(positions)
    suffixes = np.empty(n_suffixes, np.int64)
    ranks = positions - len(positions)
    while len(ranks):
        ranks, offsets = ranks[ranks >= 0], offsets[ranks >= 0]
        suffixes[ranks] = offsets
        ranks = next_suffix_rank[ranks]
        offsets = offsets + 1
    return suffixes


class _RoundFileStore:
    """Temporary directory holding the previous round's file and the one currently being written."""

    def __init__(self, folder: str):
        self.system, root = FileSystem.from_uri(folder)
        self.folder = posixpath.join(root, uuid.uuid4().hex)
        self.rounds = 0

    def __enter__(self) -> _RoundFileStore:
        self.system.create_dir(self.folder)
        self.system.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *exc_info) -> None:
        self.system.delete_dir(self.folder)

    @contextmanager
    def next_round(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        input_path = self._path(self.rounds)
        output_path = self._path(self.rounds + 1)
        with self.system.open_input_stream(
            input_path
        ) as source, self.system.open_output_stream(output_path) as target:
            yield source, target
        self.system.delete_file(input_path)
        self.rounds += 1

    def read_last(self) -> bytes:
        with self.system.open_input_stream(self._path(self.rounds)) as source:
            return source.read()

    def _path(self, round_number: int) -> str:
        return posixpath.join(self.folder, f"round-{round_number}")

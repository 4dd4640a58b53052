"""Deduplicate windows across a corpus by co-locating equal ones and keeping the first occurrence.

Consecutive windows that share a minimiser (see ``minimisers``) are packed into one string, a super-k-mer,
and shuffled to that minimiser's bucket. Hashes are used only for partitioning: equality is checked within
each bucket on the strings themselves. Three optimisations reduce shuffle size and skew:

- A super-k-mer that would be the only one in its bucket is not shuffled.
- Each task emits a string once, because it can identify later copies as duplicates locally.
- Strings from frequent passages are first deduplicated across tasks. Only the earliest copy is forwarded to
  the minimiser's bucket, which therefore holds each variant of the passage once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import (
    run_start_mask,
    concat_ranges,
    run_starts,
    lengths_to_offsets,
    hash_words,
)
from fleetwright.llm.batches import (
    limit_arrow_batches,
    slice_by_text_size,
    rebatch_by_key,
)
from fleetwright.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    unique_column_name,
    key_columns,
    select_keyed_texts,
    text_bytes,
    expand_struct,
)
from fleetwright.llm.minimisers import (
    MinimiserRuns,
    WindowScheme,
    find_runs,
    build_frequent_gram_filter,
    find_shared_minimisers,
)

# Duplicate detection is vectorised, so many small buckets are processed in one batch.
DEDUP_BATCH_ROWS = 10_000

_SUPER_KMER_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int, bucket bigint, next_bucket bigint, periodic boolean, packed binary"


def remove_repeats(
    docs: DataFrame, scheme: WindowScheme, size_col: str, output_col: str
) -> DataFrame:
    """Remove every symbol covered by a duplicate window.

    Adds the symbol count (``size_col``), ``n_removed``, ``removed_spans`` (maximal, zero-based, end exclusive)
    and the packed remaining symbols (``output_col``). Both joins share one shuffle of the documents.
    """
    limit_arrow_batches(docs.sparkSession)
    spans_col = unique_column_name(docs, "spans")
    # Encode each span as one bigint with the start in the high 32 bits, so spans sort by start.
    encoded_span = (
        F.shiftleft(F.col("start").cast("bigint"), 32)
        + F.col("start")
        + F.col("windows")
        + (scheme.window - 1)
    )
    doc_spans_df = (
        find_repeated_windows(docs, scheme)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(encoded_span).alias(spans_col))
    )
    stats_schema = f"{size_col} bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>"

    @F.arrow_udf(f"{stats_schema}, {output_col} binary")
    def remove_spans_udf(texts: pa.Array, covered: pa.Array) -> pa.Array:
        span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        count_fields = {size_col: pa.int64(), "n_removed": pa.int64()}
        result_type = pa.struct(
            count_fields | {"removed_spans": span_type, output_col: pa.binary()}
        )
        return pa.array(
            map(partial(_remove_spans, scheme), texts.to_pylist(), covered.to_pylist()),
            result_type,
        )

    return expand_struct(
        join_on_doc_key(docs, doc_spans_df), remove_spans_udf(text_bytes(), spans_col)
    ).drop(spans_col)


def find_repeated_windows(docs: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and the ``windows`` count for runs of windows that also occur earlier in the corpus."""
    return find_repeats_in_buckets(
        find_repeats_in_buckets(build_super_kmers(docs, scheme), scheme), scheme
    ).select(*DOC_KEY, "start", "windows")


def find_repeats_in_buckets(
    super_kmers_df: DataFrame, scheme: WindowScheme
) -> DataFrame:
    """Repartition super-k-mers by ``bucket`` and return the duplicates, plus first occurrences routed to ``next_bucket``."""
    return (
        super_kmers_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_in_partition, scheme=scheme), _SUPER_KMER_SCHEMA
        )
    )


def build_super_kmers(docs: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Build the candidate super-k-mers to compare. Rows with a null ``packed`` are known duplicates."""
    texts_df = select_keyed_texts(docs)
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_frequent_gram_filter(texts_df, scheme)
    )
    shared_df = find_shared_minimisers(texts_df, scheme, frequent_broadcast).toDF(
        *DOC_KEY, unique_column_name(docs, "shared")
    )
    # Keep all columns so that ``remove_repeats`` can reuse this shuffle of the documents.
    joined_df = join_on_doc_key(docs, shared_df).select(
        "*", *key_columns(), text_bytes()
    )
    joined_df = joined_df.toDF(
        *(f"given_{index}" for index in range(len(docs.columns))),
        "shared",
        *DOC_KEY,
        "text",
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projected_batches = (
            batch.select([*DOC_KEY, "text", "shared"]) for batch in batches
        )
        return map(
            _SuperKmerPacker(scheme, frequent_broadcast.value).pack,
            slice_by_text_size(_deduplicate_by_doc_key(projected_batches)),
        )

    return joined_df.sortWithinPartitions(*DOC_KEY).mapInArrow(pack, _SUPER_KMER_SCHEMA)


def _deduplicate_by_doc_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per document. The input must be sorted by ``DOC_KEY``."""
    previous_key = None
    for batch in filter(len, batches):
        doc_orders, variants = (batch[name].to_numpy() for name in DOC_KEY)
        is_new_key = run_start_mask(doc_orders, variants)
        is_new_key[0] = (doc_orders[0], variants[0]) != previous_key
        previous_key = doc_orders[-1], variants[-1]
        yield batch.filter(is_new_key)


class _SuperKmerPacker:
    """Packs the super-k-mers of one task. Documents must arrive in corpus order."""

    REMEMBERED = 2**17

    def __init__(self, scheme: WindowScheme, frequent: np.ndarray):
        self.scheme, self.frequent = scheme, frequent
        self.sent: dict[bytes, int] = {}

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        scheme = self.scheme
        texts = [scheme.split(text) for text in batch["text"].to_pylist()]
        runs = find_runs(texts, scheme, self.frequent)
        is_shared = np.isin(runs.minimiser, batch["shared"].flatten().to_numpy())
        runs = runs.take(is_shared | runs.periodic | (runs.minimiser < 0)).at_most(
            scheme.grams_per_window
        )
        keys = batch.select(DOC_KEY).take(runs.text)
        doc_orders = keys["doc_order"].to_numpy()
        span_columns = (
            runs.text,
            runs.start,
            runs.start + runs.windows + scheme.window - 1,
            doc_orders,
        )
        strings = (
            self._unless_sent(scheme.pack(texts[text_index][start:end]), doc_order)
            for text_index, start, end, doc_order in zip(
                *(column.tolist() for column in span_columns)
            )
        )
        packed = pa.array(strings, pa.binary())
        is_candidate = packed.is_valid().to_numpy(zero_copy_only=False)
        duplicates = _build_repeat_batch(
            keys.filter(~is_candidate),
            runs.start[~is_candidate],
            runs.windows[~is_candidate],
        )
        return pa.concat_batches(
            [
                duplicates,
                _build_candidate_batch(
                    keys.filter(is_candidate),
                    runs.take(is_candidate),
                    packed.drop_null(),
                ),
            ]
        )

    def _unless_sent(self, string: bytes, doc_order: int) -> bytes | None:
        """Return the string, or None if it counts as a duplicate of one this task has already emitted."""
        if string in self.sent:
            return (
                None
                if self.scheme.within_document or self.sent[string] < doc_order
                else string
            )
        if len(self.sent) >= self.REMEMBERED:
            self.sent.clear()
        self.sent[string] = doc_order
        return string


def _build_candidate_batch(
    keys: pa.RecordBatch, runs: MinimiserRuns, packed: pa.Array
) -> pa.RecordBatch:
    """Build a batch of packed runs. Runs with a frequent minimiser are bucketed by string hash first."""
    is_frequent = runs.minimiser < 0
    buckets = runs.minimiser.copy()
    buckets[is_frequent] = hash_words(packed.filter(is_frequent).to_pylist()).view(
        np.int64
    )
    columns = {
        "start": runs.start.astype(np.int32),
        "windows": runs.windows.astype(np.int32),
        "bucket": buckets,
        "next_bucket": pa.array(runs.minimiser, mask=~is_frequent),
        "periodic": runs.periodic,
        "packed": packed,
    }
    return pa.record_batch({name: keys[name] for name in DOC_KEY} | columns)


def _build_repeat_batch(
    keys: pa.RecordBatch, starts: np.ndarray, window_counts: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of known duplicate runs, merging adjacent ones.

    The bucket depends only on the document key. A retried task may merge runs differently, but still sends
    the same windows to the same partition.
    """
    doc_orders, variants = (keys[name].to_numpy() for name in DOC_KEY)
    run_offsets = run_starts(
        doc_orders, variants, starts - lengths_to_offsets(window_counts)
    )
    buckets = (
        doc_orders[run_offsets] ^ (variants[run_offsets].astype(np.int64) << 32)
    ) & np.iinfo(np.int64).max
    runs = MinimiserRuns(
        run_offsets,
        starts[run_offsets],
        np.add.reduceat(window_counts, run_offsets),
        buckets,
        np.zeros(len(run_offsets), bool),
    )
    return _build_candidate_batch(
        keys.select(DOC_KEY).take(run_offsets),
        runs,
        pa.nulls(len(run_offsets), pa.binary()),
    )


def _find_repeats_in_partition(
    batches: Iterable[pa.RecordBatch], scheme: WindowScheme
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", DEDUP_BATCH_ROWS):
        yield batch.filter(batch["packed"].is_null())
        batch = batch.filter(batch["packed"].is_valid())
        if intermediate_rows := batch.filter(batch["next_bucket"].is_valid()):
            yield from _forward_first_occurrences(intermediate_rows, scheme)
        if final_rows := batch.filter(batch["next_bucket"].is_null()):
            yield _find_duplicate_runs(final_rows, scheme)


def _forward_first_occurrences(
    batch: pa.RecordBatch, scheme: WindowScheme
) -> Iterator[pa.RecordBatch]:
    is_duplicate = _has_earlier_occurrence(
        batch["packed"].dictionary_encode().indices.to_numpy(),
        _compute_sort_positions(batch, scheme),
    )
    duplicates = batch.filter(is_duplicate)
    first_occurrences = batch.filter(~is_duplicate)
    yield _build_repeat_batch(
        duplicates, duplicates["start"].to_numpy(), duplicates["windows"].to_numpy()
    )
    routing_columns = {
        "bucket": first_occurrences["next_bucket"],
        "next_bucket": pa.nulls(len(first_occurrences), pa.int64()),
    }
    yield pa.record_batch(
        dict(zip(first_occurrences.column_names, first_occurrences.columns))
        | routing_columns
    )


def _find_duplicate_runs(batch: pa.RecordBatch, scheme: WindowScheme) -> pa.RecordBatch:
    """Return the runs of windows that have an earlier occurrence. The batch must contain complete buckets."""
    starts, window_counts = (batch[name].to_numpy() for name in ("start", "windows"))
    row_indices = np.repeat(np.arange(len(batch)), window_counts)
    row_positions = _compute_sort_positions(batch, scheme)
    positions = (
        concat_ranges(row_positions, window_counts)
        if scheme.within_document
        else row_positions[row_indices]
    )
    is_duplicate = _has_earlier_occurrence(_classify_windows(batch, scheme), positions)
    run_offsets = run_starts(row_indices, is_duplicate)
    lengths = np.diff(run_offsets, append=len(row_indices))[is_duplicate[run_offsets]]
    run_offsets = run_offsets[is_duplicate[run_offsets]]
    return _build_repeat_batch(
        batch.select(DOC_KEY).take(row_indices[run_offsets]),
        concat_ranges(starts, window_counts)[run_offsets],
        lengths,
    )


def _compute_sort_positions(batch: pa.RecordBatch, scheme: WindowScheme) -> np.ndarray:
    """Return a sort key for each row's first window. A window counts as later only if its key is strictly greater."""
    doc_orders, variants, starts = (
        batch[name].to_numpy() for name in (*DOC_KEY, "start")
    )
    if not scheme.within_document:
        return doc_orders
    sort_indices = np.lexsort((variants, doc_orders))
    doc_ranks = np.empty(len(batch), np.int64)
    doc_ranks[sort_indices] = np.cumsum(
        run_start_mask(doc_orders[sort_indices], variants[sort_indices])
    )
    return (doc_ranks << 32) + starts


def _has_earlier_occurrence(class_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose equivalence class also occurs at a lower position."""
    min_positions = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, class_ids, positions)
    return positions > min_positions[class_ids]


def _classify_windows(batch: pa.RecordBatch, scheme: WindowScheme) -> np.ndarray:
    """Return an equivalence class id for every window of every row, classifying each distinct string once."""
    encoded = batch["packed"].dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    # Ids are assigned in order of first appearance, so each bucket's strings stay contiguous.
    first_indices = np.unique(string_ids, return_index=True)[1]
    buckets, window_counts = (
        batch[name].to_numpy()[first_indices] for name in ("bucket", "windows")
    )
    is_bucket_start = run_start_mask(buckets)
    needs_comparison = (
        ~(is_bucket_start & np.roll(is_bucket_start, -1))
        | batch["periodic"].to_numpy(zero_copy_only=False)[first_indices]
    )
    # A non-periodic string that is alone in its bucket has only distinct windows, so it needs no comparison.
    class_ids = np.arange(window_counts.sum())
    offsets = lengths_to_offsets(window_counts)
    if needs_comparison.any():
        compared_ids = scheme.classify(
            encoded.dictionary.filter(needs_comparison).to_pylist()
        )
        class_ids[
            concat_ranges(offsets[needs_comparison], window_counts[needs_comparison])
        ] = (len(class_ids) + compared_ids)
    return class_ids[concat_ranges(offsets[string_ids], window_counts[string_ids])]


def _remove_spans(
    scheme: WindowScheme, text: bytes, covered: list[int] | None
) -> tuple[int, int, list[tuple], bytes]:
    """Remove the ``covered`` spans and return the symbol count, removed count, merged spans and packed remainder."""
    symbols = scheme.split(text)
    spans: list[tuple[int, int]] = []
    for encoded_span in sorted(covered or ()):
        start, end = divmod(encoded_span, 2**32)
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(symbols)]
    remaining_segments = (
        scheme.pack(symbols[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    )
    return (
        len(symbols),
        sum(end - start for start, end in spans),
        spans,
        scheme.separator.join(remaining_segments),
    )

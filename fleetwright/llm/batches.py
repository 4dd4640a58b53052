"""Helpers for sizing Arrow batches to limit Python worker memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetwright.llm.arrays import run_starts

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2

# Small enough that an array with one hash per byte of text fits in the CPU cache.
SLICE_BYTES = 128 * 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``ARROW_BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(text_sizes) - text_sizes) // target_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``target_rows`` rows without splitting groups. Input must be sorted by the integer ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch[start : start + target_rows]
            keys = chunk[key].to_numpy()
            last_group_start = int(run_starts(keys)[-1])
            if last_group_start or (
                buffered and buffered[-1][key][0].as_py() != keys[0]
            ):
                yield pa.concat_batches([*buffered, chunk[:last_group_start]])
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)

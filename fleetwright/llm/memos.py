"""Bounded caches for repeated inputs within a task. Memory use does not grow with partition size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ARRAY_CACHE_BYTES = 16 * 1024**2
MAX_CACHE_ENTRIES = 20_000
MAX_CACHE_KEY_LENGTH = 64

_MAX_CHUNKS = 64


class ArrayCache:
    """Memoises an element-wise function over binary arrays, passing it only distinct, uncached values.

    Arrow arrays use a fifth of the memory of a ``dict``. Once the cache reaches ``max_bytes``, all entries
    not used by the current call are evicted.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = ARRAY_CACHE_BYTES,
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.known = pa.schema(
            {"key": pa.binary(), "result": pa.binary()}
        ).empty_table()

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        positions = pc.index_in(self.known["key"], encoded_keys.dictionary)
        hits = self.known.filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded_keys.dictionary)), hit_indices)
        new_keys = encoded_keys.dictionary.take(miss_indices)
        new_entries = pa.table({"key": new_keys, "result": self.compute(new_keys)})
        self.known = pa.concat_tables(
            [self.known if self.known.nbytes < self.max_bytes else hits, new_entries]
        )
        if self.known["key"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()
        results = pa.concat_tables([hits, new_entries])["result"].combine_chunks()
        return results.take(np.argsort(np.append(hit_indices, miss_indices))).take(
            encoded_keys.indices
        )


class MemoCache(dict):
    """A bounded memoisation cache that stores only short keys. Cache hits run no Python code."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value

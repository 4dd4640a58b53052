import random

import pyarrow as pa
import pyarrow.compute as pc

from fleetwright.llm.memos import ArrayCache


def to_binary_array(values) -> pa.Array:
    return pa.array(values, pa.binary())


def test_each_value_is_computed_once():
    computed_keys = []

    def reverse(keys: pa.Array) -> pa.Array:
        computed_keys.extend(keys.to_pylist())
        return pc.binary_reverse(keys)

    cache = ArrayCache(reverse)
    for keys in (
        [],
        [b"ab", b"", b"ab"],
        [b"\xffc", b"ab", b"", b"de"],
        [b"de", b"ab"],
        [],
    ):
        assert cache(to_binary_array(keys)).to_pylist() == [key[::-1] for key in keys]
    assert computed_keys == [b"ab", b"", b"\xffc", b"de"]


def test_full_cache_evicts_entries_and_returns_correct_values():
    rng = random.Random(0)
    cache = ArrayCache(pc.binary_reverse, max_bytes=2000)
    for _ in range(100):
        keys = [b"%d" % rng.randrange(1000) for _ in range(30)]
        assert cache(to_binary_array(keys)).to_pylist() == [key[::-1] for key in keys]
        assert cache.known.nbytes < 3000

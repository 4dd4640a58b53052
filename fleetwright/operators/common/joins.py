"""Equi-joins whose left side may have a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024**2
STREAM_JOIN_SALT_BUCKETS = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark broadcasts ``lookup`` if it is small and shuffles both sides otherwise. AQE splits a skewed
    partition only if the join does not share its shuffle with an upstream or downstream aggregation,
    and nearly every join here has one on the same keys. Adding the key hash to the join condition gives
    the join its own shuffle. The hash also sorts faster than IDs with a common prefix.
    """
    key_hash = F.xxhash64(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def stream_lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join a stream with a static lookup table.

    Stateful streams run without AQE, so the size of ``lookup`` is estimated once. It is broadcast if it
    fits within ``broadcast_limit``; otherwise the join is salted to spread each key over several tasks.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit:
        return stream.join(F.broadcast(lookup), list(join_keys))
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *stream.columns), F.lit(STREAM_JOIN_SALT_BUCKETS)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(STREAM_JOIN_SALT_BUCKETS - 1)))
    salted = stream.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", all_salts), [*join_keys, "_salt"]
    )
    return salted.drop("_salt")

"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash table buckets
the normalised vectors by a few quantised Gaussian projections, so similar vectors are likely to collide in at
least one table. Each bucket is compared by matrix multiplication, emitting link counts and a spanning forest
rather than the individual pairs.

Three optimisations keep dense clusters cheap. Identical vectors are deduplicated into one node. Vectors
within half the threshold angle of a pivot form a clique, whose links are counted without pairwise comparison.
The rest of a large bucket is split into blocks, and each pair of blocks (a tile) is one unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import chain_hashes, run_starts
from fleetwright.llm.batches import limit_arrow_batches, to_list_array, rebatch_by_key
from fleetwright.llm.components import label_components, compute_spanning_edges
from fleetwright.llm.documents import unique_column_name
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

VECTORS_PER_BLOCK = 512

# Target number of unrelated vectors per bucket, and the cell width as a multiple of the threshold distance.
_FALSE_POSITIVES_PER_BUCKET = 128
_CELL_WIDTH = 4.0
_MIN_PROJECTIONS = 3
_BATCH_ROWS = 4096
_BUCKET_KEY = ["scope", "table", "bucket"]


@dataclass(frozen=True)
class HashFamily:
    """A set of LSH tables, each keyed by random projections quantised into cells of size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> HashFamily:
        """Choose enough projections to keep buckets small and enough tables to reach ``recall`` at the threshold."""
        distance = math.sqrt(2 - 2 * threshold)
        width = _CELL_WIDTH * distance
        p_near = _collision_probability(width / distance)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = max(
            _MIN_PROJECTIONS,
            math.ceil(
                math.log(max(num_vectors, 1) / _FALSE_POSITIVES_PER_BUCKET, 1 / p_far)
            ),
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids, with one row per unit vector and one column per hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        count = self.tables * self.projections
        cells = np.floor(
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], count))
            / self.width
            + rng.random(count)
        )
        cells = (
            cells.astype(np.int64)
            .view(np.uint64)
            .reshape(len(unit_vectors), self.projections, self.tables)
        )
        buckets = np.ones((len(unit_vectors), self.tables), np.uint64)
        for projection in range(self.projections):
            buckets = chain_hashes(buckets, cells[:, projection])
        return (chain_hashes(buckets, np.uint64(0)) >> np.uint64(33)).astype(np.int32)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    recall: float = 0.999,
    block: int = VECTORS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Rows are compared only if they share a non-null value in the ``within`` column; pass None to compare all
    rows. A pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum ``vec_id`` in the
    connected component) and ``kept`` (whether that is the row's own id). Vectors that are null, empty or zero,
    or contain a null or non-finite element, are never linked, and neither are vectors of different lengths.
    Each row counts as a separate vector, so duplicate rows link to each other. A null id is never the minimum,
    and its row is kept only if all ids in its component are null. Existing output columns are overwritten.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    limit_arrow_batches(vectors.sparkSession)
    digest_col = unique_column_name(vectors, "digest")
    scope = F.col(within) if within else F.lit(0)
    with_digest = vectors.withColumn(
        digest_col, _vector_digest(scope, F.col("embedding"))
    )
    distinct_vectors = (
        with_digest.filter(F.col(digest_col).isNotNull())
        .groupBy(
            F.col(digest_col).alias("digest"),
            F.struct(scope.alias("value"), F.size("embedding")).alias("scope"),
        )
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    family = HashFamily.sized_for(max_scope_size, threshold, recall, seed)
    nodes = materialize(
        nodes.withColumn("buckets", _lsh_buckets(family)), "hashed-vectors"
    )
    nodes = materialize(_with_cliques(nodes, threshold, block), "vector-cliques")

    compare = partial(_compare_tiles, threshold=threshold)
    tiles = (
        _assign_tiles(nodes, block)
        .repartition("tile")
        .sortWithinPartitions("tile", "tile_check")
    )
    tile_links = materialize(
        tiles.mapInArrow(compare, "node bigint, root bigint, links bigint"),
        "vector-links",
    )
    results = _summarize_components(nodes, tile_links).withColumnRenamed(
        "digest", digest_col
    )
    joined = with_digest.drop("n_links", "component_id").join(
        results, digest_col, "left"
    )
    component_id = F.when(F.col(digest_col).isNull(), F.col("vec_id")).otherwise(
        F.col("component_id")
    )
    return joined.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": F.col("vec_id").eqNullSafe(component_id),
        }
    ).drop(digest_col)


def _collision_probability(ratio: float) -> float:
    """Return the collision probability for one projection, where ``ratio`` is cell width / vector distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


def _vector_digest(scope: Column, vector: Column) -> Column:
    """Hash the scope and vector into a deduplication key, or return null if the vector cannot be linked."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        scope.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.unhex(
            F.sha2(
                F.to_json(F.struct(scope.alias("scope"), vector.alias("vector"))), 256
            )
        ),
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix of L2-normalised rows, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_indices_by_length(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _lsh_buckets(family: HashFamily) -> Column:
    @F.arrow_udf("array<int>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = np.empty((len(vectors), family.tables), np.int32)
        for indices in _group_indices_by_length(vectors):
            bucket_ids[indices] = family.buckets(
                _normalize_vectors(vectors.take(indices))
            )
        return to_list_array(bucket_ids)

    return compute_buckets("embedding")


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def compute_cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for indices in _group_indices_by_length(left):
            similarities[indices] = np.vecdot(
                _normalize_vectors(left.take(indices)),
                _normalize_vectors(right.take(indices)),
            )
        return pa.array(similarities)

    return compute_cosine(left_col, right_col)


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and hash table, with the node's ``bucket`` in that table."""
    return nodes.select("*", F.posexplode("buckets").alias("table", "bucket"))


def _with_cliques(nodes: DataFrame, threshold: float, block: int) -> DataFrame:
    """Add ``clique``: the id of a large bucket's pivot within half the threshold angle, or null if there is none.

    All buckets choose pivots in the same pseudorandom order, so nodes in a dense cluster mostly share a pivot.
    """
    entries = _explode_buckets(nodes)
    pivot = F.min_by("node", F.xxhash64("node"))
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("size"), pivot.alias("pivot")
    )
    pivot_vectors = nodes.select(
        F.col("node").alias("pivot"), F.col("embedding").alias("centre")
    )
    pivots = materialize(
        lookup_join(
            bucket_sizes.filter(F.col("size") > block), pivot_vectors, ["pivot"]
        ),
        "pivots",
    )
    # The margin prevents rounding errors from linking a pair just below the threshold.
    is_near_pivot = (
        _cosine_similarity("embedding", "centre")
        >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    members = lookup_join(entries, pivots, _BUCKET_KEY).filter(is_near_pivot)
    assignments = members.groupBy("node").agg(
        F.min_by("pivot", F.xxhash64("pivot")).alias("clique")
    )
    return nodes.join(assignments, "node", "left")


def _assign_tiles(nodes: DataFrame, block: int) -> DataFrame:
    """Replicate each bucket entry to every ``tile`` (pair of blocks in its bucket) where it must be compared.

    The largest clique in a bucket occupies the last blocks, which are not paired with each other.
    """
    entries = _explode_buckets(nodes)
    clique_stats = F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    by_bucket = entries.groupBy(*_BUCKET_KEY, "clique").count().groupBy(*_BUCKET_KEY)
    large_buckets = by_bucket.agg(
        F.sum("count").alias("size"), F.max(clique_stats).alias("core")
    ).filter(F.col("size") > block)
    core_size = F.coalesce("core.count", F.lit(0))
    layout = large_buckets.select(
        *_BUCKET_KEY,
        F.col("core.clique").alias("core"),
        F.ceil((F.col("size") - core_size) / block).alias("loose_blocks"),
        F.ceil(core_size / block).alias("core_blocks"),
    )
    with_layout = lookup_join(
        entries, materialize(layout, "large-buckets"), _BUCKET_KEY, "left"
    )
    non_core_blocks = F.coalesce("loose_blocks", F.lit(1))
    core_blocks = F.coalesce("core_blocks", F.lit(0))
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    own_block = F.when(
        in_core, non_core_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    num_tiles = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    other_block = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    replicated = with_layout.filter(num_tiles > 0).select(
        "*", own_block.alias("own"), other_block.alias("other")
    )
    block_pair = F.least("own", "other"), F.greatest("own", "other")
    return replicated.select(
        F.xxhash64(*_BUCKET_KEY, *block_pair).alias("tile"),
        F.hash(*_BUCKET_KEY, *block_pair).alias("tile_check"),
        F.sign(F.col("own") - F.col("other")).cast("byte").alias("side"),
        F.coalesce("clique", -1 - F.col("node")).alias("clique"),
        F.slice("buckets", 1, F.col("table")).alias("earlier"),
        "node",
        "copies",
        "embedding",
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each linked node in a tile, yield its linked row count and the minimum node reachable in that tile."""
    for batch in rebatch_by_key(batches, "tile", _BATCH_ROWS):
        offsets = [
            *run_starts(batch["tile"].to_numpy(), batch["tile_check"].to_numpy()),
            len(batch),
        ]
        results = [
            _compare_tile(batch[start:end], threshold)
            for start, end in pairwise(offsets)
            if end - start > 1
        ]
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["node", "root", "links"]
            )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    side, clique, node, copies = (
        tile[name].to_numpy() for name in ("side", "clique", "node", "copies")
    )
    unit_vectors = _normalize_vectors(tile["embedding"])
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(is_similar if side.any() else np.triu(is_similar, 1))
    src, dst = left[src], right[dst]
    # Count each pair once: in its clique if it shares one, otherwise in the first table where it collides.
    for group_ids in (
        clique,
        *tile["earlier"].flatten().to_numpy().reshape(len(tile), -1).T,
    ):
        is_new = group_ids[src] != group_ids[dst]
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    root = np.arange(len(tile))
    children, child_roots = compute_spanning_edges(src, dst)
    root[children] = child_roots
    return np.stack([node, node[root], link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def _summarize_components(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``digest``."""
    members = nodes.filter(F.col("clique").isNotNull())
    edges = tile_links.select("node", "root").union(members.select("node", "clique"))
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("clique_rows"))
    clique_links = lookup_join(members, clique_sizes, ["clique"]).select(
        "node", F.col("clique_rows") - F.col("copies")
    )
    degrees = (
        tile_links.select("node", "links")
        .union(clique_links)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    labelled = label_components(
        nodes.select("node", "first_id", "digest", "copies"), edges
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return labelled.join(degrees, "node", "left").select(
        "digest", n_links.alias("n_links"), "component_id"
    )

"""Distributed connected components for graphs of any size.

Rounds of large-star and small-star (Kiveris et al., "Connected components in MapReduce and beyond", 2014)
turn each component into a star rooted at its minimum node. Each step is an aggregation and a join, so
high-degree nodes are partially aggregated before the shuffle and split by adaptive query execution. Between
rounds, each task contracts the edges in its own partition, which eliminates most of the rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

BATCHES_PER_CONTRACTION = 50


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum ``node`` and ``first_id`` in each node's component.

    ``edges_df`` has two node columns. A node represents all rows with the same value, so duplicates add no cost.
    """
    rooted_df = lookup_join(nodes_df, connected_components(edges_df), ["node"], "left")
    rooted_df = rooted_df.withColumn("root", F.coalesce("root", "node"))
    labels_df = rooted_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return lookup_join(rooted_df, labels_df, ["root"])


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the minimum node of its component."""
    src, dst = input_edges_df.columns
    edges_df = input_edges_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges_df = materialize(
            edges_df.distinct().mapInArrow(_contract_edges, "node bigint, root bigint"),
            "components",
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node of its component, preserving connectivity."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = (column.to_numpy() for column in pa.concat_batches(batch_group))
        yield pa.record_batch(
            list(compute_spanning_edges(*endpoints)), ["node", "root"]
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("lower")).agg(
        F.min("root").alias("least")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("root", "lower"),
        min_neighbours_df,
        ["lower"],
        "left",
    )
    return joined_df.select("node", F.coalesce("least", "lower").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df, edges_df.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(larger_endpoint.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "node", "has_root"
        )
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees_df.filter(F.col("has_root") & (F.col("links") > 1)).count() == 0

import math

import numpy as np
import pytest

from fleetwright.llm import queries
from fleetwright.llm.embedding_dedup import HashFamily, find_near_duplicate_vectors
from fleetwright.llm.tables import EMBEDDINGS
from tests.llm.support import (
    assert_input_columns_preserved,
    create_df,
    sort_rows,
    compute_component_ids,
    with_clashing_columns,
)
from tests.support import collect_records, sorted_rows

NEAR_CERTAIN_PROBABILITY = 1 - 1e-9


def brute_force_dedup(rows, threshold: float = 0.93) -> list[tuple]:
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not np.isfinite(vector).all()
            or not any(vector)
        ):
            return None
        values = np.array(vector, np.float32).astype(np.float64)
        return values / np.linalg.norm(values)

    unit_vectors = [normalize(vector, label) for _, vector, label in rows]
    valid_indices = [
        index for index, vector in enumerate(unit_vectors) if vector is not None
    ]
    candidate_pairs = (
        (a, b)
        for a in valid_indices
        for b in valid_indices
        if a != b and rows[a][2] == rows[b][2]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    component_ids = compute_component_ids(ids, edges)
    return sort_rows(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(ids, degrees, component_ids)
    )


def to_result_tuples(records: list[dict]) -> list[tuple]:
    return sort_rows(
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in records
    )


def make_clustered_vectors() -> list[tuple]:
    """Build a tight cluster, a looser one around it with many near-threshold pairs, unrelated vectors and edge cases."""
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(16)
    noise_scales = [0.01] * 150 + [0.2] * 150 + [50.0] * 100
    vectors = [
        (centre + scale * rng.standard_normal(16)).tolist() for scale in noise_scales
    ]
    rows = [(n * 37 % 401, vector, int(n % 5 > 0)) for n, vector in enumerate(vectors)]
    base_vector = centre.tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [-math.inf, *base_vector[1:]],
    ]
    return [
        *rows,
        *((500 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *[(600, base_vector, 1)] * 3,
        (601, (centre * 1e30).tolist(), 1),
        (602, base_vector, None),
        (603, base_vector, None),
        (604, base_vector[:8], 1),
        (605, base_vector[:8], 1),
        (None, base_vector, 0),
        (None, None, None),
    ]


@pytest.mark.parametrize("block", [512, 24])
def test_dedup_matches_brute_force_with_and_without_bucket_splitting(spark, block):
    vectors = with_clashing_columns(
        create_df(spark, make_clustered_vectors(), EMBEDDINGS.schema), "n_links", "kept"
    )
    records = collect_records(
        find_near_duplicate_vectors(
            vectors, recall=NEAR_CERTAIN_PROBABILITY, block=block
        )
    )
    assert to_result_tuples(records) == brute_force_dedup(make_clustered_vectors())
    assert_input_columns_preserved(records)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1000):
        first, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.9301 if pair % 2 else 0.9299
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), None),
            (2 * pair + 1, second.tolist(), None),
        ]
    records = collect_records(
        find_near_duplicate_vectors(
            create_df(spark, rows, EMBEDDINGS.schema), within=None
        )
    )
    above_threshold_flags = [
        row["vec_id"] // 2 % 2 for row in records if row["n_links"]
    ]
    assert all(above_threshold_flags) and len(above_threshold_flags) >= 0.99 * 1000


def test_projections_and_tables_grow_with_vector_count():
    small, large = (
        HashFamily.sized_for(count, 0.93, 0.999) for count in (10**4, 10**9)
    )
    assert small.projections < large.projections and small.tables < large.tables


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            find_near_duplicate_vectors(create_df(spark, [], EMBEDDINGS.schema))
        )
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(sorted_rows(EMBEDDINGS.read(spark, sample_dir)))
    assert (
        to_result_tuples(collect_records(queries.embedding_groups(spark, sample_dir)))
        == expected
    )

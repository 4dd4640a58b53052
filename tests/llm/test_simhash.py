import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fleetwright.llm import queries, simhash
from fleetwright.llm.components import connected_components
from fleetwright.llm.tables import DOCUMENTS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    create_df,
    sort_rows,
    compute_component_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records, settings, sorted_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_dedup(rows) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sort_rows(zip(ids, fingerprints, compute_component_ids(ids, edges)))


def make_near_duplicate_corpus() -> list[tuple]:
    near_duplicate_rows = [
        (100 + n, f"{generate_text(1500, 20)} {generate_text(n, n)}") for n in range(25)
    ]
    return [
        *awkward_corpus(),
        *near_duplicate_rows,
        (90, "Two WORDS"),
        (91, "two words"),
    ]


def test_groups_match_brute_force(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, make_near_duplicate_corpus()),
        "fingerprint",
        "component_id",
    )
    records = collect_records(simhash.near_duplicates(docs))
    actual = sort_rows(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in records
    )
    assert actual == brute_force_dedup(make_near_duplicate_corpus())
    assert_input_columns_preserved(records)


def test_keeps_exactly_one_row_per_group(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, make_near_duplicate_corpus())
    )
    deduped_df = simhash.keep_one_of_each_group(docs)
    assert deduped_df.columns == docs.columns
    records = collect_records(deduped_df)
    component_ids = {
        component_id
        for _, _, component_id in brute_force_dedup(make_near_duplicate_corpus())
    }
    assert sort_rows(row["doc_id"] for row in records) == sort_rows(component_ids)
    assert_input_columns_preserved(records)


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicates, simhash.keep_one_of_each_group]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_records(operator(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_splits_skewed_buckets_without_dropping_or_duplicating_pairs(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(900)
    }
    fingerprints = sorted(value - 2**63 for value in cluster)
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert (
        sorted_rows(
            simhash.find_near_duplicate_pairs(
                fingerprints_df, distance, largest_bucket=32
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hub_across_partitions(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 300)
    edges = [(n, n + 1) for n in range(79) if n != 40] + [
        (80, n) for n in range(80, 280)
    ]
    edges_df = create_df(
        spark, [(nodes[a], nodes[b]) for a, b in edges], "a bigint, b bigint"
    )
    expected = sorted(
        (node, root)
        for node, root in zip(nodes, compute_component_ids(nodes, edges))
        if node != root
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted_rows(connected_components(edges_df)) == expected


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted_rows(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_dedup(rows)
    )
    assert sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected

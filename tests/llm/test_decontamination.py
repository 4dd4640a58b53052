"""Decontamination tests. The benchmark items and their corrupted copies are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from fleetwright.llm import queries
from fleetwright.llm.decontamination import SpacedSeeds, flag_contaminated, tokenize
from fleetwright.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records, sorted_rows


def brute_force_max_matching_tokens(text: str, item: str) -> int:
    """Return the maximum number of matching tokens in any aligned 13-token window."""
    matches_by_offset = defaultdict(list)
    for pos, word in enumerate(text.split()):
        for item_pos, item_word in enumerate(item.split()):
            if word == item_word:
                matches_by_offset[pos - item_pos].append(pos)
    match_counts = (
        sum(start <= pos < start + 13 for pos in positions)
        for positions in matches_by_offset.values()
        for start in positions
    )
    return max(match_counts, default=0)


def test_detects_up_to_two_substitutions_but_not_three(spark):
    item = generate_text(13, 0).split()
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    variants = (
        " ".join("other" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    )
    rows = [
        (n, f"{generate_text(n % 3, n + 1)} {variant} {generate_text(n % 2, n + 1)}")
        for n, variant in enumerate(variants)
    ]
    result_df = flag_contaminated(
        create_documents_df(spark, rows),
        create_df(spark, [(7, " ".join(item))], BENCHMARK.schema),
    )
    expected = [
        (n, 13 - len(positions) if len(positions) <= 2 else 0)
        for n, positions in enumerate(substitutions)
    ]
    assert sorted_rows(result_df.select("doc_id", "best_overlap")) == expected


def test_overlaps_match_brute_force_with_small_vocabulary(spark):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng.randrange(11, 25), n, vocabulary=3)) for n in range(12)
    ]
    rows = [
        (n, generate_text(rng.randrange(60), n + 100, vocabulary=3)) for n in range(150)
    ]
    records = collect_records(
        flag_contaminated(
            create_documents_df(spark, rows), create_df(spark, items, BENCHMARK.schema)
        )
    )
    for row in records:
        assert row["item_ids"] == [
            item_id
            for item_id, item in items
            if brute_force_max_matching_tokens(row["text"], item) >= 11
        ]
    assert 20 < sum(row["contaminated"] for row in records) < 130


def test_handles_edge_case_documents_and_items(spark):
    long_doc_excerpt = " ".join(dict(awkward_corpus())[50].split()[15_000:15_020])
    items = [
        (1, long_doc_excerpt),
        *[(2, generate_text(80, 10))] * 2,
        (None, generate_text(60, 12)),
        (3, None),
        (4, ""),
        (5, "short"),
    ]
    items += [(6, "Which café sells the best tea in town?")]
    rows = [
        *awkward_corpus(),
        (80, "So: WHICH cafe\u0301 sells\nthe “best” tea, in town"),
    ]
    rows += [(81, "which café sells the best tea in")]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "contaminated", "item_ids"
    )
    records = collect_records(
        flag_contaminated(docs, create_df(spark, items, BENCHMARK.schema))
    )
    assert len(records) == len(rows)
    flagged = sorted(
        (
            (row["doc_id"] or 0, row["item_ids"])
            for row in records
            if row["contaminated"]
        )
    )
    assert flagged == [(0, []), (50, [1]), (60, [2]), (60, [2]), (60, [2]), (80, [6])]
    assert_input_columns_preserved(records)


def test_empty_inputs_flag_no_documents(spark):
    docs = create_documents_df(spark, [(1, generate_text(30, 1))])
    benchmark = create_df(spark, [(1, generate_text(30, 1))], BENCHMARK.schema)
    assert collect_records(flag_contaminated(docs.limit(0), benchmark)) == []
    assert sorted_rows(
        flag_contaminated(docs, benchmark.limit(0)).select("contaminated")
    ) == [(False,)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_query_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    def read_normalized_texts(table) -> dict[int, str]:
        rows = sorted_rows(table.read(spark, sample_dir))
        return {
            row_id: f" {' '.join(tokenize(text.encode()))} "
            for row_id, text, *_ in rows
        }

    items = read_normalized_texts(BENCHMARK).values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts(DOCUMENTS).items()
        if any(item in text for item in items)
    }
    records = collect_records(queries.benchmark_overlaps(spark, sample_dir))
    assert (
        expected_ids
        and {row["doc_id"] for row in records if row["contaminated"]} == expected_ids
    )

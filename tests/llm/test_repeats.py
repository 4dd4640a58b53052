"""Tests for substring and suffix-array deduplication and their shared components."""

import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from fleetwright.llm import queries, queries_sql
from fleetwright.llm.collection_bwt import build_index
from fleetwright.llm.documents import select_keyed_texts
from fleetwright.llm.substring_dedup import WordWindows, remove_repeated_passages
from fleetwright.llm.suffix_dedup import remove_repeated_bytes
from fleetwright.llm.super_kmers import find_repeats_in_buckets, build_super_kmers
from fleetwright.llm.tables import DOCUMENTS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import get_final_plan, collect_records, settings, sorted_rows

NULL_ID_SORT_KEY = 2**63 - 1


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def brute_force_word_removal_masks(rows, window: int) -> dict[tuple, list[bool]]:
    """Return a mask of the words to remove for each (sort key, text) pair."""
    texts = {
        (NULL_ID_SORT_KEY if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    }
    first_seen, masks = {}, {}
    for sort_key, text in sorted(texts):
        words = text.split()
        masks[sort_key, text] = mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), sort_key)
                < sort_key
            ):
                mask[start : start + window] = [True] * window
    return masks


def brute_force_byte_removal_masks(docs, length: int) -> dict[tuple, list[bool]]:
    """Return a mask of the bytes to remove for each (sort key, text) pair."""
    seen, masks = set(), {}
    for sort_key, _, text in sorted(set(sorted_rows(select_keyed_texts(docs)))):
        masks[sort_key, text] = mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                mask[start : start + length] = [True] * length
            seen.add(text[start : start + length])
    return masks


def get_document_sort_key(row: dict) -> tuple[int, bytes]:
    return NULL_ID_SORT_KEY if row["doc_id"] is None else row["doc_id"], (
        row["text"] or ""
    ).encode()


def crowded_corpus() -> list[tuple[int, str]]:
    """Build a skewed corpus: a third exact duplicates, a third sharing a passage and a short line, a third unique."""
    duplicate_text = generate_text(90, 1)
    passage = generate_text(70, 2)
    line = generate_text(12, 3)
    overlapping_texts = (
        f"{generate_text(30, n)} {passage} {generate_text(45, n + 1000)} {line} {generate_text(45, n + 2000)}"
        for n in range(10, 310)
    )
    texts = [
        *[duplicate_text] * 300,
        *overlapping_texts,
        *(generate_text(60, seed) for seed in range(3000, 3300)),
    ]
    return [(doc_id * 7 % 900, text) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("corpus", "window"),
    [
        (awkward_corpus, 50),
        (awkward_corpus, 11),
        (awkward_corpus, 1),
        (crowded_corpus, 50),
    ],
)
def test_repeated_passages_match_brute_force(spark, corpus, window):
    rows = corpus()
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "n_words", "kept_text"
    )
    records = collect_records(remove_repeated_passages(docs, window))
    expected = brute_force_word_removal_masks(rows, window)
    assert len(records) == len(rows)
    for row in records:
        mask, words = (
            expected[get_document_sort_key(row)],
            get_document_sort_key(row)[1].split(),
        )
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row["kept_text"].encode() == b" ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
    assert_input_columns_preserved(records)


@pytest.mark.parametrize(
    ("corpus", "length"),
    [
        (awkward_corpus, 100),
        (awkward_corpus, 14),
        (awkward_corpus, 300),
        (crowded_corpus, 100),
    ],
)
def test_repeated_bytes_match_brute_force(spark, corpus, length):
    rows = corpus()
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "n_bytes", "kept_bytes"
    )
    records = collect_records(remove_repeated_bytes(docs, length))
    expected = brute_force_byte_removal_masks(docs, length)
    assert len(records) == len(rows)
    for row in records:
        mask, text = expected[get_document_sort_key(row)], get_document_sort_key(row)[1]
        assert (row["n_bytes"], row["n_removed"], row["removed_spans"]) == (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
    assert_input_columns_preserved(records)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_removes_nothing_when_input_has_no_full_window(spark, operator):
    assert collect_records(operator(create_documents_df(spark, []))) == []
    assert sorted_rows(
        operator(create_documents_df(spark, [(1, None), (2, "few")])).select(
            "n_removed"
        )
    ) == [(0,), (0,)]


def test_common_passages_do_not_skew_buckets(spark):
    super_kmers = collect_records(
        build_super_kmers(
            create_documents_df(spark, crowded_corpus()), WordWindows(50, 8)
        )
    )
    assert max(Counter(row["bucket"] for row in super_kmers).values()) <= 30


def test_common_passage_variants_are_deduplicated_before_forwarding(spark):
    words = generate_text(120, 1).split()
    scheme = WordWindows(50, 8)
    rows = [
        (n, " ".join([*words[: n % 120], f"own{n}", *words[n % 120 + 1 :]]))
        for n in range(2400)
    ]
    super_kmers_df = build_super_kmers(
        create_documents_df(spark, rows, partitions=4), scheme
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        payloads = [
            row["packed"]
            for row in collect_records(find_repeats_in_buckets(super_kmers_df, scheme))
            if row["packed"]
        ]
    assert len(payloads) == len(set(payloads)) > 20


def test_heavily_duplicated_long_text_is_treated_as_common_passage(spark):
    long_text = " ".join(word * 40 for word in generate_text(600, 1).split())
    super_kmers_df = build_super_kmers(
        create_documents_df(spark, [(doc_id, long_text) for doc_id in range(120)]),
        WordWindows(50, 8),
    )
    payload_records = collect_records(
        super_kmers_df.dropna(subset="packed").select("next_bucket")
    )
    assert payload_records and all(row["next_bucket"] for row in payload_records)


def test_unique_text_produces_no_super_kmers(spark):
    docs = create_documents_df(
        spark, [(seed, generate_text(300, seed)) for seed in range(50)]
    )
    assert build_super_kmers(docs, WordWindows(50, 8)).count() == 0


def test_documents_are_shuffled_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "ReusedExchange" in get_final_plan(
            queries.repeated_passages(spark, sample_dir)
        )


@hypothesis_settings(max_examples=150, deadline=None, database=None)
@given(
    strings=st.lists(
        st.binary(max_size=12) | st.text("ab", max_size=25).map(str.encode), max_size=8
    ),
    block=st.sampled_from([1, 5, 16, 1000]),
)
def test_index_matches_brute_force_suffix_and_lcp_arrays(
    tmp_path_factory, strings, block
):
    work_dir = tmp_path_factory.mktemp("rounds")
    index = build_index(strings, str(work_dir), block)
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    assert sorted(index.suffixes) == list(range(len(suffixes)))
    assert [suffixes[pos] for pos in index.suffixes] == sorted_suffixes
    assert list(index.common_prefix) == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert list(work_dir.iterdir()) == []


def test_passage_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    expected = run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    assert result_df.columns == expected.column_names
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_byte_query_matches_brute_force(spark, sample_dir):
    expected = []
    for (doc_id, text), mask in brute_force_byte_removal_masks(
        DOCUMENTS.read(spark, sample_dir), 100
    ).items():
        digest = hashlib.sha256(
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        ).hexdigest()
        expected.append(
            (doc_id, len(text), sum(mask), len(mask_to_spans(mask)), digest)
        )
    result_df = queries.repeated_bytes(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted_rows(result_df) == sorted(expected)

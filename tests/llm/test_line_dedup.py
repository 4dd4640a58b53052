from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwright.llm import bloom, queries, queries_sql
from fleetwright.llm.line_dedup import drop_common_lines, suspected_lines
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    create_df,
    sort_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import collect_records, settings, sorted_rows


def make_multiline_corpus() -> list[tuple]:
    return [
        *awkward_corpus(),
        (104, "Menu\nown one\n  MENU\t\r\n\nÉé\nab"),
        (101, "own two\nmenu\n\nmenu\néé\nab\n"),
        (102, "menu\nÉé\nab\ntwice only"),
        *[(103, "twice only\nÉé\n\u00a0menu")] * 3,
        (105, "menu\n" * 20_000),
        (None, "menu\nown three"),
    ]


def brute_force_dedup(
    rows, min_documents: int, min_length: int, keep_first: bool
) -> list[tuple]:
    def normalize_lines(text: str | None) -> list[str]:
        return [
            line.encode().strip().lower().decode() for line in (text or "").split("\n")
        ]

    docs_by_key = defaultdict(list)
    for document in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        for key in set(normalize_lines(document[1])):
            docs_by_key[key].append(document)
    expected = []
    for doc_id, text in rows:
        lines, line_keys = (text or "").split("\n"), normalize_lines(text)
        kept_lines = [
            line
            for line_index, (line, key) in enumerate(zip(lines, line_keys))
            if len(key) < min_length
            or len(docs_by_key[key]) < min_documents
            or (
                keep_first
                and docs_by_key[key][0] == (doc_id, text)
                and line_keys.index(key) == line_index
            )
        ]
        expected.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("min_length", "keep_first", "filter_bytes"),
    [(1, False, 2**20), (3, False, 8), (1, True, 2**20)],
)
def test_dedup_matches_brute_force_regardless_of_bloom_filter_size(
    spark, min_length, keep_first, filter_bytes
):
    docs = with_clashing_columns(
        create_documents_df(spark, make_multiline_corpus()), "n_lines", "kept_text"
    )
    records = collect_records(
        drop_common_lines(docs, 3, min_length, keep_first, filter_bytes)
    )
    actual = sort_rows(
        (row["doc_id"], row["n_lines"], row["n_dropped"], row["kept_text"])
        for row in records
    )
    assert actual == brute_force_dedup(
        make_multiline_corpus(), 3, min_length, keep_first
    )
    assert_input_columns_preserved(records)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(drop_common_lines(create_documents_df(spark, []))) == []


def bytes_from_python(plan) -> int:
    received_metric = plan.metrics().get("pythonDataReceived")
    children = plan.children()
    child_bytes = sum(
        bytes_from_python(children.apply(index)) for index in range(children.size())
    )
    return child_bytes + (
        received_metric.get().value() if received_metric.isDefined() else 0
    )


@pytest.mark.parametrize("step", [suspected_lines, drop_common_lines])
def test_python_workers_do_not_return_document_text(spark, step):
    rows = [(n, f"{generate_text(2000, n // 2)}\nfooter") for n in range(40)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = step(create_documents_df(spark, rows))
        assert len(result_df.collect()) >= len(rows)
    assert (
        bytes_from_python(result_df._jdf.queryExecution().executedPlan())
        < sum(len(text) for _, text in rows) / 10
    )


def test_invalid_utf8_bytes_are_distinguished_and_preserved(spark):
    # Synthetic corrupted text.
    texts = [
        b"\x0bA\xff\x0c\n\xfe one\xc3\n",
        b"a\xff\n\xfd one\xc3",
        b"a\xfe\n\x85a\xff\n\x1fa\xff",
    ]
    docs = create_df(spark, list(enumerate(texts)), "doc_id bigint, text binary")
    deduped_df = drop_common_lines(
        docs.withColumn("text", F.col("text").cast("string")), min_documents=2
    )
    actual = sorted_rows(
        deduped_df.select(
            "doc_id", "n_lines", "n_dropped", F.col("kept_text").cast("binary")
        )
    )
    assert actual == [
        (0, 3, 1, b"\xfe one\xc3\n"),
        (1, 2, 1, b"\xfd one\xc3"),
        (2, 3, 0, texts[2]),
    ]


def test_candidate_lines_have_low_false_positive_rate(spark):
    rows = [
        (
            n,
            "\n".join(
                ["footer", *(generate_text(4, n * 100 + line) for line in range(100))]
            ),
        )
        for n in range(100)
    ]
    candidates = [
        row["line"]
        for row in collect_records(suspected_lines(create_documents_df(spark, rows)))
    ]
    assert candidates.count("footer") == 100
    assert len(candidates) - 100 < 0.01 * 100 * 100


def test_duplicate_filter_detects_repeats_within_and_across_tasks_and_shards(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 6000)
    cross_task_dups = hashes[:200]
    same_task_dups = hashes[200:400]
    unique = hashes[400:]
    batches = [
        [*cross_task_dups, *unique[:3000]],
        [*same_task_dups, *unique[3000:], *same_task_dups, *[same_task_dups[0]] * 5000],
        list(cross_task_dups),
        [],
    ]
    hashes_df = create_df(
        spark, [(batch,) for batch in batches], "hashes array<bigint>", partitions=4
    )
    duplicate_filter = bloom.build_duplicate_filter(
        hashes_df, expected=6400, shard_words=256
    )
    assert bloom.might_contain(duplicate_filter, hashes[:400]).all()
    assert bloom.might_contain(duplicate_filter, unique).mean() < 0.02


def test_bloom_filter_built_in_spark_supports_numpy_lookups_and_respects_max_bytes(
    spark,
):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 4000)
    members = create_df(spark, [(value,) for value in hashes[:1000]], "hash bigint")
    default_filter = bloom.build_filter(members)
    capped_filter = bloom.build_filter(members, max_bytes=100)
    assert (
        bloom.might_contain(default_filter, hashes[:1000]).all()
        and bloom.might_contain(capped_filter, hashes[:1000]).all()
    )
    assert bloom.might_contain(default_filter, hashes[1000:]).mean() < 0.005
    assert capped_filter.nbytes <= 100


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.common_lines(spark, sample_dir)
    expected = run_sql(sample_dir, queries_sql.LINE_DEDUP_SQL)
    assert result_df.columns == expected.column_names
    assert sorted_rows(result_df) == sorted_rows(expected)

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwright.llm import quality, queries
from fleetwright.llm.tables import DOCUMENTS, LABELS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records, sorted_rows


def make_graded_corpus() -> list[tuple[int, str]]:
    """Build documents whose share of deliberately corrupted text increases with the document ID."""
    return [
        (doc_id, f"{generate_text(200 - 2 * doc_id, doc_id)} {'### ' * 2 * doc_id}")
        for doc_id in range(100)
    ]


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality.fit_weights(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_preference_model_rejects_documents_below_quantile(spark):
    docs = create_documents_df(spark, make_graded_corpus())
    pairs = [(a, b) for a in range(0, 100, 3) for b in range(a + 3, 100, 3)] + [
        (None, 1),
        (1, 999),
    ]
    model = quality.fit_on_preferences(
        docs, create_df(spark, pairs, "winner_id bigint, loser_id bigint"), 0.25
    )
    assert sorted_rows(model.score(docs).filter("predicted = 0").select("doc_id")) == [
        (n,) for n in range(75, 100)
    ]


def test_scores_are_valid_for_edge_case_documents_and_labels(spark):
    rows = [
        (doc_id + 1000, text) for doc_id, text in make_graded_corpus()
    ] + awkward_corpus()
    label_rows = [(n + 1000, int(n < 50)) for n in (*range(30), *range(70, 100))] * 2
    labels_df = create_df(
        spark,
        [*label_rows, (1000, 0), (1001, None), (None, 1), (5000, 0)],
        LABELS.schema,
    )
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "score", "predicted", "quality"
    )
    records = collect_records(
        quality.fit_on_labels(docs, labels_df, max_per_class=20).score(docs)
    )
    by_id = {row["doc_id"]: row for row in records}
    assert len(records) == len(rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in records
    )
    assert all(by_id[doc_id]["predicted"] == label for doc_id, label in label_rows)
    assert (
        by_id[70]["score"] == by_id[71]["score"]
        and by_id[12]["score"] == by_id[20]["score"]
    )
    assert_input_columns_preserved(records)


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, marks):
    docs = create_documents_df(spark, make_graded_corpus())
    scored_df = quality.fit_on_labels(
        docs, create_df(spark, marks, LABELS.schema)
    ).score(docs)
    assert sorted_rows(scored_df.select("predicted").distinct()) == [(1,)]


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_records(
            quality.fit_on_labels(docs, create_df(spark, [], LABELS.schema)).score(docs)
        )
        == []
    )


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    records = collect_records(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in records
    )
    labels_by_id = dict(sorted_rows(LABELS.read(spark, sample_dir)))
    held_out = [
        row for row in records if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        np.mean([row["predicted"] == labels_by_id[row["doc_id"]] for row in held_out])
        >= 0.97
    )

    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    LABELS.read(spark, sample_dir).withColumn("quality", flipped_label).write.parquet(
        LABELS.path(str(tmp_path))
    )
    DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert sorted_rows(queries.quality_scores(spark, str(tmp_path))) == sorted(
        tuple(row.values()) for row in records
    )

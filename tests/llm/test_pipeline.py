import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetwright.llm import bpe, queries
from fleetwright.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_final_plan, collect_records

LEAKED_TEXT = generate_text(30, 999)


def create_full_documents_df(spark, rows):
    return create_df(
        spark,
        [(doc_id, text, None, "test", None) for doc_id, text in rows],
        DOCUMENTS.schema,
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write clean documents 0 to 29 with a shared footer, plus one kind of synthetic defect per stage."""
    data_dir = str(tmp_path_factory.mktemp("planted"))
    rows = [(n, f"{generate_text(60 + 5 * n, n)}\nFooter") for n in range(30)]
    rows += [
        (100 + n, generate_text(80, 100 + n).replace(" ", "$$$ ")) for n in range(10)
    ]
    # Document 200 duplicates document 3 only after the footer is removed.
    rows += [
        (200, generate_text(75, 3)),
        (300, f"{generate_text(90, 300)} {LEAKED_TEXT}"),
    ]
    label_rows = [(n, 1) for n in range(20)] + [(100 + n, 0) for n in range(7)]
    create_full_documents_df(spark, rows).write.parquet(DOCUMENTS.path(data_dir))
    create_df(spark, label_rows, LABELS.schema).write.parquet(LABELS.path(data_dir))
    create_df(spark, [(1, LEAKED_TEXT)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(data_dir)
    )
    return data_dir


def test_pipeline_applies_every_stage(spark, planted_dir):
    clean_docs = create_full_documents_df(
        spark, [(n, generate_text(60 + 5 * n, n)) for n in range(30)]
    )
    expected = bpe.encode(clean_docs, queries.load_vocabulary()).select(
        "doc_id", "token_ids", "n_tokens"
    )
    assert collect_records(
        corpus_pipeline.run(spark, planted_dir).orderBy("doc_id")
    ) == collect_records(expected.orderBy("doc_id"))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns_for_edge_case_documents(
    spark, planted_dir, stage
):
    clashing_columns = (
        "score",
        "predicted",
        "kept_text",
        "fingerprint",
        "component_id",
        "contaminated",
    )
    docs = with_clashing_columns(
        create_full_documents_df(spark, awkward_corpus()), *clashing_columns
    )
    result_df = stage(spark, docs, planted_dir)
    assert result_df.dtypes == docs.dtypes
    records = collect_records(result_df)
    assert all(row[name] == "mine" for row in records for name in clashing_columns)
    assert_input_columns_preserved(records)


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.remove_common_lines, corpus_pipeline.remove_near_duplicates],
)
def test_dedup_stages_use_shuffled_hash_join(spark, planted_dir, stage):
    plan = get_final_plan(stage(spark, DOCUMENTS.read(spark, planted_dir), planted_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_stage_handles_empty_input(spark, planted_dir):
    docs = DOCUMENTS.read(spark, planted_dir).filter(F.col("doc_id") < 0)
    for _, stage in corpus_pipeline.STAGES:
        assert collect_records(stage(spark, docs, planted_dir)) == []

"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and
benchmark tables. Each stage's output is materialized as Parquet, so losing an executor requires recomputing
at most one stage.

All stages except the last preserve their input columns, regardless of name. Null texts are treated as empty,
null IDs sort last, and duplicate rows are retained until near-duplicate removal. Texts are never truncated,
and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm import bpe, quality
from fleetwright.llm.decontamination import flag_contaminated
from fleetwright.llm.documents import apply_preserving_columns
from fleetwright.llm.line_dedup import drop_common_lines
from fleetwright.llm.queries import load_vocabulary, load_training_labels
from fleetwright.llm.simhash import keep_one_of_each_group
from fleetwright.llm.tables import BENCHMARK, DOCUMENTS
from fleetwright.session import build_session
from fleetwright.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. All are kept unless the labels include both classes."""
    model = quality.fit_on_labels(docs, load_training_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: model.score(df).filter(F.col("predicted") == 1)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars``. Documents left empty are kept."""
    cleaned_df = apply_preserving_columns(
        docs, lambda df: drop_common_lines(df).withColumn("text", F.col("kept_text"))
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash fingerprints connected by Hamming distance <= 2."""
    return keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    benchmark_df = BENCHMARK.read(spark, sf_dir)
    return apply_preserving_columns(
        docs,
        lambda df: flag_contaminated(df, benchmark_df).filter(~F.col("contaminated")),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, load_vocabulary()).select("doc_id", "token_ids", "n_tokens")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokens of the remaining documents."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )

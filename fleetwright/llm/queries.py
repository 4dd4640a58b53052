"""Queries that run each corpus operator on its full table with production settings.

Transformed texts are returned as digests so that runs can be compared cheaply. Call the operators directly
to get the full texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm import bpe, quality
from fleetwright.llm.chat_format import format_conversations
from fleetwright.llm.decontamination import flag_contaminated
from fleetwright.llm.embedding_dedup import find_near_duplicate_vectors
from fleetwright.llm.line_dedup import drop_common_lines
from fleetwright.llm.simhash import near_duplicates
from fleetwright.llm.substring_dedup import remove_repeated_passages
from fleetwright.llm.suffix_dedup import remove_repeated_bytes
from fleetwright.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from fleetwright.llm.url_filter import ALLOW, BLOCK, classify_pages

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_FOLDS = 5

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer and return token counts and digests."""
    vocabulary = load_vocabulary(tokenizer_path)
    decoded = bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True), vocabulary
    )
    return decoded.select(
        "doc_id", "n_tokens", _sha256("token_ids", "ids"), _sha256("decoded", "decoded")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove word windows that occur in earlier documents and return per-document statistics."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept")
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Remove byte sequences that also start earlier in the corpus and return per-document statistics."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir), min_length)
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept_bytes", "kept")
    )


def common_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents and return per-document statistics."""
    deduplicated = drop_common_lines(_read_texts(spark, data_dir), min_documents)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept")
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    groups = find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir), threshold)
    return groups.select("vec_id", "n_links", "component_id", "kept")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation and render it as ChatML."""
    return format_conversations(CONVERSATIONS.read(spark, data_dir))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Determine whether each page is allowed using the URL rules, falling back to the link graph."""
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    ).coalesce(1)
    classified = classify_pages(PAGES.read(spark, data_dir), rules_df)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Score every document with a quality model trained without the held-out fold's labels."""
    docs = _read_texts(spark, data_dir)
    scored = quality.fit_on_labels(docs, load_training_labels(spark, data_dir)).score(
        docs, threshold
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and count the matching items."""
    flagged = flag_contaminated(
        _read_texts(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("item_ids").alias("n_items"), "best_overlap"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(_read_texts(spark, data_dir), shingle_words, max_distance)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``path``, defaulting to the production tokenizer in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out fold."""
    return LABELS.read(spark, data_dir).filter(~_is_held_out())


def _is_held_out() -> Column:
    """Return whether a document is in the evaluation fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")


def _sha256(column: str, prefix: str) -> Column:
    return F.sha2(column, 256).alias(f"{prefix}_sha256")

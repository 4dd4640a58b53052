"""Tests for running on a cluster: the command-line entry point and task code serialization."""

import subprocess
import sys

from pyspark import cloudpickle

from fleetwright.llm import __main__ as command_line
from fleetwright.llm import (
    bloom,
    bpe,
    chat_format,
    components,
    decontamination,
    embedding_dedup,
    line_dedup,
    minimisers,
    simhash,
    substring_dedup,
    suffix_dedup,
    super_kmers,
    text_features,
)

TASK_CODE = [
    (
        bloom._build_partial_filters,
        bloom._merge_partial_filters,
        line_dedup._hash_lines,
        line_dedup._find_candidate_lines,
    ),
    (bpe.Vocabulary, bpe.text_encoder, bpe._join_tokens),
    (chat_format.ChatTemplate, chat_format.RoleRepairer, chat_format._render_part),
    (components._contract_edges, simhash._simhash, text_features._compute_text_metrics),
    (decontamination.SpacedSeeds(), decontamination._extract_seeds),
    (embedding_dedup.HashFamily, embedding_dedup._compare_tiles),
    (substring_dedup.WordWindows(50, 8), suffix_dedup.ByteWindows(100, 34, "folder")),
    (
        minimisers._list_minimisers,
        super_kmers._SuperKmerPacker,
        super_kmers._find_repeats_in_partition,
        super_kmers._remove_spans,
    ),
]


def test_task_code_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['fleetwright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(TASK_CODE),
        check=True,
    )


def test_cli_writes_query_result(spark, sample_dir, output_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["rendered_chats", "--data", sample_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).first()["text"].startswith("<|im_start|>")

import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwright.llm import bpe, queries
from fleetwright.llm.tables import DOCUMENTS
from tests.llm.support import (
    assert_input_columns_preserved,
    awkward_corpus,
    create_documents_df,
    create_df,
    sort_rows,
    with_clashing_columns,
)
from tests.support import get_final_plan, collect_records, sorted_rows

# Synthetic inputs that stress the normalizer, pre-tokenizer and BPE merges.
EDGE_CASE_TEXTS = [
    "It's 2024: DON'T  panic!!!\r\n\tΣΊΣΥΦΟΣ İstanbul ǅ e\u0301 \u0301 ﬁ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof text|> </w>",
    "日本語のテキスト 👩‍👩‍👧 \x00\x1c\x85\u00a0 \u3000x\u00a0  y",
    "ab" * 20_000 + " " + "!" * 777,
]


def tokenizer_path(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = tokenizer_path(request.param)
    return bpe.Vocabulary.from_file(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encode_text(tokenizers):
    encode_texts = bpe.text_encoder(tokenizers[0])
    return lambda text: encode_texts(pa.array([text]))[0].as_py()


def library_round_trip(
    reference_tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text() | st.text("aeinstAS' \n.1É\u0301\u00a0", max_size=60))
def test_token_ids_match_reference_for_arbitrary_text(tokenizers, encode_text, text):
    ids, _ = library_round_trip(tokenizers[1], text)
    assert encode_text(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)


def test_pair_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 5)
    packed_ids = bpe.text_encoder(tokenizers[0])(
        pa.array(EDGE_CASE_TEXTS, pa.binary())
    ).to_pylist()
    expected = [library_round_trip(tokenizers[1], text)[0] for text in EDGE_CASE_TEXTS]
    assert packed_ids == [struct.pack(f"<{len(ids)}I", *ids) for ids in expected]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizers):
    vocabulary, reference_tokenizer = tokenizers
    rows = [*awkward_corpus(), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    actual = collect_records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    expected = [
        (doc_id, *library_round_trip(reference_tokenizer, text))
        for doc_id, text in rows
    ]
    assert sort_rows(
        (row["doc_id"], row["token_ids"], row["decoded"]) for row in actual
    ) == sort_rows(expected)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual)
    assert_input_columns_preserved(actual)


def test_decode_skips_null_and_unknown_ids(spark, tokenizers):
    vocabulary, reference_tokenizer = tokenizers
    tokens_df = create_df(
        spark,
        [(1, None), (2, [500, None, -1, 10**6, 600]), (3, [])],
        "row int, token_ids array<int>",
        1,
    )
    decoded = sorted_rows(bpe.decode(tokens_df, vocabulary).select("row", "decoded"))
    assert decoded == [(1, ""), (2, reference_tokenizer.decode([500, 600])), (3, "")]


def test_encodes_invalid_utf8_as_replacement_character(spark, tokenizers):
    vocabulary, reference_tokenizer = tokenizers
    # Deliberately corrupted for the test.
    docs_df = spark.range(1).select(
        F.lit(b"caf\xff au lait").cast("string").alias("text")
    )
    ids, _ = library_round_trip(reference_tokenizer, "caf\ufffd au lait")
    assert sorted_rows(bpe.encode(docs_df, vocabulary).select("token_ids")) == [(ids,)]


def test_empty_input_returns_no_rows(spark, tokenizers):
    assert (
        collect_records(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), tokenizers[0]), tokenizers[0]
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(Path(tokenizer_path(queries.TOKENIZER_FILE)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="model options"):
        bpe.Vocabulary.from_file(str(tmp_path / "changed.json"))


def test_token_digests_match_reference_without_shuffle(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for row in collect_records(DOCUMENTS.read(spark, sample_dir)):
        ids, text = library_round_trip(reference_tokenizer, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.token_digests(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted_rows(result_df) == sorted(expected)
    assert "Exchange" not in get_final_plan(result_df)

"""Byte-pair encoding by dynamic programming over the prefixes of each word, instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
BPE would leave the pair unchanged. Each prefix of a word therefore has exactly one valid last token: the
one that is a suffix of the prefix and is compatible with the last token of the preceding text. An
Aho-Corasick automaton enumerates those suffixes, and backtracking over the last tokens yields the encoding.

Vocabularies are byte-level BPE files from the ``tokenizers`` library. The library is used only for
normalisation and pre-tokenization, so that both follow its Unicode tables.
"""

from __future__ import annotations

import json
import re
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwright.llm.batches import limit_arrow_batches, slice_by_text_size
from fleetwright.llm.documents import text_bytes
from fleetwright.llm.memos import ArrayCache, MemoCache

# Encoding uses roughly 20x the input text size in memory.
ENCODE_BATCH_BYTES = 1024**2
REMEMBERED_PAIRS = 400_000

# Code point offset that marks a word's last symbol without colliding with the byte-level alphabet.
_WORD_END_SHIFT = 0x400
_NO_MERGE_RANK = 2**31
_LETTERS = string.ascii_letters.encode()

# Split pattern and whitespace normaliser used by tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Prefix for special tokens. It is outside the byte-level alphabet, so it never occurs in a regular word.
_SPECIAL_TOKEN_MARKER = "\0"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a tokenizer. Lists are indexed by token id."""

    tokens: list[str]
    special: dict[str, int]
    marks_word_ends: bool
    merge_rank: dict[tuple[int, int], int]
    parts: list[tuple[int, int] | None]
    born: list[int]
    suffixes: ahocorasick.Automaton
    settings: dict

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(settings)
        model = settings["model"]
        special_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
        vocab_size = max(id_to_token) + 1
        vocabulary = cls(
            tokens=[id_to_token.get(token_id) for token_id in range(vocab_size)],
            special=special_tokens,
            marks_word_ends=bool(model.get("end_of_word_suffix")),
            merge_rank={},
            parts=[None] * vocab_size,
            born=[-1] * vocab_size,
            suffixes=ahocorasick.Automaton(),
            settings=settings
            | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []},
        )
        for token_id, token_string in vocabulary._replay_merges(model).items():
            vocabulary.suffixes.add_word(token_string, (token_id, len(token_string)))
        vocabulary.suffixes.make_automaton()
        return vocabulary

    def _replay_merges(self, model: dict) -> dict[int, str]:
        """Record each token's merge rank and source pair. Return the token strings that BPE can emit, by id."""
        token_to_id = model["vocab"]
        word_end = model.get("end_of_word_suffix")
        reachable = {
            token_id: token
            for token, token_id in token_to_id.items()
            if len(token) == 1
        }
        if word_end:
            reachable |= {
                token_id: _mark_word_end(token[0])
                for token, token_id in token_to_id.items()
                if token[1:] == word_end
            }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = token_to_id[first]
            right = token_to_id[second]
            merged = token_to_id[first + second]
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right)
            ):
                reachable[merged] = reachable[left] + reachable[right]
                self.parts[merged], self.born[merged] = (left, right), rank
            self.merge_rank[left, right] = rank
        return reachable

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as that same pair.

        Undoes their merges in reverse rank order, checking for a merge across the token boundary that would
        have been applied first. Ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE_RANK
        while self.merge_rank.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if self.born[left] > self.born[right]:
                rank_limit = self.born[left]
                left = self.parts[left][1]
            elif self.born[right] >= 0:
                rank_limit = self.born[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens``, without a shuffle.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers (the
    training shard format). Special tokens are never added, but are recognised when they appear in the text.
    Null and empty texts have no tokens, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    so document ids may be null or duplicated. Existing columns with the output names are overwritten.
    """
    limit_arrow_batches(docs_df.sparkSession)
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("binary" if packed else "array<int>")
    def compute_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = text_encoder(Vocabulary(**vocab_broadcast.value))
        for batch in slice_by_text_size(
            (pa.record_batch({"text": texts}) for texts in batches), ENCODE_BATCH_BYTES
        ):
            packed_ids = encode_texts(batch["text"])
            pa.default_memory_pool().release_unused()
            yield packed_ids if packed else _unpack_token_ids(packed_ids)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference.
    encoded_df = docs_df.withColumn(
        "token_ids", compute_token_ids.asNondeterministic()(text_bytes())
    )
    token_count = F.octet_length("token_ids") / 4 if packed else F.size("token_ids")
    return encoded_df.withColumn("n_tokens", token_count.cast("bigint"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A byte-level decoder restores the original bytes. Without a decoder, the token strings are joined
    with spaces. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    limit_arrow_batches(df.sparkSession)
    if vocabulary.settings["decoder"]:
        separator, token_bytes = b"", _decode_token_bytes(vocabulary)
    else:
        separator, token_bytes = b" ", [
            token and token.encode() for token in vocabulary.tokens
        ]
    token_bytes_broadcast = df.sparkSession.sparkContext.broadcast(token_bytes)

    @F.arrow_udf("binary")
    def decode_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_bytes = pa.array([*token_bytes_broadcast.value, None], pa.binary())
        for ids in batches:
            yield _join_tokens(
                ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids),
                id_to_bytes,
                separator,
            )

    return df.withColumn(
        "decoded", F.make_valid_utf8(decode_token_ids("token_ids").cast("string"))
    )


def text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes binary UTF-8 texts as packed token ids, caching the encoded words."""
    pre_tokenizer = _PreTokenizer(vocabulary)
    encode_word = _WordEncoder(vocabulary).encode
    encode_words = ArrayCache(
        lambda words: pa.array(
            map(encode_word, words.cast("string").to_pylist()), pa.binary()
        )
    )
    encode_chunks = ArrayCache(
        lambda chunks: _encode_pieces(
            _split_each(chunks, pre_tokenizer.words), encode_words
        )
    )
    return lambda texts: _encode_pieces(pre_tokenizer.stretches(texts), encode_chunks)


class _WordEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        # Pair compatibility cache, indexed as can_follow[token][previous].
        self.can_follow: list[dict[int, bool]] = [{} for _ in self.vocabulary.tokens]
        self.pairs = 0

    def encode(self, word: str) -> bytes:
        """Encode one word as packed token ids, in time linear in its length."""
        if self.pairs > REMEMBERED_PAIRS:
            self._forget_pairs()
        vocabulary = self.vocabulary
        can_follow = self.can_follow
        if word[0] == _SPECIAL_TOKEN_MARKER:
            return struct.pack("<I", vocabulary.special[word[1:]])
        if vocabulary.marks_word_ends:
            word = word[:-1] + _mark_word_end(word[-1])
        last_token, backpointers, prefix_end = [], [], -1
        # The automaton yields the suffixes of each prefix longest first.
        for end, (token, length) in vocabulary.suffixes.iter(word):
            if end == prefix_end:
                continue
            if length <= end:
                previous = last_token[end - length]
                is_compatible = can_follow[token].get(previous)
                if is_compatible is None:
                    is_compatible = can_follow[token][previous] = vocabulary.compatible(
                        previous, token
                    )
                    self.pairs += 1
                if not is_compatible:
                    continue
            last_token.append(token)
            backpointers.append(end - length)
            prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_token[prefix_end])
            prefix_end = backpointers[prefix_end]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))


class _PreTokenizer:
    """Splits texts into chunks at word boundaries, then splits each chunk into normalised words."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(json.dumps(vocabulary.settings))
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenizer = tokenizer.pre_tokenizer
        special_pattern = "|".join(
            map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        )
        special_regex = re.compile(f"({special_pattern or '(?!)'})")

        def split_chunk(chunk: bytes) -> tuple[str, ...]:
            words: list[str] = []
            for part in special_regex.split(chunk.decode(errors="replace")):
                if part in vocabulary.special:
                    words.append(_SPECIAL_TOKEN_MARKER + part)
                else:
                    words += [
                        word
                        for word, _ in pre_tokenizer.pre_tokenize_str(normalize(part))
                    ]
            return tuple(words)

        self.split = MemoCache(split_chunk)
        self.lowers = normalize("A") == "a"
        self.keeps_white_space = bool(split_chunk(b" \n"))

    def stretches(self, texts: pa.Array) -> pa.ListArray:
        if self.keeps_white_space:
            return _split_each(texts, re.compile(rb"(?<=[!-~])(?=\s)").split)
        # Use views because casting to string would reject invalid UTF-8.
        return pc.ascii_split_whitespace(texts.cast("binary").view("string")).view(
            pa.list_(pa.binary())
        )

    def words(self, chunk: bytes) -> tuple[str, ...]:
        """Split a chunk into words.

        Leading ASCII letters only extend the first word, so only the suffix is split, improving cache hit rates.
        """
        prefix_length = len(chunk) - len(chunk.lstrip(_LETTERS)) - 1
        if prefix_length < 1:
            return self.split[chunk]
        first, *rest = self.split[chunk[prefix_length:]]
        prefix = chunk[:prefix_length].decode()
        return (prefix.lower() if self.lowers else prefix) + first, *rest


def _split_each(
    values: pa.Array, split_fn: Callable[[bytes], Sequence[bytes | str]]
) -> pa.ListArray:
    return pa.array(map(split_fn, values.to_pylist()), pa.list_(pa.binary()))


def _encode_pieces(pieces: pa.ListArray, encoder: ArrayCache) -> pa.Array:
    """Encode the pieces in each list and concatenate their packed token ids."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pieces.offsets, encoder(pieces.values)), b""
    )


def _mark_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_SHIFT)


def _validate_tokenizer_config(settings: dict) -> None:
    """Reject configs for which this encoder would silently produce different ids than ``tokenizers``."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    normalizer = settings["normalizer"] or {"normalizers": []}
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    patterns = [step.get("pattern") for step in split_steps]
    steps = normalizer.get("normalizers", [normalizer])
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if steps else []),
    )
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "these model options": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "an alphabet other than bytes": byte_level.get("type") != "ByteLevel",
        "a prefix space": byte_level.get("add_prefix_space"),
        "this word pattern": patterns
        != ([] if byte_level.get("use_regex", True) else [{"Regex": _WORD_PATTERN}]),
        "this normaliser": any(
            step["type"] not in ("NFC", "Lowercase") and step != _WHITESPACE_NORMALIZER
            for step in steps
        ),
        "this decoder": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
        "these added tokens": any(
            any(map(token.get, unsupported_options))
            or not re.fullmatch(r"[^\w\s]\S*", token["content"])
            for token in settings["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"can't encode with {' or '.join(errors)}")


def _decode_token_bytes(vocabulary: Vocabulary) -> list[bytes | None]:
    """Return the raw bytes of each token.

    The byte-level alphabet maps visible Latin-1 bytes to themselves and the rest to code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    return [
        token
        and (
            token.encode()
            if token in vocabulary.special
            else token.translate(code_point_to_byte).encode("latin-1")
        )
        for token in vocabulary.tokens
    ]


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    packed = packed.fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(packed).to_numpy()) // 4
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets), np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    )


def _join_tokens(ids: pa.ListArray, spellings: pa.Array, separator: bytes) -> pa.Array:
    """Look up and join the token bytes for each id list. Unknown ids map to the trailing null in ``spellings``."""
    unknown_id = len(spellings) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = spellings.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    offsets -= np.searchsorted(
        np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
    )

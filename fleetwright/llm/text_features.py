"""Language-agnostic text quality features based on character, word, line and repetition statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.llm.batches import to_list_array
from fleetwright.llm.documents import text_bytes

# Character classes: uppercase letters, digits, prose punctuation, emphasis marks, other symbols and whitespace.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    string.whitespace,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    float,
)

# Each metric is clipped at each of these thresholds, so a linear model can fit a piecewise-linear response.
_LEVELS = np.array([0.1, 0.3, 1.0])
_METRIC_COUNT = len(_CHAR_CLASSES) + 7
FEATURE_COUNT = _METRIC_COUNT * len(_LEVELS)


def text_features() -> Column:
    """Compute ``FEATURE_COUNT`` features in the range [0, 1] over the full ``text``."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        metrics = np.array(
            [_compute_text_metrics(text) for text in texts.to_pylist()]
        ).reshape(-1, _METRIC_COUNT, 1)
        return to_list_array(
            np.minimum(metrics / _LEVELS, 1)
            .astype(np.float32)
            .reshape(-1, FEATURE_COUNT)
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for each reference.
    return extract_features.asNondeterministic()(text_bytes())


def _compute_text_metrics(text: bytes) -> list[float]:
    char_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CHAR_CLASS_BY_BYTE
    )
    words, lines = text.split(), text.split(b"\n")
    word_counts = Counter(words)
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    duplicate_word_ratio = (len(words) - len(word_counts)) / num_words
    top_word_ratio = (max(word_counts.values(), default=1) - 1) / num_words
    adjacent_repeat_ratio = sum(map(eq, words, words[1:])) / num_words
    duplicate_line_ratio = (
        sum(map(len, lines)) - sum(map(len, set(lines)))
    ) / num_bytes
    newlines_per_word = (len(lines) - 1) / num_words
    log_length = math.log10(num_words) / 6
    return [
        *(char_class_counts / num_bytes),
        duplicate_word_ratio,
        top_word_ratio,
        adjacent_repeat_ratio,
        duplicate_line_ratio,
        newlines_per_word,
        log_length,
        not words,
    ]

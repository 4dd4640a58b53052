"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a linear function of its text features. The probability that one document is preferred
to another is the logistic function of their strength difference. Pairwise differences do not determine an
intercept, so the cutoff between kept and rejected documents is a quantile of the strengths in the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.batches import limit_arrow_batches
from fleetwright.llm.text_features import FEATURE_COUNT, text_features
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

THRESHOLD = 0.3
MAX_PER_CLASS = 10_000
MAX_PAIRS = 60_000
L2_PENALTY = 1e-4

# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_HISTOGRAM_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Text feature weights and the minimum strength required to keep a document."""

    weights: tuple[float, ...]
    cutoff: float = 0.0

    def strength(self, features: Column) -> Column:
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(0.0),
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) without a shuffle.

        The score is the probability of being preferred to a baseline, calibrated so that a document at the
        cutoff scores ``threshold``. It depends only on the full text, so identical texts get the same score.
        A null text is scored as an empty string. Existing output columns are overwritten.
        """
        limit_arrow_batches(docs.sparkSession)
        margin = self.strength(F.col("score")) - self.cutoff
        score = threshold / (threshold + (1 - threshold) * F.exp(-margin))
        scored = docs.withColumn("score", text_features()).withColumn("score", score)
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_per_class: int = MAX_PER_CLASS,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality``), preferring documents labelled 1 to those labelled 0.

    Training pairs come from at most ``max_per_class`` documents per class, sampled by id hash. The cutoff is
    the ``reject_fraction`` quantile of strength across all ``docs``. By default, ``reject_fraction`` is the
    fraction of ``docs`` below the strength that best separates all labelled documents.

    Null, conflicting and unmatched labels are ignored, and duplicate labels count once. If either class is
    missing there are no training pairs, so all documents get the same score and are kept.
    """
    features = _build_feature_table(docs)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    labelled = materialize(
        lookup_join(
            features, mean_labels.filter(F.col("quality").isin(0, 1)), ["doc_id"]
        ),
        "labelled",
    )
    shuffled = labelled.orderBy(F.xxhash64("doc_id"), "features")
    positives, negatives = (
        _collect_feature_matrix(
            shuffled.filter(F.col("quality") == label).limit(max_per_class)
        )
        for label in (1, 0)
    )
    model = QualityModel(
        tuple(fit_weights(_pair_differences(positives, negatives)).tolist())
    )
    histogram = _Histogram.of(features, model)
    if reject_fraction is None:
        reject_fraction = histogram.share_below(_find_best_cutoff(labelled, model))
    return replace(model, cutoff=histogram.quantile(reject_fraction))


def fit_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_fraction: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` of the ``preferences`` (``winner_id``, ``loser_id``), sampled by hash.

    The cutoff is the ``reject_fraction`` quantile of strength across all ``docs``. Pairs that reference an
    unknown document are ignored.
    """
    features = _build_feature_table(docs)
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = lookup_join(pairs, features.toDF(f"{side}_id", side), [f"{side}_id"])
    differences = pairs.withColumn(
        "features", F.zip_with("winner", "loser", lambda winner, loser: winner - loser)
    )
    sample = differences.orderBy(F.xxhash64("winner_id", "loser_id"), "features").limit(
        max_pairs
    )
    model = QualityModel(tuple(fit_weights(_collect_feature_matrix(sample)).tolist()))
    return replace(
        model, cutoff=_Histogram.of(features, model).quantile(reject_fraction)
    )


def fit_weights(differences: np.ndarray, penalty: float = L2_PENALTY) -> np.ndarray:
    """Minimise the L2-regularised mean logistic loss on winner-minus-loser features using Newton's method."""
    num_pairs = max(len(differences), 1)
    weights = np.zeros(differences.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).sum() / num_pairs
            + penalty / 2 * candidate @ candidate
        )

    while True:
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - p_error @ differences / num_pairs
        hessian = (
            differences.T * (p_error * (1 - p_error))
        ) @ differences / num_pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


@dataclass(frozen=True)
class _Histogram:
    """Document counts per strength bin, in ascending bin order."""

    steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, features: DataFrame, model: QualityModel, weight: Column | None = None
    ) -> _Histogram:
        bin_index = F.floor(model.strength(F.col("features")) / _HISTOGRAM_BIN_WIDTH)
        counts = features.groupBy(bin_index).agg(
            F.sum(F.lit(1) if weight is None else weight)
        )
        return cls(*np.array(sorted(counts.collect())).reshape(-1, 2).T)

    def share_below(self, strength: float) -> float:
        return self.counts[
            (self.steps + 0.5) * _HISTOGRAM_BIN_WIDTH < strength
        ].sum() / max(self.counts.sum(), 1)

    def quantile(self, fraction: float) -> float:
        """Return a cutoff that rejects as many documents as possible without exceeding ``fraction``. Ties are kept."""
        if not 0 <= fraction <= 1:
            raise ValueError("a share lies between 0 and 1")
        return self.border_after(
            np.searchsorted(
                np.cumsum(self.counts) / max(self.counts.sum(), 1), fraction, "right"
            )
        )

    def border_after(self, num_bins: int) -> float:
        """Return the strength midway between the lowest ``num_bins`` bins and the remaining bins."""
        if not len(self.steps):
            return -_HISTOGRAM_BIN_WIDTH
        padded = np.concatenate([self.steps[:1] - 2, self.steps, self.steps[-1:] + 2])
        return (
            float(padded[num_bins] + 1 + padded[num_bins + 1])
            / 2
            * _HISTOGRAM_BIN_WIDTH
        )


def _find_best_cutoff(labelled: DataFrame, model: QualityModel) -> float:
    """Return the strength cutoff that misclassifies the fewest labelled documents."""
    if not any(model.weights):
        return -math.inf
    class_balance = _Histogram.of(labelled, model, weight=1 - 2 * F.col("quality"))
    return class_balance.border_after(
        np.argmax(np.append(0, np.cumsum(class_balance.counts)))
    )


def _build_feature_table(docs: DataFrame) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    return materialize(
        docs.select("doc_id", text_features().alias("features")), "text-features"
    )


def _collect_feature_matrix(df: DataFrame) -> np.ndarray:
    values = df.select("features").toArrow()["features"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(-1, FEATURE_COUNT)


def _pair_differences(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Return feature differences for all positive-negative pairs, randomly downsampled to at most ``MAX_PAIRS``."""
    total_pairs = len(positives) * len(negatives)
    pair_indices = np.random.default_rng(0).choice(
        total_pairs, min(total_pairs, MAX_PAIRS), replace=False
    )
    positive_indices, negative_indices = np.divmod(pair_indices, max(len(negatives), 1))
    return positives[positive_indices] - negatives[negative_indices]

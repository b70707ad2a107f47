"""Quality classifier trained with non-negative positive-unlabeled learning (Kiryo et al., 2017).

Training needs only trusted (positive) documents and the unlabeled corpus. The corpus is a mixture
with a fraction ``prior`` of positives, so the loss on its negatives is the total loss minus
``prior`` times the loss on positives. This unbiased estimate is clamped at zero, since a model
would otherwise overfit by driving it negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stintlab.llm import variety
from stintlab.llm.arrays import TextBatch, list_array, struct_array
from stintlab.llm.learning import Adam, Weights, sigmoid
from stintlab.llm.selection import sample_texts
from stintlab.llm.tasks import apply_text_udf
from stintlab.llm.text_statistics import STATISTICS, compute_text_statistics
from stintlab.session import run_concurrently


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``sample_rows`` caps each of the positive and unlabeled samples.

    If ``prior`` is not set, it is estimated from the same two samples.
    """

    sample_rows: int = 10_000
    prior: float | None = None
    hidden_units: int = 8
    steps: int = 400
    rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardized ``compute_text_statistics`` features."""

    prior: float
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def score(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is high quality."""
        statistics = compute_text_statistics(texts)
        probs = sigmoid(
            _forward(self.weights, (statistics - self.centre) / self.scale)[1]
        )
        return np.where(statistics[:, STATISTICS.index("brevity")] < 1, probs, 0.0)


def fit_quality(
    docs: DataFrame,
    positive_ids: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train with the documents in ``positive_ids`` as positives and all ``docs`` as unlabeled.

    Spark extracts features from two bounded samples, and only those features are collected. Rows
    with a null id are not sampled, and duplicate ids and texts count once. With fewer than two
    positives, training is skipped and the model scores every text that contains words as 0.5.
    """

    def sample_features(candidate_ids: DataFrame | None, seed: int) -> np.ndarray:
        sample = sample_texts(docs, candidate_ids, config.sample_rows, seed)
        features = apply_text_udf(
            _extract_features, "statistics array<double>, signature array<long>"
        )
        table = (
            sample.select("doc_id", features.alias("row")).toArrow().sort_by("doc_id")
        )
        columns = table["row"].combine_chunks().flatten()
        statistics, signatures = (column.flatten().to_numpy() for column in columns)
        is_novel = variety.is_novel(signatures.reshape(-1, variety.BANDS))
        return statistics.reshape(-1, len(STATISTICS))[is_novel]

    positives, unlabeled = run_concurrently(
        docs.sparkSession,
        lambda: sample_features(positive_ids, config.seed),
        lambda: sample_features(None, config.seed + 1),
    )
    return train(positives, unlabeled, config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null or blank texts score 0. Null and duplicate ids pass through unchanged, and empty input
    returns no rows.
    """
    return docs.select("doc_id", _build_score_column(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` is at least ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(model) >= threshold)


def _build_score_column(model: QualityModel) -> Column:
    return apply_text_udf(lambda texts: pa.array(model.score(texts)), "double")


def _extract_features(texts: TextBatch) -> pa.Array:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    statistics = compute_text_statistics(texts)
    signatures = variety.compute_signatures(texts)
    return struct_array(
        statistics=to_list_array(statistics), signature=to_list_array(signatures)
    )


def train(
    positives: np.ndarray, unlabeled: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    """Minimize the non-negative risk on the positive and unlabeled feature matrices."""
    rng = np.random.default_rng(config.seed)
    n_features = positives.shape[1]
    n_hidden = config.hidden_units
    weights = {
        "inner": rng.normal(0, 0.1, (n_features, n_hidden)),
        "inner_bias": np.zeros(n_hidden),
        "outer": np.zeros(n_hidden),
        "outer_bias": np.zeros(1),
    }
    if min(len(positives), len(unlabeled)) < 2:
        return QualityModel(0.5, np.zeros(n_features), np.ones(n_features), weights)

    mean = positives.mean(axis=0)
    scale = unlabeled.std(axis=0) + 0.02
    positives = (positives - mean) / scale
    unlabeled = (unlabeled - mean) / scale
    prior = config.prior or estimate_prior(positives, unlabeled)
    inputs = np.concatenate([positives, unlabeled])
    optimizer = Adam(weights, config.rate)
    for _ in range(config.steps):
        hidden, logits = _forward(weights, inputs)
        logit_grads = compute_risk_gradients(
            logits[: len(positives)], logits[len(positives) :], prior
        )
        hidden_grads = np.outer(logit_grads, weights["outer"]) * (hidden > 0)
        optimizer.step(
            {
                "inner": inputs.T @ hidden_grads + config.penalty * weights["inner"],
                "inner_bias": hidden_grads.sum(axis=0),
                "outer": logit_grads @ hidden + config.penalty * weights["outer"],
                "outer_bias": logit_grads.sum(keepdims=True),
            }
        )
    return QualityModel(prior, mean, scale, weights)


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["inner"] + weights["inner_bias"], 0)
    return hidden, hidden @ weights["outer"] + weights["outer_bias"]


def compute_risk_gradients(
    positive_logits: np.ndarray, unlabeled_logits: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to both samples' logits.

    The risk is ``prior * loss(positive, +1) + max(0, loss(unlabeled, -1) - prior *
    loss(positive, -1))``. The sigmoid loss is bounded, making it robust to an inexact prior.
    """
    positive_probs = sigmoid(positive_logits)
    unlabeled_probs = sigmoid(unlabeled_logits)
    is_unclamped = unlabeled_probs.mean() > prior * positive_probs.mean()
    positive_grads = (
        -prior
        * (1 + is_unclamped)
        * positive_probs
        * (1 - positive_probs)
        / len(positive_probs)
    )
    return np.concatenate(
        [
            positive_grads,
            is_unclamped
            * unlabeled_probs
            * (1 - unlabeled_probs)
            / len(unlabeled_probs),
        ]
    )


def estimate_prior(positives: np.ndarray, unlabeled: np.ndarray) -> float:
    """Estimate the positive class prior with Best Bin Estimation (Garg et al., 2021).

    Each half of a sample is scored by rankers fitted on the other halves. Above a threshold that
    no negatives pass, the unlabeled tail fraction is ``prior`` times the positive tail fraction.
    The ranker and threshold with the lowest upper confidence bound on that ratio are used. One
    standard error is added, since underestimating the prior would make a model reject good text.
    """
    positives, unlabeled = map(
        np.random.default_rng(0).permutation, (positives, unlabeled)
    )
    fold_scores = [
        _compute_rankings(
            positives[train_fold::2],
            unlabeled[train_fold::2],
            sample[1 - train_fold :: 2],
        )
        for sample in (positives, unlabeled)
        for train_fold in (0, 1)
    ]
    confidence_margin = sum(
        3 / np.sqrt(len(sample)) for sample in (positives, unlabeled)
    )
    bins = []
    for scores in zip(np.hstack(fold_scores[:2]), np.hstack(fold_scores[2:])):
        positive_tail, unlabeled_tail = (
            1 - np.searchsorted(np.sort(s), scores[0]) / len(s) for s in scores
        )
        bins += zip(
            (unlabeled_tail + confidence_margin) / positive_tail,
            unlabeled_tail / positive_tail,
        )
    ratio = min(float(min(bins)[1]), 1.0)
    return min(ratio + (ratio * (1 - ratio) / len(unlabeled)) ** 0.5, 1.0)


def _compute_rankings(
    positives: np.ndarray, unlabeled: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Score rows by a linear discriminant and by negative squared Mahalanobis distance.

    The distance catches low-quality text that deviates from the positives in any direction.
    """
    precision = np.linalg.inv(
        np.cov(positives.T, bias=True) + 0.1 * np.eye(positives.shape[1])
    )
    centered = features - positives.mean(axis=0)
    discriminant = (
        centered @ precision @ (positives.mean(axis=0) - unlabeled.mean(axis=0))
    )
    return np.stack([discriminant, -(centered @ precision * centered).sum(axis=1)])

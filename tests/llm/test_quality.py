"""Tests for the positive-unlabelled quality classifier on synthetic prose and low-quality text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stintlab.llm import quality
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_sentences


def corpus(seed: int, size: int) -> list[tuple]:
    """Generate (doc_id, text) pairs in which every fourth document is corrupted."""
    rng = random.Random(seed)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:25] * 40,
    )
    texts = [generate_sentences(rng, rng.randint(5, 40)) for _ in range(size)]
    return [
        (n, text if n % 4 else rng.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("shift", [-2.0, 3.0])
def test_non_negative_risk_gradients_match_finite_differences(shift):
    def compute_risk(logits):
        pos_loss = 1 / (1 + np.exp(logits))
        neg_loss = 1 / (1 + np.exp(-logits))
        return 0.7 * pos_loss[:4].mean() + max(
            0, neg_loss[4:].mean() - 0.7 * neg_loss[:4].mean()
        )

    logits = np.random.default_rng(0).normal(size=10) + shift * (np.arange(10) < 4)
    expected = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert quality.compute_risk_gradients(logits[:4], logits[4:], 0.7) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9, 1.0])
def test_estimates_class_prior_from_mixture(prior):
    rng = np.random.default_rng(1)
    positives, mixture = rng.normal(size=(2, 4000, 5))
    mixture[int(4000 * prior) :, 0] += 5
    assert quality.estimate_prior(positives, mixture) == pytest.approx(prior, abs=0.02)


def test_filters_low_quality_documents_without_negative_labels(spark):
    duplicated_text = generate_sentences(random.Random(0), 30)
    near_duplicates = [
        (1000 + 4 * n, f"{duplicated_text} Page{n}.") for n in range(300)
    ]
    train_df = documents(
        spark,
        [*corpus(1, 600), *near_duplicates, (601, None), (5, "again"), (None, "no id")],
    )
    model = quality.fit_quality(train_df, train_df.filter("doc_id % 4 = 1"))
    assert model.prior == pytest.approx(0.75, abs=0.04)

    held_out = corpus(2, 200)
    long_text = "\n".join(text for n, text in corpus(3, 1200) if n % 4)
    positives = [pair for pair in held_out if pair[0] % 4] + [
        held_out[1],
        (None, held_out[2][1]),
        (-1, long_text),
    ]
    positives.append(near_duplicates[0])
    negatives = [
        *held_out[::4],
        (-2, None),
        (-3, " \n"),
        (-4, long_text[:5000] + long_text.upper()),
    ]
    filtered_df = quality.filter_by_quality(
        documents(spark, positives + negatives), model
    )
    assert_same_rows(
        collect_rows(filtered_df.drop("text")),
        [(doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id, _ in positives],
    )


def test_any_text_with_words_passes_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    model = quality.fit_quality(empty_df, empty_df)
    scores_df = quality.score_quality(documents(spark, [(1, "text"), (2, None)]), model)
    assert_same_rows(collect_rows(scores_df), [(1, 0.5), (2, 0.0)])
    assert quality.score_quality(empty_df, model).isEmpty()

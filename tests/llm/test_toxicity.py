"""Tests for the GRU toxicity classifier. The "insults" are synthetic nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stintlab.llm import gru, toxicity
from stintlab.llm.arrays import TextBatch
from stintlab.llm.word_windows import PADDING, TokenizedTexts, build_sliding_windows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_words


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=array.shape) for name, array in initial_weights.items()
    }
    inputs = rng.normal(size=(4, 3, 2))
    logit_grads = np.array([0.7, -1.3])
    mask = np.arange(4)[:, None] < [4, 2]
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)

    for array, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                array[index] += step
                losses.append(
                    logit_grads @ gru.ForwardPass(weights, inputs, mask).logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    tokenized = TokenizedTexts.of(TextBatch.of(["a b c d e f g h", None, "I, j"]))
    windows, offsets = build_sliding_windows(tokenized, 4, 3)
    assert windows.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [8, 9, PADDING, PADDING],
    ]
    assert offsets.tolist() == [0, 3, 3, 4]


def corpus(seed: int, size: int, suffixes: str) -> list[tuple]:
    """Generate (doc_id, text) pairs in which every third document contains one insult."""
    rng, pairs = random.Random(seed), []
    for doc_id in range(size):
        words = generate_words(rng, rng.randint(3, 200))
        if doc_id % 3 == 0:
            insult = rng.choice(["grubz", "Snörk"]) + rng.choice(suffixes.split())
            words.insert(rng.randint(0, len(words)), insult)
        pairs.append((doc_id, " ".join(words)))
    return pairs


def test_detects_unseen_insult_variants_at_any_position(spark):
    train_df = documents(
        spark, [*corpus(1, 450, "a er ing ol"), (450, None), (None, "grubza")]
    )
    labels_df = train_df.selectExpr(
        "doc_id", "if(doc_id = 1, NULL, int(doc_id % 3 = 0)) AS toxic"
    )
    model = toxicity.fit_toxicity(train_df.union(train_df), labels_df.union(labels_df))

    long_text = " ".join(generate_words(random.Random(2), 300_000))
    eval_pairs = corpus(3, 150, "y ish um")
    eval_pairs += [(150, long_text + " SNÖRKY!"), (151, long_text)]
    eval_pairs += [eval_pairs[0], (152, None), (154, "?!"), (None, "ka")]
    scored_rows = collect_rows(
        toxicity.score_toxicity(documents(spark, eval_pairs), model)
    )
    predictions = [(doc_id, score >= 0.5) for doc_id, score, *_ in scored_rows]
    assert_same_rows(
        predictions, [(n, n is not None and n % 3 == 0) for n, _ in eval_pairs]
    )
    window_counts = {doc_id: counts for doc_id, _, *counts in scored_rows}
    assert (window_counts[150], window_counts[152]) == ([12_500, 1], [0, 0])


def test_benign_words_from_duplicated_toxic_text_are_not_flagged():
    texts = [text for _, text in corpus(1, 450, "a er ing ol")]
    benign_text = " ".join(generate_words(random.Random(4), 400, "pi vex do chu wy"))
    toxic_texts = texts[::3] + [f"{benign_text} grubza {i}" for i in range(150)]
    model = toxicity.train(
        texts[1::3] + texts[2::3], toxic_texts, toxicity.ToxicityTrainingSettings()
    )
    scores = (
        model.score(TextBatch.of([benign_text, "ka snörkum lo"]))
        .field("score")
        .to_numpy()
    )
    assert list(scores >= 0.5) == [False, True]


def test_scores_are_zero_when_training_data_lacks_a_class(spark):
    docs_df = documents(spark, [(1, "grubza")])
    empty_df = documents(spark, [])
    for train_df in (docs_df, empty_df):
        model = toxicity.fit_toxicity(
            train_df, train_df.selectExpr("doc_id", "1 AS toxic")
        )
        assert collect_rows(toxicity.score_toxicity(docs_df, model)) == [(1, 0, 1, 0)]
    assert toxicity.score_toxicity(empty_df, model).isEmpty()

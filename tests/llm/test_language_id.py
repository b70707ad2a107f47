"""Tests for language identification with hyperdimensional profiles."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintlab.llm.arrays import TextBatch
from stintlab.llm.language_id import (
    fit_languages,
    identify_languages,
    compute_text_profiles,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_sentences

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "fore": "ka lo mi ner tu",
    "back": "ak ol im ren ut",
    "east": "да ню ша 語 言",
}


def test_profile_is_sum_of_nearly_orthogonal_trigram_vectors():
    texts = ["a", "ab", "ba", "12, AB!!", "", "..."]
    single, forward, backward, noisy, *blank = compute_text_profiles(
        TextBatch.of(texts), 4096
    )
    assert set(single) == {-2, 2}
    assert abs(forward @ backward) < 0.08 * (forward @ forward)
    assert np.array_equal(forward, noisy)
    assert np.array_equal(forward, compute_text_profiles(TextBatch.of(["ab"]), 4096)[0])
    assert not np.any(blank)


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(spark):
    rng, languages = random.Random(4), list(SYLLABLES)
    train_pairs = [
        (n, generate_sentences(rng, 8, SYLLABLES[languages[n % 3]])) for n in range(30)
    ]
    lang = F.when(F.col("doc_id") == 31, "mute").otherwise(
        F.get(F.lit(languages), F.col("doc_id") % 3)
    )
    examples = documents(spark, [*train_pairs, (30, None), (31, "42"), (None, "qqq")])
    model = fit_languages(examples.withColumn("lang", lang))
    assert model.languages == ("back", "east", "fore")

    test_pairs = [
        (n, generate_sentences(rng, 2, SYLLABLES[languages[n % 3]])) for n in range(60)
    ]
    mixed_text = generate_sentences(rng, 100, SYLLABLES["back"]) + generate_sentences(
        rng, 30_000, SYLLABLES["fore"]
    )
    test_pairs += [test_pairs[0], (60, mixed_text)]
    edge_cases = [(-1, None), (-2, ""), (-3, "1984 … ²"), (None, "?")]
    actual = collect_rows(
        identify_languages(documents(spark, test_pairs + edge_cases), model)
    )
    expected = [(n, languages[n % 3]) for n, _ in test_pairs] + [
        (n, "und") for n, _ in edge_cases
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score, _ in actual
    )


def test_tie_resolves_to_first_language(spark):
    docs = documents(spark, [(2, "same words"), (1, "same words")])
    examples = docs.withColumn("lang", F.col("doc_id").cast("string"))
    actual = identify_languages(docs, fit_languages(examples))
    assert collect_rows(actual, "lang_pred", "margin") == [("1", 0), ("1", 0)]
    with pytest.raises(ValueError, match="languages"):
        fit_languages(examples, max_languages=1)


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    model = fit_languages(empty_docs.withColumn("lang", F.lit("any")))
    assert collect_rows(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, "und", 0, 0)
    ]
    assert identify_languages(empty_docs, model).isEmpty()

"""Tests for content-defined chunking and exact deduplication by chunk sequence."""

from __future__ import annotations

import random

import pytest

from stintlab.llm.arrays import TextBatch
from stintlab.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    ascii_lower,
    generate_sentences,
    sha256,
)


def test_chunk_boundaries_depend_on_content_not_offset():
    text = generate_sentences(random.Random(0), 2000)
    chunks, bounds = Chunker().cut(
        TextBatch.of([text, "", "An opening. " + text, text, "z" * 20_000])
    )
    original, empty, shifted, duplicate, uniform = (
        list(chunks)[a:b] for a, b in zip(bounds, bounds[1:])
    )
    assert b"".join(original).decode() == text
    assert (original, empty) == (duplicate, [])
    assert all(512 <= len(chunk) <= 8192 for chunk in original[:-1] + uniform[:-1])
    assert len(set(shifted) - set(original)) <= 2 < len(original) // 10


@pytest.mark.parametrize(
    "chunker, long_text",
    [(Chunker(), 30_000), (Chunker(32, 128, 5, fingerprint_bits=1), 30)],
)
def test_groups_match_brute_force_despite_fingerprint_collisions(
    strained, chunker, long_text
):
    rng = random.Random(2)
    long_doc = generate_sentences(rng, long_text)
    texts = [None, "", " ", "É", "é", "a\0", "a", "A"]
    texts += [long_doc, long_doc.upper(), long_doc + "!", "?" + long_doc[1:]]
    texts += ["x" * 128 + "y" * 128, "y" * 128 + "x" * 128, "x" * 128, "x" * 256]
    texts += rng.choices([generate_sentences(rng, 2) for _ in range(30)], k=90)
    pairs = list(zip(rng.sample(range(-200, 200), len(texts)), texts))

    groups = {}
    for doc_id, text in pairs:
        groups.setdefault(ascii_lower(text), []).append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    actual = exact_duplicate_groups(documents(strained, [*pairs, (None, "a")]), chunker)
    assert_same_rows(
        collect_rows(actual), [*expected, (None, None, 1, True, sha256("a"))]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [(2, "Same"), (None, "same"), (4, None), (5, "later")]
    pairs = [(1, "same"), (2, "Same"), (3, ""), (5, "earlier"), *expected]
    deduplicated = drop_exact_duplicates(documents(spark, pairs))
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        collect_rows(deduplicated),
        [(*pair, *CONFLICTING_COLUMN_NAMES) for pair in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()

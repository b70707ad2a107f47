"""Tests for the suffix automaton and benchmark overlap against brute-force implementations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlab.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    decontaminate,
)
from stintlab.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, ascii_lower

SEQUENCE = st.lists(st.integers(0, 2), max_size=12)
BENCHMARK_ITEM = " ".join(f"tést{number}" for number in range(15))


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCE, max_size=4), SEQUENCE)
def test_stream_returns_longest_match_at_each_position(items, text):
    automaton = SuffixAutomaton.of(items)
    substrings = {
        tuple(item[a:b]) for item in items for a in range(13) for b in range(13)
    } | {()}
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(text[start:end]) in substrings
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.stream(np.array(text))[1].tolist() == expected
    assert len(automaton.longest) <= 2 * sum(map(len, items)) + 1


def brute_force_contamination(doc_id, text, items, ngram_size):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(ngram_size, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_overlap_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(3)

    def generate_text(num_words):
        return "".join(
            rng.choice("abCdé1") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    items = [
        (n, generate_text(size))
        for n, size in enumerate([2, 3, 3, 4, 5, 6, 9, 14, 20, 30, 40, 50, 0])
    ]
    items += [(None, "b b b"), (20, None), (21, "Solo"), (22, "a solo")]
    items += [items[4], (23, items[4][1])]
    texts = [None, "", "?!", "SOLO", "a solo b", *(item for _, item in items)]
    pairs = [
        *enumerate(texts + [generate_text(rng.randint(1, 90)) for _ in range(150)])
    ]
    pairs += [pairs[4], (None, "solo")]
    rule = ContaminationRule(window_words=5, shard_bytes=shard_bytes)
    actual = benchmark_overlap(
        documents(spark, pairs), documents(spark, items, "item_id"), rule
    )
    assert_same_rows(
        collect_rows(actual, "doc_id", "n_words", "n_hit", "items", "contaminated"),
        [brute_force_contamination(*pair, items, 5) for pair in pairs],
    )


def test_items_larger_than_a_shard_keep_all_ngrams(spark):
    words = [f"wörd{number}" for number in range(45)]
    items = [
        (1, " ".join(words)),
        (2, "x" * 400 + " y"),
        (3, "?" * 400),
        (4, "wörd7 wörd8"),
    ]
    texts = [
        " ".join(words[start : start + size]) for start in range(45) for size in (4, 5)
    ]
    pairs = [*enumerate([*texts, *(item for _, item in items), "y", None])]
    pairs += [pairs[1], (None, texts[1])]
    docs = documents(spark, pairs)
    benchmark = documents(spark, items, "item_id")
    rule = ContaminationRule(window_words=5, shard_bytes=300)
    expected = [brute_force_contamination(*pair, items, 5) for pair in pairs]
    actual = benchmark_overlap(docs, benchmark, rule)
    assert_same_rows(
        collect_rows(actual, "doc_id", "n_words", "n_hit", "items", "contaminated"),
        expected,
    )
    clean_rows = [
        (*pair, *CONFLICTING_COLUMN_NAMES)
        for pair, row in zip(pairs, expected)
        if not row[-1]
    ]
    assert_same_rows(collect_rows(decontaminate(docs, benchmark, rule)), clean_rows)


def test_drops_contaminated_documents_and_strips_matches_from_long_documents(spark):
    filler = "wörd " * 400_000
    partial_item = " ".join(BENCHMARK_ITEM.split()[:12])
    clean_pairs = [
        (1, None),
        (2, ""),
        (3, partial_item),
        (3, partial_item),
        (None, "clean"),
    ]
    pairs = [
        (4, "w " * 285 + BENCHMARK_ITEM),
        (5, "w " * 286 + BENCHMARK_ITEM),
        (6, f"{BENCHMARK_ITEM}, {filler}[{BENCHMARK_ITEM.replace('t', 'T')}] end"),
    ]
    docs = documents(spark, clean_pairs + pairs)
    benchmark = documents(spark, [(7, BENCHMARK_ITEM)], "item_id")
    decontaminated = decontaminate(docs, benchmark)
    expected = [*clean_pairs, (5, "w " * 286), (6, f", {filler}[] end")]
    assert decontaminated.columns == docs.columns
    assert_same_rows(
        collect_rows(decontaminated),
        [(*pair, *CONFLICTING_COLUMN_NAMES) for pair in expected],
    )
    longest_matches = dict(
        collect_rows(benchmark_overlap(docs, benchmark), "doc_id", "longest_match")
    )
    assert (longest_matches[3], longest_matches[6]) == (0, 15)


def test_empty_tables(spark):
    docs = [(1, BENCHMARK_ITEM)]
    items = [(1, BENCHMARK_ITEM)]
    overlap = benchmark_overlap(documents(spark, docs), documents(spark, [], "item_id"))
    assert collect_rows(overlap) == [(1, 15, 0, 0, [], [], False)]
    assert decontaminate(
        documents(spark, []), documents(spark, items, "item_id")
    ).isEmpty()

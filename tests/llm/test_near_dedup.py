"""Tests for SetSketch, connected components and near-duplicate clustering against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from stintlab.llm import setsketch
from stintlab.llm.arrays import lengths_to_offsets, mix64
from stintlab.llm.components import connected_components
from stintlab.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, ascii_lower


def compute_sketches(*sets: range) -> np.ndarray:
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return setsketch.sketch(
        hashes, lengths_to_offsets([len(members) for members in sets]), 320
    )


def brute_force_near_dedup(pairs: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in pairs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 4 * (n := len(shingles[a] & shingles[b])) >= 3 * (
            len(shingles[a]) + len(shingles[b]) - n
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def build_word_sequence(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def build_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)

    def build_edited_text(prefix: str, num_edits: int) -> str:
        words = build_word_sequence(prefix, 0, 120).split()
        for index in rng.sample(range(0, 120, 4), num_edits):
            words[index] = "edit"
        return " ".join(words)

    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\v",
        "one two",
        "onetwo",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts += ["x " * 5, "x " * 50, "x " * 4]
    texts += [
        build_word_sequence("at", 0, 7),
        build_word_sequence("at", 0, 8),
        build_word_sequence("sub", 0, 78),
        build_word_sequence("sub", 0, 103),
    ]
    texts += [
        build_word_sequence("chain", start, start + 74) for start in range(0, 200, 10)
    ]
    texts += [build_edited_text("family", rng.randint(2, 6)) for _ in range(120)]
    texts += [
        build_word_sequence("common", 0, 60)
        + " "
        + build_word_sequence(f"own{n}-", 0, 6 + n % 20)
        for n in range(60)
    ]
    texts += [
        build_word_sequence("long", 0, 150_000),
        build_word_sequence("long", 20_000, 170_000),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sketches_are_mergeable_and_batch_independent():
    first, second, union, empty = compute_sketches(
        range(900), range(500, 3000), range(3000), range(0)
    )
    assert np.array_equal(setsketch.merge(first, second), union)
    assert np.array_equal(
        setsketch.merge(first, empty), compute_sketches(range(900))[0]
    )


@pytest.mark.parametrize(
    "own, common, other", [(0, 3, 1), (100, 600, 100), (400, 300, 300)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_collision_estimate(
    own, common, other
):
    starts = range(0, 400_000, 2000)
    union_size = own + common + other
    first = compute_sketches(*(range(start, start + own + common) for start in starts))
    second = compute_sketches(
        *(range(start + own, start + union_size) for start in starts)
    )
    sizes = (np.full(len(starts), common + extra) for extra in (own, other))
    comparison = setsketch.SketchComparison.of(first, second, *sizes)
    assert comparison.estimate().mean() == pytest.approx(common / union_size, abs=0.006)
    assert comparison.estimate().std() <= 1.01 * (comparison.equal / 320).std()
    assert set(comparison.may_reach(0.75)) == {common / union_size >= 0.75}


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((leaf, 150) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    components_df = connected_components(
        spark.sql(f"VALUES {', '.join(map(str, edges))}")
    )
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]
    assert sorted(collect_rows(components_df)) == expected


@pytest.mark.parametrize(
    "rule", [NearDedupConfig(), NearDedupConfig(crowded=1000, tile_side=8)]
)
def test_near_duplicate_classes_match_brute_force(strained, rule):
    pairs = build_edge_case_corpus()
    classes_df = near_duplicate_classes(documents(strained, pairs), rule)
    assert_same_rows(collect_rows(classes_df), brute_force_near_dedup(pairs))


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark):
    text = build_word_sequence("w", 0, 50)
    pairs = [
        (3, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text),
        (5, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, pairs))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        collect_rows(deduped_df),
        [(*pair, *CONFLICTING_COLUMN_NAMES) for pair in pairs[2:]],
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()

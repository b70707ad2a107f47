"""Tests for array-backed text batches, size-limited slices and document selection."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlab.llm import selection
from stintlab.llm.arrays import NOT_SPACE, TextBatch
from stintlab.llm.tasks import iter_slices
from tests.comparing import collect_rows
from tests.llm.corpus import documents


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0 \né", max_size=30), max_size=6))
def test_words_match_regex_and_hash_without_collisions(texts):
    words = TextBatch.of(pa.array([*texts, *texts], pa.string())[len(texts) :]).words(
        NOT_SPACE
    )
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    word_bytes = list(words.spellings())
    assert word_bytes == sum(expected, [])
    assert list(np.diff(words.bounds)) == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(word_bytes)) == len(set(zip(hashes, word_bytes)))


def test_slices_respect_byte_and_row_limits_and_preserve_all_values():
    values = pa.array(["aaa", None, "b" * 20, "c", "d", "e", "f"])
    parts = [part.to_pylist() for part in iter_slices(values, max_bytes=5, max_rows=3)]
    assert parts == [["aaa", None], ["b" * 20], ["c", "d", "e"], ["f"]]


def test_sample_respects_row_and_byte_limits_and_ignores_row_order(spark):
    pairs = [(doc_id, f"{doc_id:010}") for doc_id in range(50)]
    samples = [
        selection.collect_texts(
            selection.sample_texts(documents(spark, records), None, 8), max_bytes
        )
        for records, max_bytes in ((pairs, 1000), (pairs[::-1], 55))
    ]
    assert len(samples[0]) == 8
    assert samples[1] == samples[0][:5]


def test_excludes_ids_with_conflicting_labels(spark):
    labels = spark.sql(
        "VALUES (1, 1), (1, 1), (2, 1), (2, 0), (3, NULL), (4, 1), (4, NULL)"
    )
    selected_ids = selection.get_ids_by_label(labels.toDF("doc_id", "good"), "good", 1)
    assert sorted(collect_rows(selected_ids)) == [(1,), (4,)]


def test_skips_broadcast_above_row_limit(spark):
    ids = spark.range(5)
    assert selection.broadcast_if_small(ids, 4) is ids
    assert selection.broadcast_if_small(ids, 5) is not ids

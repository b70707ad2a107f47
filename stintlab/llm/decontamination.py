"""Detect and remove benchmark contamination using a suffix automaton of the benchmark items.

A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters. A window is
an n-gram of ``window_words`` words from an item, or the whole item if it is shorter. Documents are
streamed through the automaton, and a word counts as matched if it falls in a match that contains a
full window. The corpus is scanned once per benchmark shard. A single shard needs no shuffle or
materialization; with multiple shards, only matching documents are materialized between passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.llm.arrays import (
    ALPHANUMERIC,
    TextBatch,
    WordBatch,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
    struct_array,
)
from stintlab.llm.selection import filter_by_ids, exclude_ids
from stintlab.llm.suffix_automaton import SEPARATOR, ROOT, SuffixAutomaton
from stintlab.llm.tasks import apply_array_udf, map_partitions, text_bytes
from stintlab.session import checkpoint, stage

_OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, longest_match: long, items: array<string>, "
    "spans: array<struct<first_word: long, words: long, start_byte: long, end_byte: long>>>"
)
_GROUPS_PER_SHARD = 16
_CHUNKS_PER_SHARD = 2


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has a match and at least ``percent``% of its words match.

    Spans of ``cut_words`` or more matched words are removed from the remaining documents. Each
    automaton indexes at most ``shard_bytes`` of items, unless a single window is larger. Larger
    benchmarks take one pass per shard; larger items are split into chunks that keep every window.
    """

    window_words: int = 13
    percent: int = 5
    cut_words: int = 13
    shard_bytes: int = 8 << 20

    def contaminates(self, overlap: Column) -> Column:
        """Return whether a struct with ``n_hit`` and ``n_words`` meets the threshold."""
        n_hit = overlap["n_hit"]
        return (n_hit > 0) & (100 * n_hit >= self.percent * overlap["n_words"])


class BenchmarkIndex:
    """A suffix automaton over benchmark items, indexed by the states where their windows end."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: TextBatch, window_words: int
    ) -> None:
        words = _words(texts)
        token_ids, unique_words = words.numbered()
        self.item_ids = list(item_ids)
        self.vocabulary = {
            word: idx for idx, word in enumerate(TextBatch.of(unique_words))
        }
        self.pairs = pd.Index(np.unique(self._pair_keys(token_ids)))
        item_tokens = np.split(token_ids, words.bounds[1:-1])
        self.automaton = automaton = SuffixAutomaton.of(
            tokens.tolist() for tokens in item_tokens
        )

        word_counts = np.diff(words.bounds)
        self.shortest = word_counts[word_counts > 0].min(initial=window_words)
        _, states, lengths = self._stream(token_ids, words.bounds[:-1], word_counts)
        item_indices = offsets_to_segment_ids(words.bounds)
        ends_window = lengths >= np.minimum(word_counts, window_words)[item_indices]
        clipped = automaton.nearest(automaton.longest[automaton.link] < window_words)
        postings = np.unique(
            np.stack([clipped[states[ends_window]], item_indices[ends_window]]), axis=1
        )
        self.item_bounds = np.searchsorted(postings[0], np.arange(len(clipped) + 1))
        self.items = postings[1]
        self.window_at = automaton.nearest(np.diff(self.item_bounds) > 0)
        # An item is the longest substring of its state, so each state has at most one window.
        self.window_length = np.minimum(automaton.longest, window_words)

    def _pair_keys(self, token_ids: np.ndarray) -> np.ndarray:
        return (token_ids[:-1] + 1) * (len(self.vocabulary) + 1) + token_ids[1:] + 1

    def _stream(
        self, token_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple:
        """Match segments independently and return each word's position, state and match length."""
        positions = concat_ranges(starts, sizes)
        sequence = np.insert(token_ids[positions], sizes.cumsum(), SEPARATOR)
        states, lengths = self.automaton.stream(sequence)
        return positions, states[sequence != SEPARATOR], lengths[sequence != SEPARATOR]

    def _shorter(self, windows: np.ndarray) -> np.ndarray:
        return self.window_at[self.automaton.link[windows]]

    def match(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window end positions, with the longest window's state and match length at each.

        A match cannot span a bigram that appears in no item, so the input is split at those
        bigrams, and segments too short to contain a window are skipped.
        """
        local_ids, unique_words = words.numbered()
        vocab_ids = (
            self.vocabulary.get(word, SEPARATOR) for word in TextBatch.of(unique_words)
        )
        token_ids = np.fromiter(vocab_ids, np.int64, len(unique_words))[local_ids]
        is_boundary = np.ones(len(token_ids) + 1, bool)
        is_boundary[1:-1] = self.pairs.get_indexer(self._pair_keys(token_ids)) < 0
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        can_match = (sizes >= self.shortest) & (token_ids[starts] != SEPARATOR)
        positions, states, lengths = self._stream(
            token_ids, starts[can_match], sizes[can_match]
        )

        windows = self.window_at[states]
        windows = np.where(
            self.window_length[windows] > lengths, self._shorter(windows), windows
        )
        ends_window = windows != ROOT
        return positions[ends_window], windows[ends_window], lengths[ends_window]

    def items_at(
        self, doc_indices: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield (document index, item ID) for the given windows and their suffix windows."""
        while len(windows):
            doc_indices, windows = np.unique(np.stack([doc_indices, windows]), axis=1)
            starts = self.item_bounds[windows]
            counts = self.item_bounds[windows + 1] - starts
            matches = np.stack(
                [
                    np.repeat(doc_indices, counts),
                    self.items[concat_ranges(starts, counts)],
                ]
            )
            for doc_idx, item_idx in np.unique(matches, axis=1).T.tolist():
                if self.item_ids[item_idx] is not None:
                    yield doc_idx, self.item_ids[item_idx]
            windows = self._shorter(windows)
            doc_indices = doc_indices[windows != ROOT]
            windows = windows[windows != ROOT]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compute each row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (in words, among matches that
    contain a window), ``items`` (distinct IDs as sorted strings), ``spans`` (maximal runs of
    matched words, with their UTF-8 offsets) and ``contaminated``.

    Null and blank texts have no words, in both documents and items. An item with a null ID still
    matches but is not listed, and duplicate items count once. Null and duplicate document IDs pass
    through unchanged. An empty benchmark matches nothing, and an empty corpus returns no rows.
    Items of any length are detected, but for a split item ``longest_match`` stops at a chunk's end.
    """
    rows = _with_overlap(docs.select("doc_id", "text"), benchmark, rule)
    contaminated = rule.contaminates(F.col("overlap")).alias("contaminated")
    return rows.select("row.doc_id", "overlap.*", contaminated)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents and remove long matched spans from the remaining texts.

    All other texts (including nulls) and all other columns are unchanged. Edge cases are handled
    as in ``benchmark_overlap``.
    """
    rows = _with_overlap(docs, benchmark, rule).filter(
        ~rule.contaminates(F.col("overlap"))
    )
    long_spans = F.filter("overlap.spans", lambda span: span["words"] >= rule.cut_words)
    rows = rows.select(
        "row", text_bytes("row.text").alias("content"), long_spans.alias("cuts")
    )
    retained_parts = F.zip_with(
        F.array_prepend("cuts.end_byte", 0),
        F.array_append("cuts.start_byte", F.length("content")),
        lambda start, end: F.substring("content", start + 1, end - start).cast(
            "string"
        ),
    )
    text = F.when(F.size("cuts") > 0, F.array_join(retained_parts, "")).otherwise(
        F.col("row.text")
    )
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``overlap`` accumulated across all shards."""
    rows = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast(_OVERLAP_TYPE).alias("overlap")
    )
    first, *others = (
        _broadcast_index(docs, items, rule) for items in _iter_shards(benchmark, rule)
    )
    return _apply_shard(
        _apply_shards_to_matching_rows(rows, others) if others else rows, first
    )


def _broadcast_index(
    docs: DataFrame, items: pa.Table, rule: ContaminationRule
) -> Broadcast:
    texts = TextBatch.of(items["text"].combine_chunks())
    index = BenchmarkIndex(items["item_id"].to_pylist(), texts, rule.window_words)
    return docs.sparkSession.sparkContext.broadcast(index)


def _apply_shards_to_matching_rows(
    rows: DataFrame, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Find the rows that match any shard, then apply every shard to those rows only.

    Each task holds one automaton at a time. Rows are keyed by hash because IDs may be null or
    duplicated; a collision only causes a clean row to be processed unnecessarily.
    """
    key = F.xxhash64("row.doc_id", "row.text").alias("doc_id")
    matches = (
        _apply_shard(rows, index).filter("overlap.n_hit > 0").select(key)
        for index in indexes
    )
    matched_keys = stage(reduce(DataFrame.union, map(stage, matches)).distinct())
    keyed_rows = rows.select("*", key)
    matched_rows = filter_by_ids(keyed_rows, matched_keys)
    for index in indexes:
        matched_rows = checkpoint(_apply_shard(matched_rows, index))
    return exclude_ids(keyed_rows, matched_keys).drop("doc_id").union(matched_rows)


def _apply_shard(rows: DataFrame, index: Broadcast) -> DataFrame:
    udf_input = F.struct(text_bytes("row.text").alias("text"), "overlap")
    overlap = apply_array_udf(
        lambda batch: _accumulate_overlap(index.value, batch), _OVERLAP_TYPE, udf_input
    )
    return rows.select("row", overlap.alias("overlap"))


def _iter_shards(benchmark: DataFrame, rule: ContaminationRule) -> Iterator[pa.Table]:
    """Collect the benchmark items in size-limited shards, always yielding at least one."""
    limit = rule.shard_bytes
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = items.filter(F.length("text") > 0)
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    (total_bytes,) = items.agg(F.sum(item_bytes)).first()
    if (total_bytes or 0) <= limit:
        yield items.toArrow()
        return

    split_fn = partial(_split_overlapping_chunks, rule)
    chunks = map_partitions(
        items.filter(item_bytes > limit), split_fn, "item_id string, text binary"
    )
    items = stage(items.filter(item_bytes <= limit).union(chunks).distinct())
    n_groups = _GROUPS_PER_SHARD * (total_bytes // limit + 1)
    while True:
        group = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups))
        # A chunk that is still oversized because of very long words counts as one full shard.
        sizes = sorted(
            items.groupBy(group).agg(F.sum(F.least(item_bytes, F.lit(limit)))).collect()
        )
        if all(group_size <= limit for _, group_size in sizes):
            break
        n_groups *= _GROUPS_PER_SHARD
    first_group_id, shard_size = 0, 0
    for group_id, group_size in sizes:
        if shard_size + group_size > limit:
            yield items.filter(group.between(first_group_id, group_id - 1)).toArrow()
            first_group_id, shard_size = group_id, 0
        shard_size += group_size
    yield items.filter(group >= first_group_id).toArrow()


def _split_overlapping_chunks(
    rule: ContaminationRule, batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    """Bucket each item's windows by start offset and yield the text that each bucket covers."""
    stride = max(rule.shard_bytes // _CHUNKS_PER_SHARD, 1)
    for batch in batches:
        texts = TextBatch.of(batch.field("text"))
        words = _words(texts)
        for item_id, start, end in zip(
            batch.field("item_id"), words.bounds, words.bounds[1:]
        ):
            if start == end:
                continue
            overlap = min(rule.window_words, end - start) - 1
            starts, ends = (
                words.starts[start : end - overlap],
                words.ends[start + overlap : end],
            )
            first_windows = np.flatnonzero(
                np.diff((starts - starts[0]) // stride, prepend=-1)
            )
            last_windows = np.append(first_windows[1:], len(starts)) - 1
            chunks = [
                texts.data[a:b]
                for a, b in zip(starts[first_windows], ends[last_windows])
            ]
            yield struct_array(
                item_id=pa.repeat(item_id, len(chunks)),
                text=pa.array(chunks, pa.binary()),
            )


def _words(texts: TextBatch) -> WordBatch:
    return texts.lower_ascii().words(ALPHANUMERIC)


def _accumulate_overlap(index: BenchmarkIndex, batch: pa.StructArray) -> pa.Array:
    """Merge one index's matches into the overlap from previous shards, if any."""
    texts = TextBatch.of(batch.field("text"))
    *_, longest_match, item_ids, spans = batch.field("overlap").flatten()
    words = _words(texts)
    doc_indices = offsets_to_segment_ids(words.bounds)
    positions, windows, lengths = index.match(words)

    longest_match = longest_match.fill_null(0).to_numpy().copy()
    np.maximum.at(longest_match, doc_indices[positions], lengths)
    item_ids = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
    for doc_idx, item_id in index.items_at(doc_indices[positions], windows):
        item_ids[doc_idx].add(item_id)

    is_matched = np.zeros(len(doc_indices), bool)
    is_matched[
        concat_ranges(
            positions + 1 - index.window_length[windows], index.window_length[windows]
        )
    ] = True
    first_word, size = (
        spans.flatten().field(name).to_numpy() for name in ("first_word", "words")
    )
    offsets = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    is_matched[concat_ranges(offsets + first_word, size)] = True
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.bincount(doc_indices[is_matched], minlength=len(texts)),
        longest_match=longest_match,
        items=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        spans=_find_matched_spans(texts, words, is_matched),
    )


def _find_matched_spans(
    texts: TextBatch, words: WordBatch, is_matched: np.ndarray
) -> pa.Array:
    starts, ends = find_true_runs(is_matched, words.bounds)
    offsets = np.searchsorted(starts, words.bounds)
    doc_indices = offsets_to_segment_ids(offsets)
    spans = struct_array(
        first_word=starts - words.bounds[doc_indices],
        words=ends - starts,
        start_byte=words.starts[starts] - texts.bounds[doc_indices],
        end_byte=words.ends[ends - 1] - texts.bounds[doc_indices],
    )
    return list_array(offsets, spans)

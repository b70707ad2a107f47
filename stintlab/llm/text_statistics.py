"""Language- and topic-independent statistics that distinguish prose from low-quality text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from stintlab.llm.arrays import (
    GOLDEN_GAMMA,
    NOT_SPACE,
    TextBatch,
    build_byte_class_table,
    mix64,
    offsets_to_segment_ids,
)

_BYTE_CLASSES = {
    "upper_case": build_byte_class_table(rb"[A-Z]"),
    "digits": build_byte_class_table(rb"[0-9]"),
    "stops": build_byte_class_table(rb"[.,;:]"),
    "exclamations": build_byte_class_table(rb"[!?]"),
    "separators": build_byte_class_table(rb"[|/\\_~=<>-]"),
    "symbols": build_byte_class_table(rb"[#$%&*+@^`{}\[\]]"),
    "controls": build_byte_class_table(rb"[\x00-\x08\x0E-\x1F\x7F]"),
}
_NOT_LINE_BREAK = build_byte_class_table(rb"[^\r\n]")
_SENTENCE_END = np.frombuffer(build_byte_class_table(rb"[.!?\"]"), bool)
_WORD_END = np.frombuffer(build_byte_class_table(rb"[0-9A-Za-z.,\x80-\xFF]"), bool)

STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "odd_word_ends",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
    "brevity",
    "words_per_byte",
    "lines_per_word",
)


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text.

    All values are between 0 and 1, so a text's length cannot outweigh its content.
    """
    words = texts.words(NOT_SPACE)
    lines = texts.words(_NOT_LINE_BREAK)
    data = np.frombuffer(texts.data, np.uint8)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    positions = (
        np.arange(len(hashes)) - words.bounds[offsets_to_segment_ids(words.bounds)]
    )
    lag1, lag2 = (np.where(positions >= n, np.roll(hashes, n), 0) for n in (1, 2))
    trigrams = mix64(mix64(lag2) * GOLDEN_GAMMA + lag1) + hashes

    byte_flags = (
        np.frombuffer(texts.data.translate(table), bool)
        for table in _BYTE_CLASSES.values()
    )
    word_flags = (
        lengths <= 3,
        lengths > 20,
        ~_WORD_END[data[words.ends - 1]],
        hashes == lag1,
        _flag_duplicates(hashes, words.bounds),
        _flag_duplicates(trigrams, words.bounds),
    )
    line_flags = (
        _flag_duplicates(lines.hashes(), lines.bounds),
        ~_SENTENCE_END[data[lines.ends - 1]],
    )
    n_bytes, n_words, n_lines = (
        1 + np.diff(batch.bounds) for batch in (texts, words, lines)
    )
    return np.column_stack(
        [
            *(_sqrt_flag_ratios(flags, texts.bounds) for flags in byte_flags),
            *(_sqrt_flag_ratios(flags, words.bounds) for flags in word_flags),
            *(_sqrt_flag_ratios(flags, lines.bounds) for flags in line_flags),
            *np.sqrt([1 / n_words, n_words / n_bytes, n_lines / n_words]),
        ]
    )


def _sqrt_flag_ratios(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square root of each segment's flagged ratio, to separate small ratios from 0."""
    counts = np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1))


def _flag_duplicates(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Set one flag per duplicate in each segment. Flags follow sorted order, not input order."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    flags = np.zeros(len(values) + 1, bool)
    flags[1:-1] = values[1:] == values[:-1]
    flags[offsets] = False
    return flags[:-1]

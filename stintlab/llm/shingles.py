"""Word shingle sets for near-duplicate detection.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd

from stintlab.llm.arrays import (
    GOLDEN_GAMMA,
    NOT_SPACE,
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)


def shingle_words(texts: TextBatch) -> WordBatch:
    """Lowercase ASCII letters and split texts into words for shingling."""
    return texts.lower_ascii().words(NOT_SPACE)


def hash_shingle_sets(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    padded = _pad_texts(words.hashes(), words.bounds, width)
    hashes = padded
    for shift in range(1, width):
        hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + padded[shift:])
    return _deduplicate_shingles(hashes, words.bounds, width)


def encode_shingle_sets(texts: Iterable[bytes], width: int) -> list[np.ndarray]:
    """Encode each text's full shingle set as collision-free integer codes."""
    text_indices, unique_texts = pd.factorize(np.array(list(texts), object))
    words = shingle_words(TextBatch.of(unique_texts))
    word_ids, vocabulary = words.numbered()
    padded = _pad_texts(word_ids + 1, words.bounds, width)
    codes = padded
    for shift in range(1, width):
        codes = pd.factorize(codes[:-1] * (len(vocabulary) + 1) + padded[shift:])[0]
    shingle_codes, offsets = _deduplicate_shingles(codes, words.bounds, width)
    shingle_sets = np.split(shingle_codes, offsets[1:-1])
    return [shingle_sets[i] for i in text_indices]


def _pad_texts(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Append ``width - 1`` zeros to each text's words so that no shingle spans two texts."""
    padded = np.zeros(len(values) + (len(offsets) - 1) * (width - 1), values.dtype)
    padded[np.arange(len(values)) + offsets_to_segment_ids(offsets) * (width - 1)] = (
        values
    )
    return padded


def _deduplicate_shingles(
    codes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's shingles from the padded codes and deduplicate them within the text."""
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    codes = codes[
        concat_ranges(word_offsets[:-1] + np.arange(len(counts)) * (width - 1), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        codes[start:end].sort()
    is_first = np.ones(len(codes) + 1, bool)
    is_first[1:-1] = codes[1:] != codes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return codes[unique_indices], np.searchsorted(unique_indices, offsets)

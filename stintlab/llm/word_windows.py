"""Input features for the toxicity network: words, character n-grams and sliding windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from stintlab.llm.arrays import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    TextBatch,
    lengths_to_offsets,
    sliding_uint64_view,
    offsets_to_segment_ids,
    concat_ranges,
)

GRAM_BYTES = (3, 4, 5, 6, 8)
PADDING = -1


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased texts encoded as word IDs (``numbers``) that index a vocabulary (``distinct``)."""

    numbers: np.ndarray
    bounds: np.ndarray
    distinct: TextBatch

    @classmethod
    def of(cls, texts: TextBatch) -> TokenizedTexts:
        """Tokenize texts into lowercase alphanumeric words."""
        words = TextBatch.of([text.lower() for text in texts.strings()]).words(
            ALPHANUMERIC
        )
        word_ids, vocabulary = words.numbered()
        return cls(word_ids, words.bounds, TextBatch.of(vocabulary))

    def word_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and hash of each vocabulary word."""
        return np.arange(len(self.distinct)), self.distinct.words(ALPHANUMERIC).hashes()

    def gram_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and packed bytes of each n-gram in the space-padded vocabulary words."""
        offsets = self.distinct.bounds
        padded = np.insert(
            np.frombuffer(self.distinct.data, np.uint8), offsets, ord(" ")
        )
        space_offsets = offsets + np.arange(len(offsets))
        word_ids = offsets_to_segment_ids(space_offsets)
        remaining_bytes = space_offsets[word_ids + 1] + 1 - np.arange(len(word_ids))
        byte_windows = sliding_uint64_view(padded.tobytes())
        ngram_starts = [np.flatnonzero(remaining_bytes >= size) for size in GRAM_BYTES]
        keys = [
            byte_windows[starts] & LOW_BYTE_MASKS[size]
            for starts, size in zip(ngram_starts, GRAM_BYTES)
        ]
        return word_ids[np.concatenate(ngram_starts)], np.concatenate(keys)


@dataclass(frozen=True)
class EmbeddingBags:
    """The embedding table indices for each vocabulary word."""

    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, keys: np.ndarray, known_keys: pd.Index, n_words: int
    ) -> EmbeddingBags:
        """Build one bag per word, dropping unknown keys. A final empty bag represents ``PADDING``."""
        rows = known_keys.get_indexer(keys)
        matched = np.flatnonzero(rows >= 0)
        matched = matched[np.argsort(word_ids[matched], kind="stable")]
        sizes = np.bincount(word_ids[matched], minlength=n_words + 1)
        return cls(lengths_to_offsets(sizes), rows[matched].astype(np.int32))

    def take(self, word_ids: np.ndarray) -> EmbeddingBags:
        """Return the bags for the given word IDs."""
        starts = self.bounds[:-1][word_ids]
        sizes = self.bounds[1:][word_ids] - starts
        return EmbeddingBags(
            lengths_to_offsets(sizes), self.rows[concat_ranges(starts, sizes)]
        )

    @classmethod
    def joined(cls, parts: list[EmbeddingBags]) -> EmbeddingBags:
        """Concatenate bags in order."""
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            lengths_to_offsets(sizes), np.concatenate([part.rows for part in parts])
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum each bag's embeddings. Features are on axis 0 of both the input and the result."""
        return _scatter_add(
            embeddings,
            self.rows,
            offsets_to_segment_ids(self.bounds),
            len(self.bounds) - 1,
        )

    def spread(self, gradients: np.ndarray, n_embeddings: int) -> np.ndarray:
        """Backpropagate gradients from the bag sums to the embedding table."""
        return _scatter_add(
            gradients, offsets_to_segment_ids(self.bounds), self.rows, n_embeddings
        )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.array(
        [np.bincount(targets, row[sources], size) for row in values], np.float32
    )


def build_sliding_windows(
    tokenized: TokenizedTexts, window_size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into sliding windows of word IDs; return the windows and per-text offsets.

    The last window is aligned to the end of its text, and is padded only if the text is shorter
    than ``window_size``.
    """
    word_counts = np.diff(tokenized.bounds)
    max_starts = np.maximum(word_counts - window_size, 0)
    window_counts = np.where(word_counts > 0, -(-max_starts // stride) + 1, 0)
    offsets = lengths_to_offsets(window_counts)
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * stride,
        max_starts[text_ids],
    )
    positions = (tokenized.bounds[text_ids] + starts)[:, None] + np.arange(window_size)
    in_bounds = positions < tokenized.bounds[text_ids + 1, None]
    return (
        np.where(
            in_bounds, tokenized.numbers[np.where(in_bounds, positions, 0)], PADDING
        ),
        offsets,
    )

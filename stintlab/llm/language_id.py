"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. A trigram is encoded by rotating each letter vector by
its position and multiplying them (binding). Trigram vectors are summed into a text profile
(bundling), and profiles into a language prototype. Texts are classified by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    struct_array,
)
from stintlab.llm.tasks import map_partitions, text_bytes, apply_text_udf

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_SPACE = ord(" ")
_TRIGRAMS_PER_STEP = 1024
_TEXTS_PER_SLICE = 128
# Each training text's weights are scaled to this L2 norm and rounded so that sums are exact.
_TRAINING_NORM = 1024


@dataclass(frozen=True)
class _TrigramCounts:
    """The distinct trigrams in a batch, with sparse log-scaled counts per text."""

    alphabet: np.ndarray
    letters: tuple[np.ndarray, ...]
    trigram: np.ndarray
    text: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> _TrigramCounts:
        """Count trigrams after lowercasing and collapsing each run of non-letters to one space."""
        padded = [f" {text.lower()} " for text in texts.strings()]
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        unique_codepoints = np.flatnonzero(np.bincount(codepoints))
        alphabet = np.array(
            [_SPACE, *(p for p in unique_codepoints.tolist() if chr(p).isalpha())]
        )
        symbol_lookup = np.zeros(unique_codepoints[-1] + 1, np.int64)
        symbol_lookup[alphabet] = np.arange(len(alphabet))
        symbols = symbol_lookup[codepoints]

        offsets = lengths_to_offsets([len(text) for text in padded])
        keep_mask = symbols > 0
        keep_mask[1:] |= symbols[:-1] > 0
        keep_mask[offsets[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        symbols = symbols[positions]
        segment_ids = offsets_to_segment_ids(np.searchsorted(positions, offsets))

        n_symbols = len(alphabet)
        codes = (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
        keys = (codes * len(texts) + segment_ids[2:])[
            segment_ids[:-2] == segment_ids[2:]
        ]
        keys, counts = np.unique(keys, return_counts=True)
        codes, text_indices = np.divmod(keys, len(texts))
        is_new = np.diff(codes, prepend=-1) > 0
        letters = np.unravel_index(codes[is_new], (n_symbols,) * _NGRAM_SIZE)
        return cls(
            alphabet,
            letters,
            is_new.cumsum() - 1,
            text_indices,
            np.rint(2 * np.log2(1 + counts)),
        )

    def bundle(
        self, row_ids: np.ndarray, n_rows: int, weights: np.ndarray, dims: int
    ) -> np.ndarray:
        """Sum the weighted trigram vectors into the output rows given by ``row_ids``."""
        seeds = mix64(self.alphabet.astype(np.uint64) * GOLDEN_GAMMA)
        lanes = np.arange(1, dims // 64 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        # A set bit encodes -1, so element-wise multiplication is XOR.
        bits = np.unpackbits(
            mix64(seeds[:, None] + lanes).astype("<u8").view(np.uint8), axis=1
        )
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in range(_NGRAM_SIZE)
        ]

        negative_sums = np.zeros((n_rows, dims))
        for start in range(0, len(self.letters[0]), _TRIGRAMS_PER_STEP):
            end = start + _TRIGRAMS_PER_STEP
            a, b, c = (
                vectors[ids[start:end]] for vectors, ids in zip(rotated, self.letters)
            )
            trigram_bits = np.unpackbits(a ^ b ^ c, axis=1).astype(np.float32)
            block = slice(*np.searchsorted(self.trigram, [start, end]))
            flat_indices = (
                row_ids[block] * len(trigram_bits) + self.trigram[block] - start
            )
            block_weights = np.bincount(
                flat_indices, weights[block], n_rows * len(trigram_bits)
            )
            negative_sums += (
                block_weights.reshape(n_rows, -1).astype(np.float32) @ trigram_bits
            )
        return np.bincount(row_ids, weights, n_rows)[:, None] - 2 * negative_sums


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-prototype classifier: sorted ``languages``, each with a row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: TextBatch) -> pa.Array:
        """Return each text's nearest language, cosine similarity and margin over the runner-up."""
        profiles = compute_text_profiles(texts, self.prototypes.shape[1])
        norms = np.linalg.norm(profiles, axis=1)
        scale = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = profiles @ self.prototypes.T / np.maximum(scale, 1)
        # The last column ("und") wins only if the text has no letters or the model no languages.
        scores = np.column_stack([similarities, np.where(norms > 0, -2, 2)])
        sorted_scores = np.sort(
            np.pad(similarities.clip(0, 1), [(0, 0), (2, 0)]), axis=1
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                scores.argmax(axis=1)
            ),
            score=pa.array(sorted_scores[:, -1]),
            margin=sorted_scores[:, -1] - sorted_scores[:, -2],
        )


def compute_text_profiles(texts: TextBatch, dimensions: int) -> np.ndarray:
    """Return each text's weighted sum of trigram vectors, or zeros if it has no letters."""
    trigrams = _TrigramCounts.of(texts)
    return trigrams.bundle(trigrams.text, len(texts), trigrams.weight, dimensions)


def fit_languages(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageModel:
    """Fit one prototype per ``lang`` from each example's full ``text``, weighting examples equally.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Only
    the prototypes are collected to the driver; exceeding ``max_languages`` raises ``ValueError``.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    rows = examples.select(F.col("lang").cast("string"), text_bytes().alias("text"))
    rows = rows.filter(F.col("lang").isNotNull())
    if rows.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    partial_sums = map_partitions(
        rows,
        partial(_compute_partial_prototypes, dimensions),
        "lang string, dimension long, value long",
    )
    totals = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = totals["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageModel(tuple(totals["lang"].unique().to_pylist()), prototypes)


def _compute_partial_prototypes(
    dims: int, batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        trigrams = _TrigramCounts.of(TextBatch.of(batch.field("text")))
        norms = np.sqrt(np.bincount(trigrams.text, trigrams.weight**2))
        weights = np.ceil(_TRAINING_NORM * trigrams.weight / norms[trigrams.text])
        labels = batch.field("lang").dictionary_encode()
        langs = labels.dictionary.to_pylist()
        lang_ids = labels.indices.to_numpy()[trigrams.text]
        for lang, vector in zip(
            langs, trigrams.bundle(lang_ids, len(langs), weights, dims)
        ):
            if vector.any():
                totals[lang] = totals.get(lang, 0) + vector.astype(np.int64)
    for lang, total in totals.items():
        yield struct_array(
            lang=pa.repeat(lang, dims), dimension=np.arange(dims), value=total
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` per row, using only its text.

    The score is the cosine similarity clipped at 0, and ties go to the language that sorts first.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Null and duplicate IDs pass through unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double, margin double",
        max_rows=_TEXTS_PER_SLICE,
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")

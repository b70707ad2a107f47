"""Toxicity scoring using a bidirectional GRU with attention over word and character inputs.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so inflected
and out-of-vocabulary words are recognized too. A text's score is the maximum over its overlapping
windows, so a single insult in a long text is not diluted.

Labels are per document, so training alternates between selecting each document's highest-scoring
window and fitting on those windows. Embeddings are initialized from word-label associations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stintlab.llm import gru, variety
from stintlab.llm.arrays import TextBatch, offsets_to_segment_ids, struct_array
from stintlab.llm.learning import Adam, Weights, sigmoid
from stintlab.llm.selection import collect_texts, get_ids_by_label, sample_texts
from stintlab.llm.tasks import iter_slices, apply_text_udf
from stintlab.llm.word_windows import (
    PADDING,
    EmbeddingBags,
    TokenizedTexts,
    build_sliding_windows,
)
from stintlab.session import run_concurrently

_KEY_EXTRACTORS = {"words": TokenizedTexts.word_keys, "grams": TokenizedTexts.gram_keys}
_WINDOWS_PER_PASS = 384
# A key with this toxic-to-clean log frequency ratio gets an initial toxicity weight of 1.
_STRONG_LOG_RATIO = 5
# Kept low so that a single text in a rare language cannot make its n-grams look discriminative.
_MAX_KEY_COUNT_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Network dimensions and training hyperparameters.

    Training uses at most ``sample_rows`` whole documents and ``sample_bytes`` bytes per class.
    Words and n-grams get an embedding if they are among the ``common_keys`` most frequent, or the
    ``telling_keys`` most over-represented in toxic text with a G-test statistic of at least
    ``min_evidence``. Up to ``telling_keys`` clean words containing such n-grams are also embedded
    as hard negatives, to distinguish them from real insults. ``doubt`` models label noise: the
    probability that a clean window is selected as a toxic text's highest-scoring one. It keeps the
    network from memorizing such windows.
    """

    sample_rows: int = 2000
    sample_bytes: int = 8 << 20
    window_words: int = 32
    stride_words: int = 24
    embedding_size: int = 8
    units: int = 12
    common_keys: int = 64
    telling_keys: int = 2048
    min_evidence: float = 20.0
    searches: int = 4
    steps: int = 90
    batch_windows: int = 64
    rate: float = 0.004
    embedding_rate: float = 0.001
    doubt: float = 0.2
    decay: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class _Batch:
    """Model inputs: windows of indices into the distinct words, and those words' embedding bags."""

    windows: np.ndarray
    bounds: np.ndarray
    bags: dict[str, EmbeddingBags]

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the first highest-logit window of each text that has words."""
        ranked = np.lexsort((-logits, offsets_to_segment_ids(self.bounds)))
        return ranked[self.bounds[:-1][np.diff(self.bounds) > 0]]


@dataclass(frozen=True)
class ToxicityModel:
    """The word and n-gram vocabularies, with the embedding and network weights."""

    settings: ToxicityTrainingSettings
    keys: dict[str, pd.Index]
    weights: Weights

    def _read(self, texts: TextBatch) -> _Batch:
        tokenized = TokenizedTexts.of(texts)
        bags = {
            name: EmbeddingBags.of(
                *key_fn(tokenized), self.keys[name], len(tokenized.distinct)
            )
            for name, key_fn in _KEY_EXTRACTORS.items()
        }
        window_args = self.settings.window_words, self.settings.stride_words
        return _Batch(*build_sliding_windows(tokenized, *window_args), bags)

    def _embed(self, bags: dict[str, EmbeddingBags]) -> np.ndarray:
        return np.concatenate(
            [bags[name].embed(self.weights[name]) for name in _KEY_EXTRACTORS]
        )

    def _logits(self, batch: _Batch) -> np.ndarray:
        embeddings = np.ascontiguousarray(self._embed(batch.bags).T)
        logits = np.empty(len(batch.windows))
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            chunk = slice(start, start + _WINDOWS_PER_PASS)
            word_ids = batch.windows[chunk].T
            inputs = embeddings.take(word_ids, axis=0).mT
            logits[chunk] = gru.ForwardPass(
                self.weights, inputs, word_ids != PADDING
            ).logits
        return logits

    def score(self, texts: TextBatch) -> pa.StructArray:
        """Return each text's ``score``, window count and toxic window count."""
        batch = self._read(texts)
        # Round off floating-point noise, which depends on a window's position in its batch.
        probs = sigmoid(self._logits(batch)).round(5)
        text_ids = offsets_to_segment_ids(batch.bounds)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_ids, probs)
        n_toxic = np.bincount(text_ids[probs >= 0.5], minlength=len(texts))
        return struct_array(
            score=scores, n_windows=np.diff(batch.bounds), n_toxic_windows=n_toxic
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Null ids, null labels and ids with conflicting labels are excluded. Duplicate ids and texts
    count once. If either class has no text with words, the model scores everything 0.
    """

    def sample_class(label: int) -> list[bytes]:
        doc_ids = get_ids_by_label(labels, "toxic", label)
        sampled = sample_texts(docs, doc_ids, settings.sample_rows, settings.seed)
        return collect_texts(sampled, settings.sample_bytes)

    clean, toxic = run_concurrently(
        docs.sparkSession, lambda: sample_class(0), lambda: sample_class(1)
    )
    return train(clean, toxic, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_windows`` and ``n_toxic_windows`` per row.

    Scores depend only on the text, which is never truncated. A null text, or one without words, has
    no windows and scores 0. Null and duplicate ids pass through, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores = apply_text_udf(
        lambda texts: broadcast_model.value.score(texts),
        "score double, n_windows long, n_toxic_windows long",
    )
    return docs.select("doc_id", scores.alias("rating")).select("doc_id", "rating.*")


def train(
    clean: Sequence[str | bytes],
    toxic: Sequence[str | bytes],
    settings: ToxicityTrainingSettings,
) -> ToxicityModel:
    """Fit the embeddings and network on samples of clean and toxic texts."""
    rng = np.random.default_rng(settings.seed)
    chunks = [
        (label, TextBatch.of(chunk))
        for label, texts in enumerate((clean, toxic))
        for chunk in iter_slices(_drop_near_duplicates(pa.array(texts, pa.binary())))
    ]
    priors = {
        name: _compute_log_ratios(chunks, key_fn, settings)
        for name, key_fn in _KEY_EXTRACTORS.items()
    }
    hard_negatives = _find_hard_negatives(
        [texts for label, texts in chunks if not label], priors["grams"]
    )
    priors["words"] = priors["words"].combine_first(
        -hard_negatives.nlargest(settings.telling_keys)
    )

    dim = settings.embedding_size
    keys = {}
    weights = gru.init_weights(2 * dim, settings.units, rng)
    for name, values in priors.items():
        keys[name], weights[name] = values.index, np.zeros(
            (dim, len(values)), np.float32
        )
        weights[name][0] = values
    gru.init_detector_units(weights, [0, dim])
    model = ToxicityModel(settings, keys, weights)

    batches = [(label, model._read(texts)) for label, texts in chunks]
    if {label for label, batch in batches if len(batch.windows)} != {0, 1}:
        weights["output"][:], weights["output_bias"][:] = 0, -100
        return model

    embedding_weights = {name: weights[name] for name in _KEY_EXTRACTORS}
    network_weights = {
        name: array for name, array in weights.items() if name not in _KEY_EXTRACTORS
    }
    optimizers = (
        Adam(embedding_weights, settings.embedding_rate, settings.decay),
        Adam(network_weights, settings.rate, settings.decay),
    )
    selected = [np.empty(0, np.int64)] * len(batches)
    for _ in range(settings.searches):
        for i, (label, batch) in enumerate(batches):
            top_windows = batch.worst(model._logits(batch))
            # Every window of a clean text is clean, so earlier selections remain valid negatives.
            selected[i] = top_windows if label else np.union1d(selected[i], top_windows)
        _run_gradient_steps(
            model,
            optimizers,
            [(*pair, idx) for pair, idx in zip(batches, selected)],
            rng,
        )
        # Decay the learning rate: no later window search can catch errors from the final steps.
        for optimizer in optimizers:
            optimizer.rate /= 2
    return model


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    signatures = [
        variety.compute_signatures(TextBatch.of(chunk)) for chunk in iter_slices(texts)
    ]
    return (
        texts.filter(variety.is_novel(np.concatenate(signatures)))
        if signatures
        else texts
    )


def _compute_log_ratios(
    chunks: list[tuple[int, TextBatch]],
    key_fn: Callable,
    settings: ToxicityTrainingSettings,
) -> pd.Series:
    """Select the keys to embed and return the initial toxicity weight of each."""
    counts = [_empty_key_series(), _empty_key_series()]
    for label, texts in chunks:
        counts[label] = counts[label].add(
            _count_keys(TokenizedTexts.of(texts), key_fn), fill_value=0
        )
    clean, toxic = counts[0].align(counts[1], fill_value=0)
    total = clean + toxic
    toxic_share = (toxic.sum() + 1) / (total.sum() + 2)
    g_stat = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (total * expected_share))
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    log_ratio = np.log((toxic / toxic_share + 2) / (clean / (1 - toxic_share) + 2))
    significant = g_stat[(g_stat >= settings.min_evidence) & (log_ratio > 1)].nlargest(
        settings.telling_keys
    )
    keys = significant.index.union(total.nlargest(settings.common_keys).index)
    return (
        (log_ratio[significant.index] / _STRONG_LOG_RATIO)
        .pow(2)
        .reindex(keys, fill_value=0)
    )


def _count_keys(tokenized: TokenizedTexts, key_fn: Callable) -> pd.Series:
    """Count each key once per distinct word containing it in a text, up to the per-text cap."""
    words, keys = key_fn(tokenized)
    vocab = pd.Index(keys).unique()
    n_texts = len(tokenized.bounds) - 1
    pairs = pd.unique(
        tokenized.numbers * n_texts + offsets_to_segment_ids(tokenized.bounds)
    )
    word_ids, text_ids = np.divmod(pairs, n_texts)
    bags = EmbeddingBags.of(words, keys, vocab, len(tokenized.distinct)).take(word_ids)
    text_keys, counts = np.unique_counts(
        text_ids[offsets_to_segment_ids(bags.bounds)] * len(vocab) + bags.rows
    )
    counts = np.minimum(counts, _MAX_KEY_COUNT_PER_TEXT)
    return pd.Series(
        np.bincount(text_keys % len(vocab), counts, len(vocab)), vocab
    ).sort_index()


def _find_hard_negatives(clean: list[TextBatch], ngram_weights: pd.Series) -> pd.Series:
    """Return the words in clean texts that contain toxic n-grams, scored by those n-grams."""
    hard_negatives = _empty_key_series()
    for tokenized in map(TokenizedTexts.of, clean):
        bags = EmbeddingBags.of(
            *tokenized.gram_keys(), ngram_weights.index, len(tokenized.distinct)
        )
        scores = pd.Series(
            bags.embed(ngram_weights.to_numpy()[None])[0, :-1], tokenized.word_keys()[1]
        )
        hard_negatives = hard_negatives.combine_first(
            scores[scores > 0].groupby(level=0).max()
        )
    return hard_negatives


def _empty_key_series() -> pd.Series:
    return pd.Series(index=pd.Index([], np.uint64), dtype=np.float32)


def _run_gradient_steps(
    model: ToxicityModel,
    optimizers: Sequence[Adam],
    selected: list[tuple[int, _Batch, np.ndarray]],
    rng: np.random.Generator,
) -> None:
    """Run gradient steps on class-balanced minibatches of the selected windows.

    A few clean windows are zeroed out so the model learns that out-of-vocabulary text is not toxic.
    """
    settings = model.settings
    seq_len = model.settings.window_words
    labels = np.concatenate(
        [np.full(len(idx), label, np.float32) for label, _, idx in selected]
    )
    mask = np.concatenate([batch.windows[idx] != PADDING for _, batch, idx in selected])
    bags = {
        name: EmbeddingBags.joined(
            [b.bags[name].take(b.windows[idx].ravel()) for _, b, idx in selected]
        )
        for name in _KEY_EXTRACTORS
    }
    n_zeroed = settings.batch_windows // 16
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(settings.steps):
        sampled = np.concatenate(
            [rng.choice(c, settings.batch_windows // 2) for c in class_indices]
        )
        positions = np.arange(seq_len)[:, None] + sampled * seq_len
        batch_bags = {
            name: bags[name].take(positions.ravel()) for name in _KEY_EXTRACTORS
        }
        inputs = (
            model._embed(batch_bags).reshape(-1, seq_len, len(sampled)).swapaxes(0, 1)
        )
        inputs[..., :n_zeroed] = 0
        forward = gru.ForwardPass(
            model.weights, inputs, mask.take(positions), learning=True
        )
        probs = sigmoid(forward.logits)
        soft_labels = labels[sampled] * probs / (probs + settings.doubt * (1 - probs))
        gradients, input_grads = forward.gradients((probs - soft_labels) / len(sampled))
        input_grads[..., :n_zeroed] = 0
        bag_grads = input_grads.swapaxes(0, 1).reshape(
            len(_KEY_EXTRACTORS), settings.embedding_size, -1
        )
        for name, grad in zip(_KEY_EXTRACTORS, bag_grads):
            gradients[name] = batch_bags[name].spread(grad, len(model.keys[name]))
        for optimizer in optimizers:
            optimizer.step(gradients)

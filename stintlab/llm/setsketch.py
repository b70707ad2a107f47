"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates ascending, exponentially spaced points and assigns them to random registers.
Each register stores its minimum point, quantized to an integer power of ``BASE``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stintlab.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_segment_ids

# With these values, 16 bits cover any cardinality and unrelated registers collide 1 time in 4,000.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_POINTS_PER_STEP = 1 << 16


def sketch(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Sketch consecutive sets of 64-bit hashes, returning one row of ``size`` registers per set.

    An element stops generating points once they are too large to lower any register's minimum, so
    a set costs about its cardinality plus ``size * log(size)`` points. An empty set is all zeros.
    """
    minima = np.full((len(offsets) - 1, size), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        count = min(max(_POINTS_PER_STEP // len(elements), 1), size)
        draw_indices = np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)
        bits = mix64(elements + draw_indices[:, None] * GOLDEN_GAMMA)
        points = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        for row in points:
            row += last_points
            last_points = row
        registers = set_ids * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
        np.minimum.at(minima.reshape(-1), registers.ravel(), points.ravel())
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
        n_drawn += count
    levels = np.floor(1 - np.log(minima / (size * RATE)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(first, second)


@dataclass(frozen=True)
class SketchComparison:
    """Estimates the overlap of pairs of non-empty sets from their registers and cardinalities."""

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    first_share: np.ndarray

    @classmethod
    def of(
        cls,
        first: np.ndarray,
        second: np.ndarray,
        n_first: np.ndarray,
        n_second: np.ndarray,
    ) -> SketchComparison:
        """Compare two arrays of sketches row by row."""
        higher = (first > second).sum(axis=1)
        lower = (first < second).sum(axis=1)
        return cls(
            higher,
            lower,
            first.shape[1] - higher - lower,
            n_first / (n_first + n_second),
        )

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of the three counts given a Jaccard similarity."""
        u, v = self.first_share, 1 - self.first_share
        p_higher, p_lower = (
            -np.log1p(-excess * (BASE - 1) / BASE) / np.log(BASE)
            for excess in (u - v * jaccard, v - u * jaccard)
        )
        outcomes = (
            (self.higher, p_higher),
            (self.lower, p_lower),
            (self.equal, 1 - p_higher - p_lower),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood Jaccard similarity by bisecting the concave log-likelihood."""
        min_share = np.minimum(self.first_share, 1 - self.first_share)
        low = np.zeros_like(min_share)
        high = min_share / (1 - min_share)
        for _ in range(14):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid * (1 + 1e-6)) > self.log_likelihood(
                mid
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, log_odds: float = 16.0) -> np.ndarray:
        """Return a mask of the pairs a likelihood-ratio test cannot reject as below ``threshold``.

        The false negative probability is less than ``exp(-log_odds)``.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio <= log_odds)

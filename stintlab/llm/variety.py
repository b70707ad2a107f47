"""Near-duplicate filtering, so that frequently copied texts are not overweighted in training."""

from __future__ import annotations

import numpy as np
import pandas as pd

from stintlab.llm import setsketch, shingles
from stintlab.llm.arrays import TextBatch

BANDS = 8


def compute_signatures(texts: TextBatch) -> np.ndarray:
    """Return ``BANDS`` four-register LSH band keys per text. Near duplicates usually share one."""
    hashes, offsets = shingles.hash_shingle_sets(shingles.shingle_words(texts), 5)
    return setsketch.sketch(hashes, offsets, 4 * BANDS).view(np.int64)


def is_novel(signatures: np.ndarray) -> np.ndarray:
    """Return a mask of the ``signatures`` that share no band with an earlier row."""
    return ~np.any([pd.Index(band).duplicated() for band in signatures.T], axis=0)

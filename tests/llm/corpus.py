"""Helpers that build small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.schemas import BIGINT, STRING, columns
from tests.building import create_df, rows

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "overlap",
    "kept",
    "listed_id",
    "count",
    "content",
    "ids",
    "n",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, pairs: Iterable[Sequence], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of ids and texts, plus a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = create_df(
        spark, columns(**{id_col: BIGINT}, text=STRING), rows(f"{id_col} text", *pairs)
    )
    return df.coalesce(2).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ner tu as"
) -> list:
    """Generate random words of one to four syllables."""
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentences(
    rng: random.Random, count: int, syllables: str = "ka lo mi ner tu as"
) -> str:
    """Generate a text of random capitalized sentences."""
    sentences = (
        generate_words(rng, rng.randint(4, 14), syllables) for _ in range(count)
    )
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)

"""Tire compound names, name normalization and chart colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlab.functions.conversions import truncate_text

DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
RAIN_COMPOUNDS = ("INTERMEDIATE", "WET")
COMPOUNDS = (*DRY_COMPOUNDS, *RAIN_COMPOUNDS)

# The substring that identifies each compound in free text, in order of precedence.
COMPOUND_FRAGMENTS = {
    "SOFT": "SOFT",
    "MEDIUM": "MEDIUM",
    "HARD": "HARD",
    "INTER": "INTERMEDIATE",
    "WET": "WET",
}
UNKNOWN_COMPOUND_LENGTH = 10

# Chart colour for each compound.
COMPOUND_COLORS = {
    "SOFT": "red",
    "MEDIUM": "yellow",
    "HARD": "white",
    "INTERMEDIATE": "green",
    "WET": "blue",
}
OTHER_COLOR = "gray"

_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def normalize_compound(text: str) -> Column:
    """Map variants such as ``SuperSoft`` or ``full wet`` to a canonical compound name.

    Unrecognized values are trimmed, uppercased and truncated. Empty strings become null.
    """
    cleaned = F.upper(F.regexp_replace(text, _TRIM_PATTERN, ""))
    upper = F.upper(text)
    matches = [
        F.when(upper.contains(fragment), name)
        for fragment, name in COMPOUND_FRAGMENTS.items()
    ]
    return F.when(
        F.col(text) != "",
        F.coalesce(*matches, truncate_text(cleaned, UNKNOWN_COMPOUND_LENGTH)),
    )


def compound_color(compound_col: str) -> Column:
    """Return a compound's chart colour, defaulting to gray for unrecognized or null values."""
    colors = [
        F.when(F.col(compound_col) == name, color)
        for name, color in COMPOUND_COLORS.items()
    ]
    return F.coalesce(*colors, F.lit(OTHER_COLOR))

"""Conversions from feed values to warehouse types. Invalid or out-of-range values become null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlab.schemas import POINTS, SECONDS, TEAM_ID_LENGTH

# The shortest duration that does not round to zero, and the longest that fits the SECONDS type.
_STORABLE_MICROS_RANGE = (500, 999_999_999_499)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def micros_to_seconds(micros: str) -> Column:
    """Convert microseconds to seconds with six decimal places."""
    return F.col(micros).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))


def duration_seconds(micros: str) -> Column:
    """Round microseconds to ``SECONDS``. Zero, the feed's missing-time sentinel, becomes null."""
    # An interval cast rounds half away from zero like a decimal cast, but uses integer arithmetic.
    rounded = f"CAST(INTERVAL '0.000001' SECOND * {micros} AS {SECONDS.simpleString()})"
    low, high = _STORABLE_MICROS_RANGE
    in_range = (
        f"{micros} BETWEEN {low} AND {high} OR {micros} BETWEEN -{high} AND -{low}"
    )
    return F.expr(f"CASE WHEN {in_range} THEN {rounded} END")


def whole_number(number: str) -> Column:
    """Cast to int, truncating toward zero. NaN and values that overflow 32 bits become null."""
    return F.col(number).try_cast("int")


def nonzero_number(number: str) -> Column:
    """Like :func:`whole_number`, but treat exactly zero as missing and return null."""
    return F.when(F.col(number) != 0, whole_number(number))


def championship_points(number: str) -> Column:
    """Round half away from zero to two decimals. NaN and values of 1,000 or more become null."""
    return F.col(number).try_cast(POINTS)


def integer_text(text: str) -> Column:
    """Parse strings such as ``07`` or `` 7 `` as integers; ``7.0`` and ``n/a`` become null."""
    return F.when(F.col(text).rlike(_INTEGER_PATTERN), F.col(text).try_cast("int"))


def iso_date(text: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(F.col(text).rlike(_ISO_DATE_PATTERN), F.col(text).try_cast("date"))


def truncate_text(text: str | Column, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters to fit its warehouse column."""
    return F.substring(text, 1, max_length)


def team_slug(team_name: str) -> Column:
    """Derive a team id from its name. Names equal after truncation deliberately share an id."""
    return truncate_text(F.upper(F.translate(team_name, " ", "_")), TEAM_ID_LENGTH)


def optional_team_slug(team_name: str) -> Column:
    """Like :func:`team_slug`, but return null for an empty name."""
    return F.when(F.col(team_name) != "", team_slug(team_name))

"""Labels for the dashboard's bars and cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard display formats.
MISSING_COMPOUND_LABEL = "None"
STINT_NAME_TEMPLATE = "%s - %s"
STINT_SPAN_TEMPLATE = "%s<br>Laps %s-%s"
FASTEST_DETAIL_TEMPLATE = "Avg Lap: %ss"
LONGEST_DETAIL_TEMPLATE = "%s laps"
AGGRESSIVE_DETAIL_TEMPLATE = "Avg stint: %s laps"
REFRESH_TIME_FORMAT = "yyyy-MM-dd HH:mm"


def _compound() -> Column:
    return F.coalesce("tire_compound", F.lit(MISSING_COMPOUND_LABEL))


def format_stint_name() -> Column:
    """Format a stint's name from ``driver_name`` and ``tire_compound``."""
    return F.format_string(STINT_NAME_TEMPLATE, "driver_name", _compound())


def format_stint_span() -> Column:
    """Format a stint's lap range label from ``tire_compound``, ``start_lap`` and ``end_lap``."""
    return F.format_string(STINT_SPAN_TEMPLATE, _compound(), "start_lap", "end_lap")


def format_metric(template: str, value_col: str, decimal_places: int) -> Column:
    """Format a numeric column with ``template``, rounding half up to ``decimal_places``.

    Casting to decimal first removes floating-point error, so a mean of 90.255 displays as 90.26.
    """
    rounded = F.round(F.col(value_col).cast("decimal(24,9)"), decimal_places)
    return F.format_string(template, rounded.cast("string"))

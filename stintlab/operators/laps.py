"""Operators over a drive (one driver's laps in one race), ordered by lap number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlab.operators.skew import deduplicate_steps, with_lag
from stintlab.schemas import DRIVE_KEY

HAS_DRIVE_KEY = "race_id IS NOT NULL AND driver_id IS NOT NULL"
POSITION_COLUMNS = ("lap_id", *DRIVE_KEY, "lap_number", "lap_time", "position")


def unique_laps(lap_times: DataFrame, drive: Sequence[str] = DRIVE_KEY) -> DataFrame:
    """Deduplicate laps by race, driver and lap number, keeping the first row stored.

    Rows with a null race or driver are dropped. Deduplication bounds a drive's row count by the
    number of laps in the race, which makes windows partitioned by drive safe from skew.
    """
    return deduplicate_steps(
        lap_times.filter(HAS_DRIVE_KEY), drive, "lap_number", "lap_id"
    )


def lap_window(drive: Sequence[str] = DRIVE_KEY) -> WindowSpec:
    """Return a window over each drive's deduplicated laps, ordered by lap number."""
    return Window.partitionBy(*drive).orderBy("lap_number")


def value_on_lap(column: str, offset: int) -> Column:
    """Return the value of ``column`` from ``offset`` laps later, or null if that lap is missing."""
    # Cast to long so that adding the offset cannot overflow.
    lap = F.col("lap_number").cast("long")
    if abs(offset) == 1:
        # An adjacent lap can only be on the adjacent row, and lead() is cheaper than a range frame.
        is_adjacent = F.lead(lap, offset).over(lap_window()) - lap == offset
        return F.when(is_adjacent, F.lead(column, offset).over(lap_window()))
    return F.max(column).over(
        Window.partitionBy(*DRIVE_KEY).orderBy(lap).rangeBetween(offset, offset)
    )


def with_pit_stop_flag(laps: DataFrame) -> DataFrame:
    """Add ``stopped`` to deduplicated laps: true if tire life decreases on the next lap.

    The flag is null if either lap lacks a positive tire life.
    """
    stopped_sql = (
        "CASE WHEN tire_life > 0 AND _next_life > 0 THEN _next_life < tire_life END"
    )
    return (
        laps.withColumn("_next_life", value_on_lap("tire_life", 1))
        .withColumn("stopped", F.expr(stopped_sql))
        .drop("_next_life")
    )


def with_position_gain(
    lap_times: DataFrame, output_col: str, among: Sequence[str] = DRIVE_KEY
) -> DataFrame:
    """Add the positions gained since the drive's previous row; negative for a loss.

    Duplicate laps are kept in insertion order. The gain is null if either position is null.
    """
    lagged = with_lag(
        lap_times, among, ["lap_number", "lap_id"], "position", output_col
    )
    return lagged.withColumn(output_col, F.expr(f"bigint({output_col}) - position"))


def position_moves(lap_times: DataFrame) -> DataFrame:
    """Return the rows where position changed, with ``prev_position`` and ``positions_gained``."""
    return (
        with_position_gain(lap_times.select(*POSITION_COLUMNS), "positions_gained")
        .filter("positions_gained != 0")
        .withColumn("prev_position", F.expr("int(position + positions_gained)"))
    )

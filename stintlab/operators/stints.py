"""Tire stints: the consecutive laps that a driver completes on one compound.

All functions take deduplicated laps (see :func:`stintlab.operators.laps.unique_laps`) and reuse
their partitioning, so deriving stints needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.functions.timing import mean_seconds
from stintlab.operators.laps import lap_window
from stintlab.schemas import DRIVE_KEY

# Format of a strategy string, e.g. SOFT>?>HARD.
STRATEGY_SEPARATOR = ">"
UNKNOWN_COMPOUND = "?"


def mark_stint_starts(
    laps: DataFrame, drive: Sequence[str] = DRIVE_KEY, split_on_tire_reset: bool = False
) -> DataFrame:
    """Add ``started_by``: the reason a stint starts on this lap, or null if none does.

    The value is ``start`` on a drive's first lap, and ``compound`` where the raw compound value
    differs from the previous lap's. With ``split_on_tire_reset``, it is ``tire_reset`` where
    tire life decreases. A gap in lap numbers does not start a new stint.
    """
    window = lap_window(drive)
    same_compound = F.col("tire_compound").eqNullSafe(
        F.lag("tire_compound").over(window)
    )
    reason = F.when(F.row_number().over(window) == 1, "start").when(
        ~same_compound, "compound"
    )
    if split_on_tire_reset:
        tire_life = F.col("tire_life")
        reason = reason.when(
            (tire_life > 0) & (tire_life < F.lag(tire_life).over(window)), "tire_reset"
        )
    return laps.withColumn("started_by", reason)


def segment_stints(
    laps: DataFrame, drive: Sequence[str] = DRIVE_KEY, split_on_tire_reset: bool = False
) -> DataFrame:
    """Add ``started_by`` and the 1-based ``stint_number`` and ``lap_in_stint`` columns."""
    window = lap_window(drive)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = laps.withColumn("_place", F.row_number().over(window))
    marked = mark_stint_starts(numbered, drive, split_on_tire_reset)
    # Reuse the drive window, because a per-stint window would sort all laps a second time.
    row_number = F.col("_place")
    stint_start_row = F.max(F.when(F.col("started_by").isNotNull(), row_number)).over(
        running_window
    )
    stint_cols = {
        "stint_number": F.count("started_by").over(running_window).cast("int"),
        "lap_in_stint": row_number - stint_start_row + 1,
    }
    return marked.withColumns(stint_cols).drop("_place")


def build_stints(
    laps: DataFrame, drive: Sequence[str] = DRIVE_KEY, split_on_tire_reset: bool = False
) -> DataFrame:
    """Return one row per stint with its lap range, compound, length and mean lap time.

    The length includes untimed laps, and is shorter than the lap range if laps are missing.
    """
    stints = (
        segment_stints(laps, drive, split_on_tire_reset)
        .groupBy(*drive, "stint_number", "tire_compound")
        .agg(
            F.bool_or(F.col("started_by") == "tire_reset").alias("after_reset"),
            F.min("lap_number").alias("start_lap"),
            F.max("lap_number").alias("end_lap"),
            F.count("*").cast("int").alias("stint_length"),
            mean_seconds("lap_time").alias("avg_lap_time"),
        )
    )
    # Rebuilt from a flag, because aggregating strings would force a sort-based aggregation.
    started_by = (
        F.when(F.col("stint_number") == 1, "start")
        .when(F.col("after_reset"), "tire_reset")
        .otherwise("compound")
    )
    return stints.select(
        *drive,
        "stint_number",
        started_by.alias("started_by"),
        "start_lap",
        "end_lap",
        "tire_compound",
        "stint_length",
        "avg_lap_time",
    )


def drive_strategies(laps: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per drive with its ``strategy``, ``stops`` and any extra aggregates.

    The strategy lists the compounds of the drive's stints in order.
    """
    compound = F.coalesce("tire_compound", F.lit(UNKNOWN_COMPOUND)).alias("compound")
    stint_starts = F.collect_list(
        F.when(F.col("started_by").isNotNull(), F.struct("lap_number", compound))
    )
    return (
        mark_stint_starts(laps)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.array_join(
                F.sort_array(stint_starts)["compound"], STRATEGY_SEPARATOR
            ).alias("strategy"),
            (F.count("started_by") - 1).cast("int").alias("stops"),
            *aggregates,
        )
    )

"""Exact lap time arithmetic and fuel load correction."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# A lap is representative when its time is at most this percentage of the best comparable lap.
QUICK_LAP_PERCENT = 107


def millis(seconds_col: str) -> Column:
    """Convert decimal seconds to integer milliseconds, whose sums don't depend on row order."""
    return (F.col(seconds_col) * 1000).cast("long")


def total_millis_to_seconds(total_millis: Column) -> Column:
    """Convert a millisecond total to decimal seconds, with enough precision for a full race."""
    return (total_millis * F.lit(Decimal("0.001"))).cast("decimal(18,3)")


def mean_seconds(seconds_col: str) -> Column:
    """Return an aggregate for the mean of the non-null times, or null if there are none.

    It uses a single division of two exact integers, so equal means always compare equal.
    """
    return F.try_divide(F.sum(millis(seconds_col)), F.count(seconds_col) * 1000)


def is_quick(time_col: str, best_col: str) -> Column:
    """Check whether a time is at most ``QUICK_LAP_PERCENT`` percent of the best time.

    Both columns must be integers or decimals.
    """
    return F.col(time_col) * 100 <= F.col(best_col) * QUICK_LAP_PERCENT


@dataclass(frozen=True)
class FuelModel:
    """Fuel load model with a constant burn rate and a lap time penalty per kilogram."""

    start_kg: float = 100.0
    kg_per_lap: float = 1.6
    sec_per_kg: float = 0.03

    def kilograms(self) -> Column:
        """Return the fuel load in kilograms at the start of lap ``lap_number``."""
        consumed_kg = (F.col("lap_number").cast("double") - 1) * self.kg_per_lap
        return F.greatest(F.lit(0.0), self.start_kg - consumed_kg)

    def penalty(self) -> Column:
        """Return the fuel load's time penalty in seconds for lap ``lap_number``."""
        return self.kilograms() * self.sec_per_kg

    def corrected_micros(self) -> Column:
        """Return the fuel-corrected ``lap_time`` in integer microseconds for exact comparison."""
        penalty_micros = F.rint(self.penalty() * MICROS_PER_SECOND).cast("long")
        return millis("lap_time") * 1000 - penalty_micros


DEFAULT_FUEL = FuelModel()

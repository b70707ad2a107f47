"""Inner joins from fact tables to their dimension tables.

No broadcast hints are used, because the races table grows with the data. Spark broadcasts a
dimension whose files are under its threshold, and otherwise shuffles and handles skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_races(facts: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Add the given race columns, dropping rows with no matching race."""
    return facts.join(races.select("race_id", *columns), "race_id")


def join_drivers(facts: DataFrame, drivers: DataFrame, *columns: str) -> DataFrame:
    """Add ``driver_name`` and any extra columns, dropping rows with no matching driver."""
    return facts.join(drivers.select("driver_id", "driver_name", *columns), "driver_id")


def join_teams(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name``, dropping rows with no matching team."""
    return facts.join(teams.select("team_id", "team_name"), "team_id")

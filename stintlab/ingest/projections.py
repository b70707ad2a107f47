"""Transformations from feed rows to warehouse rows.

Loading row by row in ``seq`` order keeps the first value per key for some columns and the last for
others. The ``build_incoming_*`` functions produce the same result with one aggregation per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.compounds import normalize_compound
from stintlab.functions.conversions import (
    championship_points,
    duration_seconds,
    integer_text,
    iso_date,
    nonzero_number,
    optional_team_slug,
    team_slug,
    truncate_text,
    whole_number,
)
from stintlab.operators.keyed import first_per_key, last_per_key, semi_join
from stintlab.operators.skew import deduplicate_steps
from stintlab.schemas import (
    CAR_KEY,
    DURATION_COLUMNS,
    EVENT_KEY,
    NAME_LENGTH,
    STATUS_LENGTH,
)


def project_laps(laps: DataFrame) -> DataFrame:
    """Convert feed laps for a full load, keeping sector times and raw compound names."""
    return laps.select(
        "seq",
        *EVENT_KEY,
        F.col("driver_code").alias("driver_id"),
        whole_number("lap_number").alias("lap_number"),
        *[duration_seconds(name).alias(name) for name in DURATION_COLUMNS],
        nonzero_number("position").alias("position"),
        F.col("compound").alias("tire_compound"),
        nonzero_number("tire_life").alias("tire_life"),
    )


def project_laps_simple(laps: DataFrame) -> DataFrame:
    """Convert feed laps for a reload: drop sector times, normalize compounds and keep zeros."""
    return laps.select(
        "seq",
        *EVENT_KEY,
        F.col("driver_code").alias("driver_id"),
        whole_number("lap_number").alias("lap_number"),
        duration_seconds("lap_time").alias("lap_time"),
        whole_number("position").alias("position"),
        normalize_compound("compound").alias("tire_compound"),
        whole_number("tire_life").alias("tire_life"),
    )


def deduplicate_feed_laps(projected_laps: DataFrame) -> DataFrame:
    """Keep the first record of each lap by ``seq``, dropping rows with a null driver or lap number."""
    valid_laps = projected_laps.filter(
        "driver_id IS NOT NULL AND lap_number IS NOT NULL"
    )
    return deduplicate_steps(valid_laps, CAR_KEY, "lap_number", "seq")


def project_entrants(entrants: DataFrame) -> DataFrame:
    """Add ``team_id`` and parse ``driver_number``, which defaults to 0 if missing or invalid."""
    return entrants.withColumns(
        {
            "team_id": optional_team_slug("team_name"),
            "driver_number": F.coalesce(integer_text("driver_number"), F.lit(0)),
        }
    )


def get_first_results(entrants: DataFrame, results: DataFrame) -> DataFrame:
    """Return each entrant's first raw result by ``seq``, dropping results with no matching entrant."""
    key_columns = [*EVENT_KEY, "abbreviation"]
    entrant_keys = entrants.selectExpr(
        *EVENT_KEY, "driver_code AS abbreviation"
    ).distinct()
    return semi_join(
        first_per_key(results, key_columns, "seq"), entrant_keys, key_columns
    )


def project_results(results: DataFrame) -> DataFrame:
    """Convert feed results to warehouse types. Unclassified cars have a null position."""
    return results.select(
        *EVENT_KEY,
        F.col("abbreviation").alias("driver_id"),
        whole_number("position").alias("final_position"),
        championship_points("points").alias("points"),
        truncate_text("status", STATUS_LENGTH).alias("status"),
        "seq",
    )


def with_created_at(df: DataFrame) -> DataFrame:
    """Add the ``created_at`` timestamp to use if a row is inserted."""
    return df.withColumn("created_at", F.localtimestamp())


def build_incoming_seasons(schedule: DataFrame) -> DataFrame:
    """Build one season per scheduled year, using the year as its ID."""
    return schedule.selectExpr("year AS season_id", "year").distinct()


def build_incoming_teams(entrants: DataFrame) -> DataFrame:
    """Build one team per slug, using its first name by ``seq``."""
    valid_entrants = entrants.filter(F.length("team_name").between(1, NAME_LENGTH))
    return valid_entrants.groupBy(team_slug("team_name").alias("team_id")).agg(
        F.min_by("team_name", "seq").alias("team_name")
    )


def build_incoming_races(schedule: DataFrame) -> DataFrame:
    """Build one race per event, using its first location and date and its latest name by ``seq``."""
    return schedule.groupBy(F.col("year").alias("season_id"), "round_number").agg(
        F.max_by("event_name", "seq").alias("race_name"),
        F.min_by("location", "seq").alias("circuit_name"),
        F.min_by("session_date", "seq").cast("date").alias("race_date"),
    )


def build_incoming_drivers(entrants: DataFrame) -> DataFrame:
    """Build one driver per code, using the earliest name and number and the latest team by ``seq``."""
    drivers = entrants.groupBy(F.col("driver_code").alias("driver_id")).agg(
        F.min_by("full_name", "seq").alias("driver_name"),
        F.min_by("driver_number", "seq").alias("driver_number"),
        F.max_by("team_name", "seq").alias("team_name"),
    )
    return project_entrants(drivers).drop("team_name")


def project_driver_details(driver_details: DataFrame) -> DataFrame:
    """Parse ``date_of_birth`` as an ISO date; invalid dates become null."""
    return driver_details.withColumn("date_of_birth", iso_date("date_of_birth"))


def build_replacement_races(schedule: DataFrame) -> DataFrame:
    """Build one replacement race per event from its latest schedule row with a non-null name."""
    return last_per_key(
        schedule.filter("event_name IS NOT NULL"), EVENT_KEY, "seq"
    ).select(
        F.col("year").alias("season_id"),
        "round_number",
        truncate_text("event_name", NAME_LENGTH).alias("race_name"),
        truncate_text("location", NAME_LENGTH).alias("circuit_name"),
        F.col("session_date").cast("date").alias("race_date"),
    )


def build_replacement_teams(entrants: DataFrame) -> DataFrame:
    """Build one replacement team per slug, using its latest name by ``seq``."""
    return entrants.groupBy(team_slug("team_name").alias("team_id")).agg(
        truncate_text(F.max_by("team_name", "seq"), NAME_LENGTH).alias("team_name")
    )


def build_replacement_drivers(entrants: DataFrame) -> DataFrame:
    """Build one replacement driver per code from the latest entrant row."""
    return last_per_key(entrants, ["driver_code"], "seq").select(
        F.col("driver_code").alias("driver_id"),
        truncate_text("full_name", NAME_LENGTH).alias("driver_name"),
        team_slug("team_name").alias("team_id"),
        integer_text("driver_number").alias("driver_number"),
    )

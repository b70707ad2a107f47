"""Maintenance jobs that repair tables or backfill columns not populated during ingestion."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.operators.keyed import first_per_key
from stintlab.operators.laps import HAS_DRIVE_KEY, unique_laps
from stintlab.operators.lookups import join_races
from stintlab.operators.ordering import number_rows
from stintlab.operators.skew import with_group_aggregates
from stintlab.schemas import BIGINT, BOOLEAN, DRIVE_KEY, LAP, LAP_VALUE_COLUMNS
from stintlab.session import stage
from stintlab.sources.warehouse import WarehouseWriter

REMOVED_LAPS = replace(
    schemas.LAP_TIMES.extended("removed_laps", kept_lap_id=BIGINT, conflicting=BOOLEAN),
    key=(*LAP, "lap_id"),
)


def find_duplicate_laps(lap_times: DataFrame) -> DataFrame:
    """Return the rows that duplicate a lap with a lower ``lap_id``.

    Adds ``kept_lap_id``, the id of the first occurrence, and ``conflicting``, true if values differ.
    """
    lap_values = F.struct(*LAP_VALUE_COLUMNS)
    annotated = with_group_aggregates(
        lap_times.filter(HAS_DRIVE_KEY),
        LAP,
        kept_lap_id=F.min("lap_id"),
        kept_values=F.min_by(lap_values, "lap_id"),
    )
    return (
        annotated.filter("lap_id > kept_lap_id")
        .withColumn("conflicting", ~lap_values.eqNullSafe(F.col("kept_values")))
        .drop("kept_values")
    )


def remove_reloaded_laps(warehouse: WarehouseWriter) -> None:
    """Deduplicate laps, keeping the first occurrence and moving the rest to ``removed_laps``.

    Only partitions containing duplicates are rewritten, and only after those rows are archived.
    An interrupted run loses no data and is completed by the next run.
    """
    laps_table = warehouse.lap_times
    duplicates = stage(find_duplicate_laps(laps_table.read()))
    scope = laps_table.scope(duplicates, ["lap_id"])
    archive_table = warehouse.table(REMOVED_LAPS)
    archive_table.append_new(duplicates, scope)
    laps_table.update(laps_table.no_rows(), scope)
    warehouse.announce_laps(archive_table.read())


def compact_facts(warehouse: WarehouseWriter, season: int) -> None:
    """Compact a season's facts into a few sorted files, since every append leaves small files."""
    races = warehouse.races.read().filter(F.col("season_id") == season)
    scope = warehouse.races.scope(races, ["race_id"])
    for spec in schemas.FACTS:
        warehouse.table(spec).compact(scope.partitions)


def with_fastest_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Set each result's ``fastest_lap_time`` and ``fastest_lap_number``; ties use the first lap."""
    fastest_laps = stage(
        unique_laps(lap_times)
        .filter("lap_time > 0")
        .groupBy(*DRIVE_KEY)
        .agg(F.min(F.struct("lap_time", "lap_number")).alias("fastest"))
    )
    updates = {
        "fastest_lap_time": F.col("fastest.lap_time"),
        "fastest_lap_number": F.col("fastest.lap_number"),
    }
    return (
        results.join(fastest_laps, list(DRIVE_KEY), "left")
        .withColumns(updates)
        .drop("fastest")
    )


def fill_fastest_laps(
    warehouse: WarehouseWriter, lap_times: DataFrame | None = None
) -> None:
    """Backfill the stored results' fastest-lap columns, using the warehouse's laps by default."""
    if lap_times is None:
        lap_times = warehouse.lap_times.read()
    warehouse.race_results.update(
        with_fastest_laps(warehouse.race_results.read(), lap_times)
    )


def season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Rank each season's drivers by points, then wins, after deduplicating results."""
    deduplicated = first_per_key(results.filter(HAS_DRIVE_KEY), DRIVE_KEY, "result_id")
    totals = (
        join_races(
            deduplicated.select(*DRIVE_KEY, "final_position", "points"),
            races,
            "season_id",
        )
        .groupBy("season_id", "driver_id")
        .agg(
            F.count("*").alias("starts"),
            F.expr("count_if(final_position = 1) AS wins"),
            F.expr("CAST(coalesce(sum(points), 0) AS decimal(18,2)) AS points"),
        )
    )
    order = [F.desc("points"), F.desc("wins"), "driver_id"]
    ranked = number_rows(totals, order, "standing", within=["season_id"])
    return ranked.withColumn("standing", F.col("standing").cast("int"))


def record_champions(warehouse: WarehouseWriter, standings: DataFrame) -> None:
    """Set each stored season's champion from the standings; null if it has no results."""
    champions = standings.filter("standing = 1").selectExpr(
        "season_id", "driver_id AS champion_driver_id"
    )
    seasons = warehouse.seasons.read().drop("champion_driver_id")
    warehouse.seasons.update(seasons.join(champions, "season_id", "left"))

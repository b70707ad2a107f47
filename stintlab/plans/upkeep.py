"""Queries that audit the stored tables, or deduplicate and backfill a copy of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.ingest import audits, upkeep
from stintlab.operators.keyed import sum_by_key
from stintlab.plans.trial import create_trial_warehouse
from stintlab.schemas import DRIVE_KEY, LAP_TIMES, RACE_RESULTS, SEASONS
from stintlab.sources.feed import read_feed
from stintlab.sources.tables import TableReader


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Count null or orphaned foreign keys and duplicate natural keys in the stored tables."""
    return audits.audit_warehouse(TableReader(spark, folder))


def reconcile_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the laps that differ between the feed and the warehouse for redelivered races."""
    tables = TableReader(spark, folder)
    return audits.reconcile_laps(
        read_feed(spark, folder).laps, tables.races, tables.lap_times
    )


def lap_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing laps, untimed laps and sector time mismatches per race and driver."""
    return audits.lap_coverage(TableReader(spark, folder).lap_times)


def remove_reloaded_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of the stored laps and count removed and remaining rows per race."""
    warehouse = create_trial_warehouse(spark, folder, LAP_TIMES)
    upkeep.remove_reloaded_laps(warehouse)
    removed_df = warehouse.table(upkeep.REMOVED_LAPS).read()
    count_dfs = [
        TableReader(spark, folder).lap_times.selectExpr("race_id", "1 AS rows_before"),
        warehouse.lap_times.read().selectExpr("race_id", "1 AS rows_after"),
        removed_df.selectExpr(
            "race_id", "1 AS removed", "int(conflicting) AS conflicting"
        ),
    ]
    return sum_by_key(["race_id"], count_dfs)


def fill_fastest_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fastest lap columns in a copy of the race results and return its rows."""
    warehouse = create_trial_warehouse(spark, folder, RACE_RESULTS)
    upkeep.fill_fastest_laps(warehouse, TableReader(spark, folder).lap_times)
    return warehouse.race_results.read().select(
        "result_id",
        *DRIVE_KEY,
        "final_position",
        "fastest_lap_time",
        "fastest_lap_number",
    )


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each season's drivers and record the champions in a copy of the seasons table."""
    tables = TableReader(spark, folder)
    standings_df = upkeep.season_standings(tables.race_results, tables.races)
    upkeep.record_champions(
        create_trial_warehouse(spark, folder, SEASONS), standings_df
    )
    return standings_df

"""Queries that derive stints and position changes from the stored laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.ingest.steps import rebuild_stints
from stintlab.operators import laps, stints
from stintlab.plans.trial import create_trial_warehouse
from stintlab.schemas import LAP
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import with_season_id


def segment_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each lap a stint number and a lap number within that stint."""
    segmented_df = stints.segment_stints(
        laps.unique_laps(TableReader(spark, folder).lap_times)
    )
    return segmented_df.select(*LAP, "tire_compound", "stint_number", "lap_in_stint")


def build_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stints table in a trial warehouse from the stored laps and return its rows."""
    tables = TableReader(spark, folder)
    warehouse = create_trial_warehouse(spark, folder)
    rebuild_stints(warehouse, lap_times=with_season_id(tables.lap_times, tables))
    return warehouse.stints.read().drop("stint_id", "created_at", "season_id")


def tire_set_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return stints split on compound changes and on new tire sets of the same compound."""
    deduplicated_df = laps.unique_laps(TableReader(spark, folder).lap_times)
    return stints.build_stints(deduplicated_df, split_on_tire_reset=True)


def position_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return every lap on which a driver gained or lost positions."""
    changes_df = laps.position_moves(
        TableReader(spark, folder).lap_times.filter(laps.HAS_DRIVE_KEY)
    )
    gain_expr = "try_cast(positions_gained AS int) AS positions_gained"
    return changes_df.selectExpr("lap_id", *LAP, "prev_position", "position", gain_expr)

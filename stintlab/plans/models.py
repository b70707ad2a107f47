"""Queries that train a model on the stored tables and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.models.finish_position import backtest_finish_positions
from stintlab.models.lap_time import backtest_lap_times
from stintlab.models.pit_stop import backtest_pit_stops
from stintlab.models.strategy_families import cluster_strategies
from stintlab.plans.defaults import SEASON
from stintlab.schemas import DRIVE_KEY, LAP
from stintlab.session import create_scratch_dir
from stintlab.sources.tables import TableReader


def lap_time_model(
    spark: SparkSession,
    folder: str,
    first_season: int = SEASON,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict lap times from ``first_season`` onward with a model trained on earlier seasons."""
    tables = TableReader(spark, folder)
    output_dir = model_folder or create_scratch_dir(spark, "model")
    backtest = backtest_lap_times(
        tables.lap_times, tables.races, tables.circuits, first_season, output_dir
    )
    return backtest.predictions.select("lap_id", "lap_time", "predicted")


def pit_stop_model(
    spark: SparkSession,
    folder: str,
    first_season: int = SEASON,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability of a pit stop after each lap from ``first_season`` onward."""
    tables = TableReader(spark, folder)
    output_dir = model_folder or create_scratch_dir(spark, "model")
    backtest = backtest_pit_stops(
        tables.lap_times, tables.races, tables.circuits, first_season, output_dir
    )
    return backtest.predictions.select(*LAP, "stopped", "probability")


def finish_position_model(
    spark: SparkSession,
    folder: str,
    first_season: int = SEASON,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict finishing positions from ``first_season`` onward using qualifying results."""
    tables = TableReader(spark, folder)
    output_dir = model_folder or create_scratch_dir(spark, "model")
    backtest = backtest_finish_positions(
        tables.qualifying_results,
        tables.race_results,
        tables.races,
        first_season,
        output_dir,
    )
    return backtest.predictions.select(*DRIVE_KEY, "final_position", "predicted")


def strategy_clusters(
    spark: SparkSession, folder: str, families: int = 6, model_folder: str | None = None
) -> DataFrame:
    """Cluster race and driver pairs by their share of laps on each compound."""
    output_dir = model_folder or create_scratch_dir(spark, "model")
    return cluster_strategies(
        TableReader(spark, folder).lap_times, output_dir, families
    )

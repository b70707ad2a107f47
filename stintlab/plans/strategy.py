"""Queries on pit strategy, overtakes and gaps between cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import battles, pit_plans, strategy
from stintlab.sources.tables import TableReader


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the compound sequences used in each race by mean total time."""
    return strategy.strategy_comparison(TableReader(spark, folder).lap_times)


def pareto_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's Pareto-optimal drives by total time, maximum tire age and consistency."""
    return strategy.pareto_strategies(TableReader(spark, folder).lap_times)


def frequent_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the compound sequences used in at least 1% of drives."""
    return strategy.frequent_strategies(TableReader(spark, folder).lap_times)


def pit_windows(spark: SparkSession, folder: str, settle_laps: int = 3) -> DataFrame:
    """Rank the pit laps for each compound change by mean positions gained around the stop."""
    return strategy.pit_windows(TableReader(spark, folder).lap_times, settle_laps)


def pit_stop_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time lost per pit stop at each circuit."""
    tables = TableReader(spark, folder)
    return strategy.pit_stop_loss(tables.lap_times, tables.races)


def optimal_pit_plan(
    spark: SparkSession, folder: str, pit_loss: float = pit_plans.PIT_LOSS_SECONDS
) -> DataFrame:
    """Find each race's fastest dry-tire pit plan using its linear degradation models."""
    return pit_plans.optimal_pit_plan(TableReader(spark, folder).lap_times, pit_loss)


def pit_plan_tradeoffs(
    spark: SparkSession, folder: str, max_stops: int = 4
) -> DataFrame:
    """Return each race's best trade-offs between total time, stint length and number of stops."""
    return pit_plans.pit_plan_tradeoffs(TableReader(spark, folder).lap_times, max_stops)


def one_stop_windows(
    spark: SparkSession, folder: str, slack_seconds: float = 1.0
) -> DataFrame:
    """Find the optimal one-stop pit windows per race and pair of dry compounds."""
    return pit_plans.one_stop_windows(
        TableReader(spark, folder).lap_times, slack_seconds
    )


def plan_regret(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time lost by each driver's actual pit plan against the race's optimal plan."""
    return pit_plans.plan_regret(TableReader(spark, folder).lap_times)


def overtakes_by_track(spark: SparkSession, folder: str) -> DataFrame:
    """Count overtakes per circuit, both in total and where neither car changed tires."""
    tables = TableReader(spark, folder)
    return battles.overtakes_by_track(tables.lap_times, tables.races)


def undercut_duels(spark: SparkSession, folder: str) -> DataFrame:
    """Find undercut attempts (pitting shortly before the car ahead) and whether they succeeded."""
    return battles.undercut_duels(TableReader(spark, folder).lap_times)


def race_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's per-lap gaps to the leader and the car ahead."""
    return battles.race_gaps(TableReader(spark, folder).lap_times)

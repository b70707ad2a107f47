"""Driver pace queries and summaries of lap times and compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import pace, ratings
from stintlab.sources.tables import TableReader


def sector_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each driver's best sector times into an ideal lap and rank it within the race."""
    return pace.sector_bests(TableReader(spark, folder).lap_times)


def driver_pace_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate driver pace on a common scale, adjusting for race effects and opponent strength."""
    return ratings.driver_pace_ratings(TableReader(spark, folder).lap_times)


def lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate lap time quantiles per circuit and compound."""
    tables = TableReader(spark, folder)
    return pace.lap_time_quantiles(tables.lap_times, tables.races)


def compound_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct race, driver and entry counts by compound, per season and overall."""
    tables = TableReader(spark, folder)
    return pace.compound_reach(tables.lap_times, tables.races)


def degradation_chart_sample(
    spark: SparkSession, folder: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of laps, stratified by circuit and compound, for a scatter chart."""
    tables = TableReader(spark, folder)
    return pace.degradation_chart_sample(tables.lap_times, tables.races, size, seed)

"""Queries on track conditions: safety cars, rain and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import conditions
from stintlab.sources.tables import TableReader


def safety_car_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's safety car periods with their pit stop counts."""
    return conditions.safety_car_periods(TableReader(spark, folder).lap_times)


def wet_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's wet periods with their slowdown and pit stop counts."""
    return conditions.wet_periods(TableReader(spark, folder).lap_times)


def traffic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lap time lost by closely following another car, per circuit."""
    tables = TableReader(spark, folder)
    return conditions.traffic_cost(tables.lap_times, tables.races)

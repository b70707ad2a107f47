"""Queries on tire degradation and the effect of fuel load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.analysis import robust_wear, wear
from stintlab.functions.timing import DEFAULT_FUEL, FuelModel
from stintlab.sources.tables import TableReader


def fuel_corrected_laps(
    spark: SparkSession,
    folder: str,
    start_kg: float = DEFAULT_FUEL.start_kg,
    kg_per_lap: float = DEFAULT_FUEL.kg_per_lap,
    sec_per_kg: float = DEFAULT_FUEL.sec_per_kg,
) -> DataFrame:
    """Subtract the fuel load penalty from each lap time."""
    fuel_model = FuelModel(start_kg, kg_per_lap, sec_per_kg)
    return wear.fuel_corrected_laps(TableReader(spark, folder).lap_times, fuel_model)


def degradation_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear degradation model per race and compound."""
    return wear.degradation_curves(TableReader(spark, folder).lap_times, "linear")


def degradation_quadratic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quadratic degradation model per race and compound."""
    return wear.degradation_curves(TableReader(spark, folder).lap_times, "quadratic")


def degradation_exponential(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential degradation model per race and compound."""
    return wear.degradation_curves(TableReader(spark, folder).lap_times, "exponential")


def wear_curve_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed and fitted lap times by tire life, with the best-fit degradation model."""
    return wear.wear_curve_chart(TableReader(spark, folder).lap_times)


def fitted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each fuel-corrected lap time with the linear fit for its race and compound."""
    return wear.fitted_vs_actual(TableReader(spark, folder).lap_times)


def fuel_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each circuit's lap time cost per kilogram of fuel, controlling for tire wear."""
    tables = TableReader(spark, folder)
    return wear.fuel_effect(tables.lap_times, tables.races)


def stint_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stint's pace, consistency and wear rate."""
    return wear.stint_metrics(TableReader(spark, folder).lap_times)


def track_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return pace and wear rate per circuit and compound, with circuit length, corners and grip."""
    tables = TableReader(spark, folder)
    return wear.track_profile(tables.lap_times, tables.races, tables.circuits)


def robust_degradation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit robust linear degradation models per circuit and compound without dropping slow laps."""
    tables = TableReader(spark, folder)
    return robust_wear.robust_degradation(tables.lap_times, tables.races)

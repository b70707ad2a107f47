"""Dashboard dataset queries, optionally filtered by race and driver ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import season_job
from stintlab.analysis import dashboard, publishing
from stintlab.functions.compounds import COMPOUNDS
from stintlab.operators.keyed import sum_by_key, semi_join
from stintlab.operators.lookups import join_races
from stintlab.plans import defaults
from stintlab.session import create_scratch_dir
from stintlab.sources.tables import Selection, TableReader


def _stints(
    spark: SparkSession, folder: str, race_ids: Selection, driver_ids: Selection
) -> DataFrame:
    tables = TableReader(spark, folder, race_ids=race_ids, driver_ids=driver_ids)
    return dashboard.join_driver_names(tables.stints, tables.drivers)


def race_list(spark: SparkSession, folder: str) -> DataFrame:
    """List all races for the race selector, newest first."""
    return dashboard.race_list(TableReader(spark, folder).races)


def driver_list(spark: SparkSession, folder: str) -> DataFrame:
    """List all drivers for the driver selector, ordered by name."""
    return dashboard.driver_list(TableReader(spark, folder).drivers)


def race_stints(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """List each race's stints with driver names, ordered by start lap."""
    return dashboard.race_stints(_stints(spark, folder, race_ids, driver_ids))


def race_laps(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """List each race's laps with driver names, in lap order."""
    tables = TableReader(spark, folder, race_ids=race_ids, driver_ids=driver_ids)
    return dashboard.race_laps(tables.lap_times, tables.drivers).drop("driver_id")


def stint_timeline(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """Return the position, colour and labels of each bar in the stint chart."""
    return dashboard.stint_timeline(_stints(spark, folder, race_ids, driver_ids))


def lap_time_trace(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """Return one series of lap times per race and driver for the comparison chart."""
    tables = TableReader(spark, folder, race_ids=race_ids, driver_ids=driver_ids)
    return dashboard.lap_time_trace(tables.lap_times, tables.drivers)


def fastest_stint(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """Find the stint with the lowest mean lap time in each race."""
    return dashboard.fastest_stint(_stints(spark, folder, race_ids, driver_ids))


def longest_stint(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """Find the stint with the most laps in each race."""
    return dashboard.longest_stint(_stints(spark, folder, race_ids, driver_ids))


def most_aggressive(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
) -> DataFrame:
    """Find the driver with the shortest mean stint length in each race."""
    return dashboard.most_aggressive(_stints(spark, folder, race_ids, driver_ids))


def compound_usage(
    spark: SparkSession,
    folder: str,
    race_ids: Selection = (),
    driver_ids: Selection = (),
    compounds: Sequence[str] | None = COMPOUNDS,
) -> DataFrame:
    """Count stints per race and driver, pivoted by compound."""
    return dashboard.compound_usage(
        _stints(spark, folder, race_ids, driver_ids), compounds
    )


def dashboard_selection(
    spark: SparkSession,
    folder: str,
    race_ids: Selection | None = None,
    driver_ids: Selection | None = None,
) -> DataFrame:
    """Compare the selected drivers in the selected races; None uses the default selection."""
    tables = TableReader(spark, folder)
    if race_ids is None:
        race_ids = tables.races.filter(
            (F.col("season_id") == defaults.SEASON)
            & (F.col("circuit_name") == defaults.CIRCUIT)
        )
    if driver_ids is None:
        driver_ids = tables.drivers.filter(
            F.col("driver_id").isin(*defaults.FAVOURITE_DRIVERS)
            | F.col("driver_number").between(*defaults.CAR_NUMBERS)
        )
    stints = _stints(spark, folder, race_ids, driver_ids)
    return dashboard.summarize_selection(stints, tables.races)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all dashboard datasets and return the three summary cards for each race."""
    return publishing.refresh_dashboard(
        spark, folder, create_scratch_dir(spark, "dashboard")
    )["cards"]


def race_page(
    spark: SparkSession,
    folder: str,
    race_id: int | None = None,
    driver_ids: Selection = (),
) -> DataFrame:
    """Publish all stints and laps and return one race's page (default: latest race with laps)."""
    output_dir = create_scratch_dir(spark, "pages")
    published = publishing.publish_race_pages(spark, folder, output_dir)
    if race_id is None:
        race_ids_with_laps = published["race_laps"].select("race_id").distinct()
        races_with_laps = semi_join(
            published["race_list"], race_ids_with_laps, ["race_id"]
        )
        (race_id,) = races_with_laps.agg(F.min_by("race_id", "list_order")).first()
    return publishing.race_page(spark, output_dir, race_id, driver_ids)


def season_to_dashboard(
    spark: SparkSession,
    folder: str,
    year: int = defaults.SEASON,
    event: str = defaults.EVENT_NAME,
) -> DataFrame:
    """Load a season's feed into a new warehouse, publish the dashboard and return its cards."""
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    output_dir = create_scratch_dir(spark, "dashboard")
    datasets = season_job.season_to_dashboard(
        spark, folder, warehouse_dir, output_dir, year, event
    ).datasets
    count_dfs = [
        datasets[f"race_{x}"].selectExpr("race_id", f"1 AS {x}")
        for x in ("laps", "stints")
    ]
    cards = datasets["cards"].join(sum_by_key(["race_id"], count_dfs), "race_id")
    return join_races(
        cards, TableReader(spark, warehouse_dir).races, "round_number", "race_name"
    ).select(
        "round_number", "card", "race_name", "headline", "detail", "laps", "stints"
    )

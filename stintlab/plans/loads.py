"""Queries that load the feed into a copy of the stored tables and return the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest import full_load, reload, rules, steps
from stintlab.operators.keyed import flag_matches, union_all
from stintlab.operators.lookups import join_drivers, join_races
from stintlab.plans.defaults import EVENT_NAME, SEASON
from stintlab.plans.trial import create_trial_warehouse
from stintlab.schemas import (
    DRIVE_KEY,
    DRIVERS,
    LAP_TIMES,
    LAP_VALUE_COLUMNS,
    RACE_KEY,
    RACE_RESULTS,
    RACES,
    SEASONS,
    TEAMS,
    TableSpec,
)
from stintlab.session import run_concurrently, create_scratch_dir
from stintlab.sources.feed import read_feed
from stintlab.sources.table import Table
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import WarehouseWriter
from stintlab.streaming.warehouse_jobs import (
    LIVE_WEAR_LINES,
    LOAD_BURSTS,
    start_warehouse_sync,
)


def _with_is_new(
    after_df: DataFrame, before_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    flagged_df = flag_matches(after_df.drop("created_at"), before_df, key, "was_stored")
    return flagged_df.withColumn("is_new", ~F.col("was_stored")).drop("was_stored")


def _used_race_ids(tables: TableReader) -> DataFrame:
    """Return race ids from all stored tables, including those not copied to the trial warehouse."""
    existing_specs = [spec for spec in (RACES, *schemas.FACTS) if tables.holds(spec)]
    return union_all([tables.read(spec).select("race_id") for spec in existing_specs])


def _create_trial_with_parents(
    spark: SparkSession, folder: str, facts: TableSpec
) -> WarehouseWriter:
    """Copy one fact table and its parent tables, then upsert the feed's races and drivers."""
    warehouse = create_trial_warehouse(spark, folder, RACES, DRIVERS, facts)
    feed = read_feed(spark, folder)
    run_concurrently(
        spark,
        lambda: steps.upsert_races(
            warehouse, feed.schedule, _used_race_ids(TableReader(spark, folder))
        ),
        lambda: steps.upsert_drivers(warehouse, feed.entrants),
    )
    return warehouse


def _create_full_trial(spark: SparkSession, folder: str) -> WarehouseWriter:
    """Copy all stored tables. If stints are not stored, the load derives them for its races."""
    tables = TableReader(spark, folder)
    specs = [
        spec
        for spec in schemas.WAREHOUSE_TABLES
        if spec == SEASONS or tables.holds(spec)
    ]
    return create_trial_warehouse(spark, folder, *specs)


def import_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored tables into an eight-table warehouse and count its rows by season."""
    return create_trial_warehouse(spark, folder, *schemas.WAREHOUSE_TABLES).row_counts()


def ensure_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new seasons from the feed and return all seasons."""
    warehouse = create_trial_warehouse(spark, folder, SEASONS)
    before_df = warehouse.seasons.read()
    steps.ensure_seasons(warehouse, read_feed(spark, folder).schedule)
    return _with_is_new(
        warehouse.seasons.read().select("season_id", "year"), before_df, ["year"]
    )


def ensure_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new teams from the feed and return all teams."""
    warehouse = create_trial_warehouse(spark, folder, TEAMS)
    steps.ensure_teams(warehouse, read_feed(spark, folder).entrants)
    return _with_is_new(
        warehouse.teams.read(), TableReader(spark, folder).teams, ["team_id"]
    )


def upsert_races(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new races from the schedule, update existing race names and return all races."""
    warehouse = create_trial_warehouse(spark, folder, RACES)
    tables = TableReader(spark, folder)
    steps.upsert_races(
        warehouse, read_feed(spark, folder).schedule, _used_race_ids(tables)
    )
    races = warehouse.races.read()
    reordered_df = races.select(
        *RACE_KEY, *[name for name in races.columns if name not in RACE_KEY]
    )
    return _with_is_new(reordered_df, tables.races, ["race_id"])


def upsert_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new drivers, update existing ones with their latest team and return all drivers."""
    warehouse = create_trial_warehouse(spark, folder, DRIVERS)
    steps.upsert_drivers(warehouse, read_feed(spark, folder).entrants)
    return _with_is_new(
        warehouse.drivers.read(), TableReader(spark, folder).drivers, ["driver_id"]
    )


def enrich_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich drivers from the driver details lookup table and return all drivers."""
    warehouse = create_trial_warehouse(spark, folder, DRIVERS)
    details = TableReader(spark, folder).driver_details
    steps.enrich_drivers(warehouse, details)
    valid_details = rules.filter_valid_rows(
        rules.validate_rows(details, rules.DETAIL_RULES)
    )
    drivers = warehouse.drivers.read().drop("created_at")
    return flag_matches(drivers, valid_details, ["driver_id"], "enriched")


def replace_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert entire driver and team rows from the feed and return all drivers with their team."""
    warehouse = create_trial_warehouse(spark, folder, TEAMS, DRIVERS)
    entrants = read_feed(spark, folder).entrants
    reload.replace_drivers(warehouse, entrants)
    drivers = warehouse.drivers.read().drop("created_at")
    drivers_with_team = drivers.join(warehouse.teams.read(), "team_id", "left")
    valid_entrants = rules.filter_valid_rows(
        rules.validate_rows(entrants, rules.RELOAD_ENTRANT_RULES)
    )
    return flag_matches(
        drivers_with_team.select(*drivers.columns, "team_name"),
        valid_entrants.withColumnRenamed("driver_code", "driver_id"),
        ["driver_id"],
        "replaced",
    )


def upsert_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's results and return all results, labelled inserted, updated or kept."""
    warehouse = _create_trial_with_parents(spark, folder, RACE_RESULTS)
    feed = read_feed(spark, folder)
    max_existing_id = warehouse.race_results.highest_id()
    scope = steps.resolve_race_scope(warehouse, feed.results)
    merged = steps.upsert_results(warehouse, feed.entrants, feed.results, scope)
    action = (
        F.when(F.col("result_id") > max_existing_id, "inserted")
        .when(F.col("merged"), "updated")
        .otherwise("kept")
    )
    results = flag_matches(
        warehouse.race_results.read().drop("season_id"), merged, DRIVE_KEY, "merged"
    )
    return results.join(warehouse.races.read(), "race_id", "left").select(
        *RACE_KEY,
        "driver_id",
        "final_position",
        "points",
        "status",
        action.alias("action"),
    )


def append_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid feed laps that are not already stored and return the appended rows."""
    warehouse = _create_trial_with_parents(spark, folder, LAP_TIMES)
    laps = read_feed(spark, folder).laps
    load_result = steps.append_laps(
        warehouse, laps, steps.resolve_race_scope(warehouse, laps)
    )
    new_laps = warehouse.lap_times.read().filter(
        F.col("lap_id") > load_result.last_lap_id
    )
    return join_races(new_laps, warehouse.races.read(), "round_number").select(
        *RACE_KEY, "driver_id", "lap_number", "lap_id", *LAP_VALUE_COLUMNS
    )


def ingest_season(spark: SparkSession, folder: str, year: int = SEASON) -> DataFrame:
    """Load a season's conventional events and return each event's load status and row counts."""
    report = full_load.ingest_season(
        spark, folder, _create_full_trial(spark, folder).folder, year
    )
    return report.drop("year", "race_id", "drivers")


def ingest_race(
    spark: SparkSession, folder: str, year: int = SEASON, event: str = EVENT_NAME
) -> DataFrame:
    """Load events matching the given name and return their stints."""
    warehouse = _create_full_trial(spark, folder)
    report = full_load.ingest_race(spark, folder, warehouse.folder, year, event)
    stints = join_races(warehouse.stints.read(), report, "round_number")
    driver_teams = warehouse.drivers.read().select("driver_id", "team_id")
    return (
        join_races(
            stints.filter(F.col("season_id") == year),
            warehouse.races.read(),
            "race_name",
        )
        .join(driver_teams, "driver_id", "left")
        .select(
            "round_number",
            "driver_id",
            "stint_number",
            "race_name",
            "team_id",
            "start_lap",
            "end_lap",
            "tire_compound",
            "stint_length",
            "avg_lap_time",
        )
    )


def ingest_simple(
    spark: SparkSession, folder: str, year: int = SEASON, event: str = EVENT_NAME
) -> DataFrame:
    """Reload events matching the given name, overwriting their rows, and return their laps."""
    warehouse = _create_full_trial(spark, folder)
    report = reload.reload_race(spark, folder, warehouse.folder, year, event)
    laps = warehouse.lap_times.read().filter(F.col("season_id") == year)
    laps = join_races(
        join_races(laps, report, "round_number"), warehouse.races.read(), "race_name"
    )
    return join_drivers(laps, warehouse.drivers.read()).select(
        "round_number",
        "driver_id",
        "lap_number",
        "race_name",
        "driver_name",
        "lap_time",
        "sector1_time",
        "position",
        "tire_compound",
        "tire_life",
    )


def follow_warehouse_loads(
    spark: SparkSession, folder: str, year: int = SEASON, event: str = EVENT_NAME
) -> DataFrame:
    """Sync live tables after an import, a season load and a reload; return the tire wear fits."""
    warehouse = create_trial_warehouse(spark, folder, *schemas.WAREHOUSE_TABLES)
    live_dir = create_scratch_dir(spark, "live")

    def sync_live_tables() -> None:
        start_warehouse_sync(spark, warehouse.folder, live_dir).awaitTermination()

    sync_live_tables()
    full_load.ingest_season(spark, folder, warehouse.folder, year)
    sync_live_tables()
    reload.reload_race(spark, folder, warehouse.folder, year, event)
    sync_live_tables()

    wear_lines, load_bursts = (
        Table(spark, live_dir, spec).read() for spec in (LIVE_WEAR_LINES, LOAD_BURSTS)
    )
    lap_counts = load_bursts.groupBy("race_id").agg(F.sum("row_count").alias("stored"))
    fit_columns = ("tire_compound", "n", "max_tire_life", "c0", "c1")
    return (
        join_races(wear_lines, warehouse.races.read(), *RACE_KEY)
        .join(lap_counts, "race_id", "left")
        .selectExpr(*RACE_KEY, *fit_columns, "coalesce(stored, 0) AS stored_laps")
    )

"""Full load: merge feed events into the warehouse tables, from seasons through stints.

All selected events are loaded in one batch, with one query plan per table. Parent tables are
written before child tables and every step is idempotent, so an interrupted run leaves the tables
readable, preserves referential integrity and can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest import rules, steps
from stintlab.operators.keyed import sum_by_key, union_all
from stintlab.schemas import EVENT_KEY
from stintlab.session import run_concurrently, stage
from stintlab.sources.feed import (
    CONVENTIONAL,
    Feed,
    has_format,
    matches_event_name,
    read_feed,
)
from stintlab.sources.table import KeyScope
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import WarehouseWriter

log = logging.getLogger(__name__)

REPORT_COUNT_COLUMNS = (
    "drivers",
    "results",
    "laps",
    "stints",
    "laps_added",
    "laps_rejected",
)

# Called with "dimensions", "laps" and "stints" as soon as that load phase has been written.
ProgressCallback = Callable[[str], None]


def log_progress(part: str) -> None:
    """Log the completion of a load phase."""
    log.info("written: %s", part)


def log_totals(job_name: str, report: DataFrame, count_columns: Sequence[str]) -> None:
    """Log the totals of the given report columns."""
    if log.isEnabledFor(logging.INFO):
        totals = report.selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in count_columns]
        )
        log.info("%s: %s", job_name, totals.first().asDict())


def open_feed_and_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    file_format: str,
    year: int | None,
) -> tuple[Feed, WarehouseWriter]:
    """Open the warehouse and the feed for one year or all years, quarantining malformed records."""
    warehouse = WarehouseWriter(spark, warehouse_dir)
    quarantine = warehouse.table(schemas.MALFORMED_RECORDS)
    return read_feed(spark, feed_dir, file_format, quarantine, year), warehouse


def ingest_race(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    year: int,
    event: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the events in ``year`` whose name or location matches ``event``, in any event format.

    Returns the report from :func:`load_events`.
    """
    feed, warehouse = open_feed_and_warehouse(
        spark, feed_dir, warehouse_dir, file_format, year
    )
    return load_events(warehouse, feed, matches_event_name(event))


def ingest_season(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    year: int,
    event_formats: Sequence[str] | None = (CONVENTIONAL,),
    file_format: str = "parquet",
) -> DataFrame:
    """Load the events in ``year`` that match ``event_formats``, then apply the feed's driver details.

    Returns the report from :func:`load_events`.
    """
    feed, warehouse = open_feed_and_warehouse(
        spark, feed_dir, warehouse_dir, file_format, year
    )
    driver_details = _read_driver_details(spark, feed_dir)
    return load_events(warehouse, feed, has_format(event_formats), driver_details)


def ingest_backfill(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    event_formats: Sequence[str] | None = None,
    file_format: str = "parquet",
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Load events for all years, excluding testing events by default, then apply driver details.

    Returns the report from :func:`load_events`.
    """
    feed, warehouse = open_feed_and_warehouse(
        spark, feed_dir, warehouse_dir, file_format, None
    )
    driver_details = _read_driver_details(spark, feed_dir)
    return load_events(
        warehouse, feed, has_format(event_formats), driver_details, progress
    )


def load_events(
    warehouse: WarehouseWriter,
    feed: Feed,
    event_filter: Column,
    driver_details: DataFrame | None = None,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Load every event with a schedule row that matches ``event_filter``.

    An event with no entrants or no valid schedule row is marked as failed. It changes nothing in
    the warehouse and does not block other events.

    Returns one row per selected event with its ``status`` (``loaded`` or ``failed``) and
    ``race_id``; the number of ``drivers`` entered; the ``results``, ``laps`` and ``stints`` now
    stored for the race; and this run's ``laps_added`` and ``laps_rejected``.
    """
    spark = warehouse.spark
    events = stage(_assign_event_status(feed, event_filter))
    event_scope = warehouse.begin_load(events.filter("status = 'loaded'"))
    feed = feed.of_events(event_scope.keys, event_scope.span)
    schedule, entrants = run_concurrently(
        spark, lambda: stage(feed.schedule), lambda: stage(feed.entrants)
    )

    def load_races() -> KeyScope:
        steps.ensure_seasons(warehouse, schedule)
        return steps.upsert_races(warehouse, schedule)

    def load_drivers() -> None:
        steps.ensure_teams(warehouse, entrants)
        steps.upsert_drivers(warehouse, entrants)

    scope, _ = run_concurrently(spark, load_races, load_drivers)
    progress("dimensions")

    lap_load, _ = run_concurrently(
        spark,
        lambda: steps.append_laps(warehouse, feed.laps, scope),
        lambda: steps.upsert_results(warehouse, entrants, feed.results, scope),
    )
    progress("laps")

    final_steps = [lambda: steps.rebuild_stints(warehouse, scope)]
    if driver_details is not None:
        final_steps.append(lambda: steps.enrich_drivers(warehouse, driver_details))
    run_concurrently(spark, *final_steps)
    progress("stints")

    report = stage(_build_load_report(warehouse, events, entrants, scope, lap_load))
    log_totals("load", report, REPORT_COUNT_COLUMNS)
    return report


def _read_driver_details(spark: SparkSession, feed_dir: str) -> DataFrame | None:
    lookups = TableReader(spark, feed_dir)
    return lookups.driver_details if lookups.holds(schemas.DRIVER_DETAILS) else None


def _assign_event_status(feed: Feed, event_filter: Column) -> DataFrame:
    """Determine the final status (``loaded`` or ``failed``) of each selected event before loading."""
    validated = rules.validate_rows(feed.schedule, rules.SCHEDULE_RULES)
    schedule_flags = validated.select(
        *EVENT_KEY, event_filter.alias("chosen"), F.isnull("reason").alias("valid")
    )
    entrant_flags = feed.entrants.selectExpr(*EVENT_KEY, "true AS entered")
    status = F.expr(
        "if(bool_or(valid) AND bool_or(entered), 'loaded', 'failed') AS status"
    )
    events = union_all([schedule_flags, entrant_flags]).groupBy(*EVENT_KEY)
    return (
        events.agg(F.bool_or("chosen").alias("chosen"), status)
        .filter("chosen")
        .drop("chosen")
    )


def _build_load_report(
    warehouse: WarehouseWriter,
    events: DataFrame,
    entrants: DataFrame,
    scope: KeyScope,
    lap_load: steps.LapLoadResult,
) -> DataFrame:
    laps_added = f"int(lap_id > {lap_load.last_lap_id}) AS laps_added"
    stored_counts = sum_by_key(
        ["race_id"],
        [
            warehouse.race_results.near(scope).selectExpr("race_id", "1 AS results"),
            warehouse.lap_times.near(scope).selectExpr(
                "race_id", "1 AS laps", laps_added
            ),
            warehouse.stints.near(scope).selectExpr("race_id", "1 AS stints"),
        ],
    )
    valid_entrants = rules.filter_valid_rows(
        rules.validate_rows(entrants, rules.ENTRANT_RULES)
    )
    event_counts = sum_by_key(
        EVENT_KEY,
        [
            events.selectExpr(*EVENT_KEY, "int(status = 'loaded') AS loaded"),
            valid_entrants.selectExpr(*EVENT_KEY, "driver_code")
            .distinct()
            .selectExpr(*EVENT_KEY, "1 AS drivers"),
            steps.with_event_keys(stored_counts, scope),
            lap_load.rejected.selectExpr(*EVENT_KEY, "1 AS laps_rejected"),
        ],
    )
    status = "if(loaded > 0, 'loaded', 'failed') AS status"
    report = steps.with_race_keys(event_counts, scope, "left")
    return report.selectExpr(*EVENT_KEY, status, "race_id", *REPORT_COUNT_COLUMNS)

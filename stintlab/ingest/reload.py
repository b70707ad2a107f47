"""Reload: overwrite a race's rows with the current feed data.

Unlike the full load, which preserves existing data, a reload treats the feed as the source of
truth. Columns missing from the feed are reset, long text is truncated instead of rejected, compound
names are normalized and sector times are dropped. IDs are preserved so foreign keys remain valid.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest import projections, rules, steps
from stintlab.ingest.full_load import log_totals, open_feed_and_warehouse
from stintlab.operators.keyed import sum_by_key, replace_by_key
from stintlab.schemas import DRIVE_KEY, EVENT_KEY, RACE_KEY, STRING
from stintlab.session import run_concurrently, stage
from stintlab.sources.feed import Feed, matches_event_name
from stintlab.sources.table import KeyScope, Table
from stintlab.sources.warehouse import WarehouseWriter

log = logging.getLogger(__name__)

SKIPPED_ENTRANTS = schemas.RAW_ENTRANTS.extended("skipped_entrants", reason=STRING)
SKIPPED_LAPS = schemas.RAW_LAPS.extended("skipped_laps", reason=STRING)

REPORT_COUNT_COLUMNS = ("drivers", "laps", "entrants_skipped", "laps_skipped")


def reload_race(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    year: int,
    event: str,
    file_format: str = "parquet",
    with_stints: bool = False,
) -> DataFrame:
    """Reload the events in ``year`` whose name or location matches ``event``.

    The races' existing stints are deleted along with their old laps. They are rebuilt if
    ``with_stints`` is set and derived on read otherwise. Rejected entrants and laps are written
    to ``skipped_entrants`` and ``skipped_laps``.

    Returns one row per reloaded event with its ``race_id``, the ``drivers`` and ``laps`` loaded,
    and the ``entrants_skipped`` and ``laps_skipped``.
    """
    feed, warehouse = open_feed_and_warehouse(
        spark, feed_dir, warehouse_dir, file_format, year
    )
    events = feed.schedule.groupBy(*EVENT_KEY).agg(
        (F.bool_or(matches_event_name(event)) & (F.count("event_name") > 0)).alias(
            "chosen"
        )
    )
    event_scope = warehouse.begin_load(stage(events.filter("chosen")))
    feed = feed.of_events(event_scope.keys, event_scope.span)
    schedule, entrants = feed.schedule, feed.entrants

    scope, skipped_entrants = run_concurrently(
        spark,
        lambda: replace_races(warehouse, schedule),
        lambda: replace_drivers(warehouse, entrants),
    )
    skipped_laps, _ = run_concurrently(
        spark,
        lambda: _replace_laps(warehouse, feed, scope, with_stints),
        lambda: _replace_results(warehouse, feed, scope),
    )

    valid_entrants = rules.filter_valid_rows(
        rules.validate_rows(entrants, rules.RELOAD_ENTRANT_RULES)
    )
    lap_counts = (
        warehouse.lap_times.read(scope)
        .groupBy("race_id")
        .agg(F.count("*").alias("laps"))
    )
    event_counts = sum_by_key(
        EVENT_KEY,
        [
            schedule.select(*EVENT_KEY),
            valid_entrants.groupBy(*EVENT_KEY).agg(
                F.count_distinct("driver_code").alias("drivers")
            ),
            steps.with_event_keys(lap_counts, scope),
            skipped_entrants.selectExpr(*EVENT_KEY, "1 AS entrants_skipped"),
            skipped_laps.selectExpr(*EVENT_KEY, "1 AS laps_skipped"),
        ],
    )
    report = stage(
        steps.with_race_keys(event_counts, scope).select(
            *EVENT_KEY, "race_id", *REPORT_COUNT_COLUMNS
        )
    )
    log_totals("reload", report, REPORT_COUNT_COLUMNS)
    return report


def replace_races(warehouse: WarehouseWriter, schedule: DataFrame) -> KeyScope:
    """Upsert the scheduled seasons and races, and return the races' key scope."""
    _replace_dimension(warehouse.seasons, projections.build_incoming_seasons(schedule))
    race_ids = warehouse.races.read().select(*RACE_KEY, "race_id")
    races = projections.build_replacement_races(schedule).join(
        race_ids, list(RACE_KEY), "left"
    )
    return steps.store_races(warehouse, races)


def replace_drivers(warehouse: WarehouseWriter, entrants: DataFrame) -> DataFrame:
    """Upsert the entrants' teams and drivers, and return the skipped entrants."""
    validated = rules.validate_rows(entrants, rules.RELOAD_ENTRANT_RULES)
    valid_entrants = rules.filter_valid_rows(validated)

    def upsert_dimensions() -> None:
        _replace_dimension(
            warehouse.teams, projections.build_replacement_teams(valid_entrants)
        )
        _replace_dimension(
            warehouse.drivers, projections.build_replacement_drivers(valid_entrants)
        )

    def quarantine_entrants() -> DataFrame:
        skipped = stage(rules.rejected(validated))
        warehouse.set_aside(SKIPPED_ENTRANTS, skipped)
        log.info("entrants skipped: %d", skipped.count())
        return skipped

    return run_concurrently(warehouse.spark, quarantine_entrants, upsert_dimensions)[0]


def _replace_dimension(table: Table, df: DataFrame) -> None:
    """Upsert rows by key, preserving ``created_at`` since it records when a key was first inserted."""
    stored = table.read()
    key_columns = list(table.spec.key)
    creation_times = stored.select(*key_columns, F.struct("created_at").alias("stored"))
    created_at = F.expr("if(stored IS NULL, localtimestamp(), stored.created_at)")
    incoming = df.join(creation_times, key_columns, "left").withColumn(
        "created_at", created_at
    )
    table.update(replace_by_key(stored, incoming.drop("stored"), key_columns))


def _replace_results(warehouse: WarehouseWriter, feed: Feed, scope: KeyScope) -> None:
    table = warehouse.race_results
    validated = steps.validate_results(warehouse, feed.entrants, feed.results, scope)
    incoming = steps.with_race_keys(
        projections.project_results(rules.filter_valid_rows(validated)), scope
    )
    incoming = stage(table.keep_identity(incoming, scope))
    table.update(replace_by_key(table.read(scope), incoming, DRIVE_KEY), scope)


def _replace_laps(
    warehouse: WarehouseWriter, feed: Feed, scope: KeyScope, with_stints: bool
) -> DataFrame:
    """Overwrite the laps and stints of the races in scope, and return the skipped laps."""
    validated = rules.validate_facts(
        feed.laps,
        rules.with_event_year(scope.keys),
        warehouse.drivers.read(),
        rules.RELOAD_LAP_RULES,
    )

    def overwrite_laps_and_stints() -> None:
        laps = projections.project_laps_simple(rules.filter_valid_rows(validated))
        incoming = steps.with_race_keys(projections.deduplicate_feed_laps(laps), scope)
        warehouse.outdated_stints.append_new(scope.keys, scope)
        warehouse.lap_times.update(
            warehouse.lap_times.keep_identity(incoming, scope), scope
        )
        warehouse.announce_laps(scope.keys)
        if with_stints:
            steps.rebuild_stints(warehouse, scope)
        elif warehouse.stints.exists():
            warehouse.stints.update(warehouse.stints.no_rows(), scope)

    def quarantine_laps() -> DataFrame:
        skipped = stage(rules.rejected_laps(validated))
        warehouse.set_aside(SKIPPED_LAPS, skipped)
        return skipped

    return run_concurrently(
        warehouse.spark, quarantine_laps, overwrite_laps_and_stints
    )[0]

"""Ingestion steps, one per warehouse table.

Every step is idempotent, so an interrupted load can simply be rerun. Rejected rows are written in
full, with their rejection reason, to the feed's quarantine table.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest import projections, rules
from stintlab.operators import keyed
from stintlab.operators.laps import unique_laps
from stintlab.operators.lookups import join_races
from stintlab.operators.ordering import number_rows
from stintlab.operators.stints import build_stints
from stintlab.schemas import DRIVE_KEY, EVENT_KEY, RACE_KEY
from stintlab.session import run_concurrently, stage
from stintlab.sources.table import KeyScope
from stintlab.sources.warehouse import WarehouseWriter

log = logging.getLogger(__name__)


class LapLoadResult(NamedTuple):
    """Result of a lap load: ids above ``last_lap_id`` are new; ``rejected`` holds invalid rows."""

    last_lap_id: int
    rejected: DataFrame


class EnrichmentCounts(NamedTuple):
    """Counts of matched, unmatched and rejected rows in the driver details lookup."""

    matched: int
    unmatched: int
    rejected: int


def resolve_race_scope(warehouse: WarehouseWriter, feed_rows: DataFrame) -> KeyScope:
    """Return the scope covering the stored races referenced by ``feed_rows`` and their facts."""
    events = feed_rows.select(*EVENT_KEY).distinct()
    races = keyed.semi_join(
        rules.with_event_year(warehouse.races.read()), events, EVENT_KEY
    )
    return _build_scope(warehouse, races.select("race_id", *RACE_KEY))


def _build_scope(warehouse: WarehouseWriter, races: DataFrame) -> KeyScope:
    """Stage races as scope keys, flagging the lowest race id per event as ``is_first``."""
    min_race_id = F.min("race_id").over(Window.partitionBy(*RACE_KEY))
    flagged = races.withColumn("is_first", F.col("race_id") == min_race_id)
    return warehouse.races.scope(stage(flagged), ["race_id"])


def with_race_keys(
    feed_rows: DataFrame, scope: KeyScope, how: str = "inner"
) -> DataFrame:
    """Add ``race_id`` and ``season_id`` to the feed rows of the races in ``scope``.

    If an event has duplicate race records, its rows join only to the lowest race id.
    """
    races = scope.keys.filter("is_first").select("race_id", *RACE_KEY)
    return feed_rows.join(rules.with_event_year(races), list(EVENT_KEY), how)


def with_event_keys(facts: DataFrame, scope: KeyScope) -> DataFrame:
    """Replace ``race_id`` with year and round number for the facts of the races in ``scope``."""
    return join_races(facts, rules.with_event_year(scope.keys), *EVENT_KEY).drop(
        "race_id"
    )


def store_races(
    warehouse: WarehouseWriter, races: DataFrame, reserved_ids: DataFrame | None = None
) -> KeyScope:
    """Write complete race rows, assigning any missing ids, and return their scope.

    New ids start above the highest id in any race, fact or ``reserved_ids``, so a new race is
    never linked to orphaned facts.
    """
    used_ids = warehouse.used_race_ids()
    if reserved_ids is not None:
        used_ids = used_ids.union(reserved_ids.select("race_id"))
    max_race_id, numbered = run_concurrently(
        warehouse.spark,
        lambda: used_ids.agg(F.max("race_id")).first()[0] or 0,
        lambda: number_rows(races, [F.asc_nulls_first("race_id"), *RACE_KEY], "place"),
    )
    race_id = F.coalesce("race_id", F.col("place") + max_race_id)
    scope = _build_scope(
        warehouse, numbered.withColumn("race_id", race_id).drop("place")
    )
    warehouse.races.update(scope.keys, scope)
    return scope


def ensure_seasons(warehouse: WarehouseWriter, schedule: DataFrame) -> None:
    """Insert a season for each scheduled year that does not have one."""
    warehouse.seasons.append_new(
        projections.with_created_at(projections.build_incoming_seasons(schedule))
    )


def ensure_teams(warehouse: WarehouseWriter, entrants: DataFrame) -> None:
    """Insert the entrants' teams whose slug is not stored yet."""
    warehouse.teams.append_new(
        projections.with_created_at(projections.build_incoming_teams(entrants))
    )


def upsert_races(
    warehouse: WarehouseWriter,
    schedule: DataFrame,
    reserved_ids: DataFrame | None = None,
) -> KeyScope:
    """Upsert scheduled races, updating only the name of existing ones, and return their scope."""
    validated = rules.validate_rows(schedule, rules.SCHEDULE_RULES)
    incoming = projections.build_incoming_races(rules.filter_valid_rows(validated))
    existing = warehouse.races.read().select(*RACE_KEY, F.struct("*").alias("stored"))
    merged = incoming.join(existing, list(RACE_KEY), "left").selectExpr(
        *RACE_KEY,
        "race_name",
        *[
            f"if(stored IS NULL, {x}, stored.{x}) AS {x}"
            for x in ("circuit_name", "race_date")
        ],
        *[f"stored.{x}" for x in ("race_id", "country", "qualifying_date")],
    )
    scope, _ = run_concurrently(
        warehouse.spark,
        lambda: store_races(warehouse, merged, reserved_ids),
        lambda: warehouse.set_aside(
            schemas.REJECTED_SCHEDULE, rules.rejected(validated)
        ),
    )
    return scope


def upsert_drivers(warehouse: WarehouseWriter, entrants: DataFrame) -> None:
    """Insert new drivers and update existing ones to their latest team, even if it is null."""
    validated = rules.validate_rows(entrants, rules.ENTRANT_RULES)
    incoming = projections.with_created_at(
        projections.build_incoming_drivers(rules.filter_valid_rows(validated))
    )
    merged = keyed.upsert_dimension(
        warehouse.drivers.read(), incoming, ["driver_id"], ["team_id"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.drivers.update(merged),
        lambda: warehouse.set_aside(
            schemas.REJECTED_ENTRANTS, rules.rejected(validated)
        ),
    )


def enrich_drivers(warehouse: WarehouseWriter, details: DataFrame) -> EnrichmentCounts:
    """Overwrite existing drivers' name, nationality and birth date from a lookup; never insert."""
    existing = warehouse.drivers.read()
    validated = rules.validate_rows(details, rules.DETAIL_RULES)
    existing_ids = existing.selectExpr("driver_id", "true AS stored")
    counts_df = validated.join(existing_ids, "driver_id", "left").selectExpr(
        "count_if(reason IS NULL AND stored)",
        "count_if(reason IS NULL AND stored IS NULL)",
        "count(reason)",
    )
    counts = EnrichmentCounts(*counts_df.first())
    incoming = projections.project_driver_details(rules.filter_valid_rows(validated))
    enriched = keyed.update_matches(
        existing,
        incoming,
        ["driver_id"],
        ["driver_name", "nationality", "date_of_birth"],
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.drivers.update(enriched),
        lambda: warehouse.table(schemas.REJECTED_DETAILS).append_new(
            rules.rejected(validated)
        ),
    )
    log.info("driver details: %d matched, %d unmatched, %d rejected", *counts)
    return counts


def validate_results(
    warehouse: WarehouseWriter, entrants: DataFrame, results: DataFrame, scope: KeyScope
) -> DataFrame:
    """Validate each entrant's first result against the races in scope and the stored drivers."""
    return rules.validate_facts(
        projections.get_first_results(entrants, results),
        rules.with_event_year(scope.keys),
        warehouse.drivers.read(),
        code="abbreviation",
    )


def upsert_results(
    warehouse: WarehouseWriter, entrants: DataFrame, results: DataFrame, scope: KeyScope
) -> DataFrame:
    """Upsert results, updating only the position of existing ones. Return the valid input rows."""
    validated = stage(validate_results(warehouse, entrants, results, scope))
    incoming = with_race_keys(
        projections.project_results(rules.filter_valid_rows(validated)), scope
    )
    merged = keyed.upsert(
        warehouse.race_results.read(scope), incoming, DRIVE_KEY, ["final_position"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.race_results.update(merged, scope),
        lambda: warehouse.set_aside(
            schemas.REJECTED_RESULTS, rules.rejected(validated)
        ),
    )
    return incoming


def append_laps(
    warehouse: WarehouseWriter, laps: DataFrame, scope: KeyScope
) -> LapLoadResult:
    """Append the valid feed laps of the races in scope, leaving existing laps unchanged.

    The races' stints are marked as outdated before any lap is written.
    """
    table = warehouse.lap_times
    outdated_stints = warehouse.outdated_stints
    # An interrupted run may have written laps for these races without publishing the change.
    pending_races = outdated_stints.read(scope)
    validated = rules.validate_laps(
        laps, rules.with_event_year(scope.keys), warehouse.drivers.read()
    )
    races = rules.with_event_year(scope.keys.filter("is_first"))
    lap_bitmaps = join_races(
        rules.build_stored_lap_bitmaps(table.near(scope)), races, *EVENT_KEY
    )
    existing = lap_bitmaps.withColumnRenamed("driver_id", "driver_code")
    validated, _ = run_concurrently(
        warehouse.spark,
        lambda: stage(rules.filter_new_or_rejected_laps(validated, existing)),
        lambda: outdated_stints.append_new(scope.keys, scope),
    )
    rejected = rules.rejected(validated)

    def append_valid_laps() -> int:
        previous_max_id = table.append(
            with_race_keys(
                projections.project_laps(rules.filter_valid_rows(validated)), scope
            )
        )
        new_laps = table.near(scope).filter(F.col("lap_id") > previous_max_id)
        warehouse.announce_laps(keyed.union_all([pending_races, new_laps]))
        return previous_max_id

    last_lap_id, _ = run_concurrently(
        warehouse.spark,
        append_valid_laps,
        lambda: warehouse.set_aside(schemas.REJECTED_LAPS, rejected),
    )
    return LapLoadResult(last_lap_id, rejected)


def append_qualifying(warehouse: WarehouseWriter, qualifying: DataFrame) -> None:
    """Append one qualifying row for each race and driver that has none.

    Incoming ids are preserved unless they collide with an existing row's id.
    """
    table = warehouse.qualifying_results
    races = warehouse.races.read()
    validated = stage(
        rules.validate_qualifying(
            qualifying, races, warehouse.drivers.read()
        ).distinct()
    )
    incoming = (
        keyed.flag_matches(
            rules.filter_valid_rows(validated),
            table.read(),
            ["qualifying_id"],
            "id_taken",
        )
        .withColumn("qualifying_id", F.expr("if(id_taken, NULL, qualifying_id)"))
        .join(races.select("race_id", "season_id"), "race_id")
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.append_new(incoming),
        lambda: warehouse.table(schemas.REJECTED_QUALIFYING).append_new(
            rules.rejected(validated)
        ),
    )


def rebuild_stints(
    warehouse: WarehouseWriter,
    scope: KeyScope | None = None,
    lap_times: DataFrame | None = None,
) -> None:
    """Rebuild stints from laps for the races in ``scope``, or for all races by default.

    Laps are read from the warehouse unless ``lap_times`` is given, which must have ``season_id``.
    """
    group_keys = (*DRIVE_KEY, "season_id")
    if lap_times is None:
        lap_times = warehouse.lap_times.read(scope)
    stints = build_stints(unique_laps(lap_times, group_keys), group_keys)
    warehouse.stints.update(warehouse.stints.keep_identity(stints, scope), scope)
    warehouse.mark_stints_current(scope)

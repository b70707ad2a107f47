"""Read-only integrity and completeness checks for the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest.projections import project_laps
from stintlab.ingest.rules import with_event_year
from stintlab.operators.keyed import flag_matches, semi_join, union_all
from stintlab.operators.laps import HAS_DRIVE_KEY, lap_window, unique_laps
from stintlab.operators.skew import with_group_aggregates
from stintlab.operators.stints import build_stints
from stintlab.schemas import DRIVE_KEY, EVENT_KEY, LAP, RACE_KEY
from stintlab.session import stage
from stintlab.sources.tables import TableReader

# Allowed difference in seconds between a lap time and the sum of its three millisecond-rounded sectors.
SECTOR_TOLERANCE = "0.003"
# Absolute tolerance in seconds for comparing mean lap times.
MEAN_TOLERANCE = 1e-7


def audit_warehouse(tables: TableReader) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` per ``table_name`` and ``rule``.

    Checks for null IDs, orphaned foreign keys and duplicate natural keys.
    """
    fact_summaries = [
        _summarize_violations(
            spec.name, _count_fact_violations(tables.read(spec), spec.key, tables)
        )
        for spec in (
            schemas.QUALIFYING_RESULTS,
            schemas.RACE_RESULTS,
            schemas.LAP_TIMES,
        )
    ]
    driver_violations = flag_matches(
        tables.drivers, tables.teams, ["team_id"], "known"
    ).selectExpr(
        "1L AS checked", "bigint(team_id IS NOT NULL AND NOT known) AS unknown_team"
    )
    return union_all(
        [
            *fact_summaries,
            _summarize_violations(schemas.DRIVERS.name, driver_violations),
        ]
    )


def _count_fact_violations(
    facts: DataFrame, key_columns: Sequence[str], tables: TableReader
) -> DataFrame:
    """Count violations per race and driver, aggregating first to keep the dimension joins small."""
    drive_counts = (
        facts.groupBy(*key_columns)
        .count()
        .groupBy(*DRIVE_KEY)
        .agg(F.sum("count").alias("checked"), F.count("*").alias("keys"))
    )
    drive_counts = flag_matches(drive_counts, tables.races, ["race_id"], "race_known")
    drive_counts = flag_matches(
        drive_counts, tables.drivers, ["driver_id"], "driver_known"
    )
    return drive_counts.selectExpr(
        "checked",
        "if(race_id IS NULL, checked, 0) AS null_race",
        "if(driver_id IS NULL, checked, 0) AS null_driver",
        "if(race_id IS NOT NULL AND NOT race_known, checked, 0) AS unknown_race",
        "if(driver_id IS NOT NULL AND NOT driver_known, checked, 0) AS unknown_driver",
        f"if({HAS_DRIVE_KEY}, checked - keys, 0) AS repeated_key",
    )


def _summarize_violations(table_name: str, violation_counts: DataFrame) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in violation_counts.columns
    ]
    totals = violation_counts.selectExpr(f"'{table_name}' AS table_name", *sum_exprs)
    return totals.unpivot(["table_name", "checked"], None, "rule", "violations").select(
        "table_name", "rule", "checked", "violations"
    )


def audit_stints_races(tables: TableReader) -> DataFrame:
    """Count the ``violations`` in stored stints and races, per ``table_name``, ``rule`` and race.

    Expected stints are derived from the laps. A stored stint with no expected match is ``stale``;
    an expected stint with no stored match is ``missing``. The other rules are ``repeated_key``,
    ``unknown_race``, ``unknown_driver`` and ``unknown_season``. Returns no rows if all checks pass.
    """
    counts = {
        schemas.STINTS.name: _count_stint_violations(tables),
        schemas.RACES.name: _count_race_violations(tables),
    }
    return union_all(
        [_summarize_violations_by_race(name, df) for name, df in counts.items()]
    )


def _count_stint_violations(tables: TableReader) -> DataFrame:
    """Count violations per stint key, grouping identical stored rows to avoid joining duplicates."""
    key_columns = list(schemas.STINTS.key)
    stint_values = F.struct("start_lap", "end_lap", "tire_compound", "stint_length")
    expected = build_stints(unique_laps(tables.lap_times)).select(
        *key_columns,
        stint_values.alias("true_values"),
        F.col("avg_lap_time").alias("true_time"),
    )
    stored = tables.stored(schemas.STINTS).groupBy(
        *key_columns, stint_values.alias("values"), "avg_lap_time"
    )
    time_matches = f"avg_lap_time <=> true_time OR abs(avg_lap_time - true_time) <= {MEAN_TOLERANCE}"
    key_counts = (
        stored.count()
        .join(expected, key_columns, "full")
        .groupBy(*key_columns)
        .agg(
            F.expr("coalesce(sum(count), 0) AS held"),
            F.expr(
                f"sum(if(values <=> true_values AND ({time_matches}), count, 0)) AS agreeing"
            ),
            F.expr("bool_or(true_values IS NOT NULL) AS implied"),
        )
    )
    key_counts = flag_matches(key_counts, tables.races, ["race_id"], "race_known")
    return flag_matches(
        key_counts, tables.drivers, ["driver_id"], "driver_known"
    ).selectExpr(
        "race_id",
        "held - agreeing AS stale",
        "bigint(implied AND agreeing = 0) AS missing",
        "greatest(held - 1, 0) AS repeated_key",
        "if(race_known, 0, held) AS unknown_race",
        "if(driver_known, 0, held) AS unknown_driver",
    )


def _count_race_violations(tables: TableReader) -> DataFrame:
    races = with_group_aggregates(tables.races, RACE_KEY, first_id=F.min("race_id"))
    return flag_matches(
        races, tables.stored(schemas.SEASONS), ["season_id"], "known"
    ).selectExpr(
        "race_id",
        "bigint(NOT known) AS unknown_season",
        "bigint(race_id > first_id) AS repeated_key",
    )


def _summarize_violations_by_race(
    table_name: str, violation_counts: DataFrame
) -> DataFrame:
    violations = violation_counts.unpivot("race_id", None, "rule", "rows").filter(
        "rows > 0"
    )
    return violations.groupBy(
        F.lit(table_name).alias("table_name"), "rule", "race_id"
    ).agg(F.sum("rows").alias("violations"))


def reconcile_laps(
    feed_laps: DataFrame, races: DataFrame, lap_times: DataFrame
) -> DataFrame:
    """Return the laps that differ between the feed and the warehouse, for races present in both.

    The ``difference`` is ``only_feed`` for a partial load, ``only_stored``, or ``time_changed``
    for a correction that an append would skip. Only the first record of a lap on each side is
    compared. A single aggregation both deduplicates and matches the two sides.
    """
    common_races = semi_join(
        with_event_year(races), feed_laps.select(*EVENT_KEY).distinct(), EVENT_KEY
    )
    common_races = stage(common_races.select(*EVENT_KEY, "race_id"))
    stored = semi_join(lap_times, common_races, ["race_id"]).select(
        *LAP, "lap_id", "lap_time"
    )
    incoming = (
        project_laps(feed_laps)
        .join(common_races, list(EVENT_KEY))
        .select(*LAP, "seq", "lap_time")
    )
    paired = (
        union_all([stored, incoming])
        .filter("driver_id IS NOT NULL AND lap_number IS NOT NULL")
        .groupBy(*LAP)
        .agg(
            F.count("lap_id").alias("stored_copies"),
            F.count("seq").alias("feed_copies"),
            F.min_by("lap_time", "lap_id").alias("stored_time"),
            F.min_by("lap_time", "seq").alias("feed_time"),
        )
    )
    difference = """CASE WHEN stored_copies = 0 THEN 'only_feed'
                         WHEN feed_copies = 0 THEN 'only_stored'
                         WHEN stored_time IS DISTINCT FROM feed_time THEN 'time_changed' END"""
    compared = paired.selectExpr(
        *LAP, f"{difference} AS difference", "stored_time", "feed_time"
    )
    return compared.filter("difference IS NOT NULL")


def lap_coverage(lap_times: DataFrame) -> DataFrame:
    """Compute lap timing completeness metrics per race and driver.

    Lap numbers are expected to run from 1 to the driver's last lap; numbers below 1 are ignored.
    """
    gap = (
        F.col("lap_number").cast("long")
        - F.lag("lap_number", 1, 0).over(lap_window())
        - 1
    )
    sector_mismatch = (
        f"abs({' + '.join(schemas.SECTOR_COLUMNS)} - lap_time) > {SECTOR_TOLERANCE}"
    )
    return (
        unique_laps(lap_times.filter("lap_number >= 1"))
        .withColumn("gap", gap)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.max("lap_number").alias("last_lap"),
            F.sum("gap").alias("missing_laps"),
            F.max("gap").alias("longest_gap"),
            F.expr("count_if(lap_time IS NULL) AS untimed_laps"),
            F.expr("count_if(tire_compound IS NULL) AS no_compound_laps"),
            F.expr(f"count_if({sector_mismatch}) AS sector_mismatches"),
        )
    )

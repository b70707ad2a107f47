"""Validation of incoming rows against warehouse constraints that Parquet cannot enforce.

A rule set maps each rejection reason to a SQL predicate that is true for violating rows. A
rejected row gets the first matching reason. Predicates never raise on bad values, so invalid rows
never block valid ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.functions.conversions import whole_number
from stintlab.ingest.projections import project_laps, deduplicate_feed_laps
from stintlab.operators.keyed import first_per_key, flag_matches, union_all
from stintlab.operators.skew import (
    repartition_for_sort,
    split_hot_keys,
    with_group_aggregates,
)
from stintlab.schemas import (
    CODE_LENGTH,
    COMPOUND_LENGTH,
    DRIVE_KEY,
    EVENT_KEY,
    NAME_LENGTH,
    NATIONALITY_LENGTH,
)
from stintlab.session import run_concurrently, stage
from stintlab.sources.feed import Feed
from stintlab.sources.tables import TableReader

Rules = Mapping[str, str]

SCHEDULE_RULES = {
    "name_null": "event_name IS NULL",
    "name_long": f"length(event_name) > {NAME_LENGTH}",
    "location_long": f"length(location) > {NAME_LENGTH}",
}
CODE_RULES = {
    "code_null": "driver_code IS NULL",
    "code_long": f"length(driver_code) > {CODE_LENGTH}",
}
ENTRANT_RULES = {
    **CODE_RULES,
    "name_null": "full_name IS NULL",
    "name_long": f"length(full_name) > {NAME_LENGTH}",
    "team_long": f"length(team_name) > {NAME_LENGTH}",
}
DETAIL_RULES = {
    "name_null": "driver_name IS NULL",
    "name_long": f"length(driver_name) > {NAME_LENGTH}",
    "nationality_long": f"length(nationality) > {NATIONALITY_LENGTH}",
}
PARENT_RULES = {
    "unknown_race": "NOT _race_known",
    "unknown_driver": "NOT _driver_known",
}

# A reload truncates long text instead of rejecting it, so it has fewer rules than the full load.
RELOAD_ENTRANT_RULES = {
    **CODE_RULES,
    "name_null": "full_name IS NULL",
    "team_null": "team_name IS NULL",
}
RELOAD_LAP_RULES = {
    "missing_key": "driver_code IS NULL OR try_cast(lap_number AS int) IS NULL",
    **PARENT_RULES,
}
LAP_RULES = {
    **RELOAD_LAP_RULES,
    "long_compound": f"length(compound) > {COMPOUND_LENGTH}",
}

DUPLICATE_REASON = "duplicate"

# A bucket (``stretch``) spans 64 consecutive lap numbers per car, so its stored-lap bitmap fits a bigint.
# The round number comes first because sorting is only fast when the leading column is selective.
LAP_BUCKET_KEY = ("round_number", "year", "driver_code", "stretch")
_LAP_BUCKET_SQL = "shiftright(try_cast(lap_number AS int), 6) AS stretch"
_LAP_BITMASK_SQL = "shiftleft(1L, try_cast(lap_number AS int) & 63)"


def build_reason_columns(rules: Rules) -> list[Column]:
    """Build one column per rule, holding its reason if the row violates it and null otherwise."""
    return [
        F.expr(f"CASE WHEN {predicate} THEN '{reason}' END")
        for reason, predicate in rules.items()
    ]


def validate_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``reason`` column with the first violated rule, or null if the row is valid."""
    return df.withColumn("reason", F.coalesce(*build_reason_columns(rules)))


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the distinct rows that failed validation, with all columns including ``reason``."""
    return validated.filter("reason IS NOT NULL").distinct()


def reject_duplicates(
    validated: DataFrame, key_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Mark a valid row as a duplicate if a valid row with the same key has a lower ``order_column``."""
    min_valid_order = F.expr(f"min(CASE WHEN reason IS NULL THEN {order_column} END)")
    duplicate_reason = F.when(F.col(order_column) > F.col("_first"), DUPLICATE_REASON)
    with_min_order = with_group_aggregates(
        validated, key_columns, _first=min_valid_order
    )
    return with_min_order.withColumn(
        "reason", F.coalesce("reason", duplicate_reason)
    ).drop("_first")


def with_event_year(races: DataFrame) -> DataFrame:
    """Add ``year`` to races so they can be joined to feed events."""
    return races.withColumn("year", F.col("season_id"))


def stage_parent_keys(feed: Feed, tables: TableReader) -> tuple[DataFrame, DataFrame]:
    """Return the event and driver keys that will exist once the schedule and entrants are loaded.

    Both are staged so Spark knows whether they are small enough to broadcast when joined to laps.
    """
    incoming_events = filter_valid_rows(
        validate_rows(feed.schedule, SCHEDULE_RULES)
    ).select(*EVENT_KEY)
    incoming_drivers = filter_valid_rows(
        validate_rows(feed.entrants, ENTRANT_RULES)
    ).select("driver_code")
    events, drivers = run_concurrently(
        tables.spark,
        lambda: stage(
            with_event_year(tables.races)
            .select(*EVENT_KEY)
            .union(incoming_events)
            .distinct()
        ),
        lambda: stage(
            tables.drivers.select("driver_id").union(incoming_drivers).distinct()
        ),
    )
    return events, drivers


def validate_facts(
    facts: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    rules: Rules = PARENT_RULES,
    race_key: Sequence[str] = EVENT_KEY,
    code: str = "driver_code",
) -> DataFrame:
    """Apply :func:`validate_rows` with foreign key checks against ``races`` and ``drivers``."""
    driver_codes = drivers.select(F.col("driver_id").alias(code))
    flagged = flag_matches(facts, races, race_key, "_race_known")
    flagged = flag_matches(flagged, driver_codes, [code], "_driver_known")
    return validate_rows(flagged, rules).drop("_race_known", "_driver_known")


def validate_laps(laps: DataFrame, events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Validate feed laps for the full load. Does not check for duplicates."""
    return validate_facts(laps, events, drivers, LAP_RULES)


def accepted_laps(validated: DataFrame) -> DataFrame:
    """Return the first valid record of each lap, converted to warehouse types."""
    return deduplicate_feed_laps(project_laps(filter_valid_rows(validated)))


def reject_duplicate_laps(validated: DataFrame) -> DataFrame:
    """Mark a valid lap as a duplicate if an earlier valid lap has the same key."""
    keyed_laps = validated.withColumn("_lap", whole_number("lap_number"))
    return reject_duplicates(
        keyed_laps, [*EVENT_KEY, "driver_code", "_lap"], "seq"
    ).drop("_lap")


def rejected_laps(validated: DataFrame) -> DataFrame:
    """Return laps that failed validation or duplicate an earlier valid lap, with their ``reason``."""
    return rejected(reject_duplicate_laps(validated))


def build_stored_lap_bitmaps(lap_times: DataFrame) -> DataFrame:
    """Build a ``stored_laps`` bitmap per race, driver and lap bucket, with one bit per stored lap."""
    buckets = lap_times.groupBy(*DRIVE_KEY, F.expr(_LAP_BUCKET_SQL))
    return buckets.agg(F.expr(f"bit_or({_LAP_BITMASK_SQL}) AS stored_laps"))


def filter_new_or_rejected_laps(
    validated: DataFrame, stored_bitmaps: DataFrame
) -> DataFrame:
    """Return the :func:`rejected_laps` plus the first valid record of each lap not yet stored.

    ``stored_bitmaps`` comes from :func:`build_stored_lap_bitmaps`, keyed by ``LAP_BUCKET_KEY``. A
    single shuffle of the laps detects duplicate keys, exact duplicates and already stored laps.
    """
    valid_lap_number = F.when(F.isnull("reason"), whole_number("lap_number")).alias(
        "_lap"
    )
    keyed_laps = validated.select("*", F.expr(_LAP_BUCKET_SQL), valid_lap_number)
    lap_key = [*LAP_BUCKET_KEY, "_lap"]
    non_skewed, skewed = split_hot_keys(keyed_laps, LAP_BUCKET_KEY)
    running_window = (
        Window.partitionBy(*lap_key)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicate_reason = F.when(
        F.col("seq") > F.min("seq").over(running_window), DUPLICATE_REASON
    )
    dedup_columns = {
        "reason": F.coalesce("reason", duplicate_reason),
        "_place": F.row_number().over(running_window),
    }
    ranked = repartition_for_sort(
        non_skewed.repartition(*LAP_BUCKET_KEY), LAP_BUCKET_KEY
    ).withColumns(dedup_columns)
    laps = ranked.filter("reason IS NOT NULL OR _place = 1")
    new_or_rejected = (
        f"reason IS NOT NULL OR (coalesce(stored_laps, 0) & {_LAP_BITMASK_SQL}) = 0"
    )

    def exclude_stored(df: DataFrame) -> DataFrame:
        return (
            df.join(stored_bitmaps, list(LAP_BUCKET_KEY), "left")
            .filter(new_or_rejected)
            .select(*validated.columns)
        )

    if skewed is None:
        return exclude_stored(laps)
    skewed_accepted = first_per_key(skewed.filter("reason IS NULL"), lap_key, "seq")
    skewed_rejected = rejected_laps(skewed.select(*validated.columns))
    return union_all(
        [exclude_stored(laps), exclude_stored(skewed_accepted), skewed_rejected]
    )


def validate_qualifying(
    qualifying: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Validate qualifying rows, accepting the valid row with the lowest ID per race and driver."""
    validated = validate_facts(
        qualifying, races, drivers, race_key=["race_id"], code="driver_id"
    )
    return reject_duplicates(validated, DRIVE_KEY, "qualifying_id")

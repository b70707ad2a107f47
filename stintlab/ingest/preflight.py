"""Pre-load validation of a feed. These checks do not modify warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest import rules
from stintlab.operators.keyed import sum_by_key, flag_matches, union_all
from stintlab.operators.skew import with_group_aggregates
from stintlab.operators.stints import mark_stint_starts
from stintlab.schemas import CAR_KEY, EVENT_KEY
from stintlab.session import publish, run_concurrently
from stintlab.sources.feed import Feed, lap_control_totals, read_feed
from stintlab.sources.table import open_for_writing
from stintlab.sources.tables import TableReader

_UNKNOWN_RACE_RULE = {"unknown_race": rules.PARENT_RULES["unknown_race"]}
_RESULT_RULES = {
    **_UNKNOWN_RACE_RULE,
    "unknown_driver": "abbreviation IS NOT NULL AND NOT _driver_known",
    "points_range": "NOT isnan(points) AND abs(points) >= 999.995D",
}


def _find_violations(
    feed_name: str, df: DataFrame, checks: rules.Rules, driver_column: str | None = None
) -> DataFrame:
    key_columns = [*EVENT_KEY, driver_column] if driver_column else list(EVENT_KEY)
    checks = {
        **checks,
        "repeated_key": f"seq > _first AND {key_columns[-1]} IS NOT NULL",
    }
    violated_rules = F.array_compact(F.array(*rules.build_reason_columns(checks)))
    return with_group_aggregates(df, key_columns, _first=F.min("seq")).select(
        F.lit(feed_name).alias("feed"), "seq", F.explode(violated_rules).alias("rule")
    )


def check_constraints(feed: Feed, tables: TableReader, output_dir: str) -> DataFrame:
    """List every ``rule`` violated by schedule, entrant and result rows, by feed and ``seq``.

    Writes the result to ``constraint_violations`` in ``output_dir``. Foreign keys may match any
    warehouse or feed row, even an invalid one, so a parent's violations are reported only once,
    on the parent row.
    """
    events = (
        rules.with_event_year(tables.races)
        .select(*EVENT_KEY)
        .union(feed.schedule.select(*EVENT_KEY))
    )
    driver_codes = tables.drivers.selectExpr("driver_id AS abbreviation").union(
        feed.entrants.select("driver_code")
    )
    entrants = flag_matches(feed.entrants, events, EVENT_KEY, "_race_known")
    results = flag_matches(feed.results, events, EVENT_KEY, "_race_known")
    results = flag_matches(results, driver_codes, ["abbreviation"], "_driver_known")
    violations = [
        _find_violations("schedule", feed.schedule, rules.SCHEDULE_RULES),
        _find_violations(
            "entrants",
            entrants,
            {**rules.ENTRANT_RULES, **_UNKNOWN_RACE_RULE},
            "driver_code",
        ),
        _find_violations("results", results, _RESULT_RULES, "abbreviation"),
    ]
    return publish(
        union_all(violations).distinct(), output_dir, "constraint_violations"
    )


def split_laps(
    feed: Feed, tables: TableReader, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each distinct feed lap to ``accepted_laps`` or ``rejected_laps``, and return both."""
    spark = tables.spark
    validated = rules.validate_laps(feed.laps, *rules.stage_parent_keys(feed, tables))
    accepted_table = open_for_writing(spark, output_dir, schemas.ACCEPTED_LAPS)
    rejected_table = open_for_writing(spark, output_dir, schemas.REJECTED_LAPS)
    run_concurrently(
        spark,
        lambda: accepted_table.update(rules.accepted_laps(validated)),
        lambda: rejected_table.update(rules.rejected_laps(validated)),
    )
    return accepted_table.read(), rejected_table.read()


def load_summary(feed: Feed, tables: TableReader) -> DataFrame:
    """Count the ``drivers``, accepted ``laps``, ``rejected`` laps and ``stints`` per event.

    Counts cover the feed only; laps already in the warehouse do not affect them.
    """
    validated = rules.validate_laps(feed.laps, *rules.stage_parent_keys(feed, tables))
    laps = mark_stint_starts(rules.accepted_laps(validated), CAR_KEY)
    entrants = rules.validate_rows(feed.entrants, rules.ENTRANT_RULES)
    event_counts = [
        feed.schedule.select(*EVENT_KEY),
        entrants.groupBy(*EVENT_KEY).agg(
            F.expr("count(DISTINCT if(reason IS NULL, driver_code, NULL)) AS drivers")
        ),
        laps.groupBy(*EVENT_KEY).agg(
            F.count("*").alias("laps"), F.count("started_by").alias("stints")
        ),
        feed.laps.groupBy(*EVENT_KEY).agg(F.count_distinct("seq").alias("delivered")),
    ]
    return sum_by_key(EVENT_KEY, event_counts).selectExpr(
        *EVENT_KEY, "drivers", "laps", "delivered - laps AS rejected", "stints"
    )


def check_feed(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run all preflight checks on a feed, write the results and return the :func:`load_summary`."""
    malformed_table = open_for_writing(spark, output_dir, schemas.MALFORMED_RECORDS)
    feed = read_feed(spark, feed_dir, file_format, malformed_table)
    tables = TableReader(spark, warehouse_dir)
    check_constraints(feed, tables, output_dir)
    split_laps(feed, tables, output_dir)
    publish(
        lap_control_totals(feed.laps, malformed_table.read()),
        output_dir,
        "lap_control_totals",
    )
    return load_summary(feed, tables)

"""Queries that read, transform and validate the timing feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stintlab.ingest import preflight, projections
from stintlab.plans.defaults import EVENT_NAME, SEASON
from stintlab.schemas import EVENT_KEY
from stintlab.session import create_scratch_dir
from stintlab.sources import feed
from stintlab.sources.feed import CONVENTIONAL, read_feed
from stintlab.sources.tables import TableReader


def read_session(
    spark: SparkSession, folder: str, year: int = SEASON, event: str = EVENT_NAME
) -> DataFrame:
    """Count the feed's entrants, results and laps for events matching the given name."""
    return feed.summarize_session(feed.read_session(spark, folder, year, event)).drop(
        "year"
    )


def conventional_events(
    spark: SparkSession, folder: str, formats: Sequence[str] = (CONVENTIONAL,)
) -> DataFrame:
    """List the conventional events that each season load processes, in schedule order."""
    return feed.list_events(read_feed(spark, folder).schedule, formats)


def project_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full-load projection to feed laps, keeping sector times and raw compound names."""
    return projections.project_laps(read_feed(spark, folder).laps.distinct())


def project_laps_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the reload projection to feed laps, normalizing compound names and keeping zeros."""
    return projections.project_laps_simple(read_feed(spark, folder).laps).distinct()


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join each entrant to their first result and cast to warehouse types."""
    raw_feed = read_feed(spark, folder)
    first_results = projections.get_first_results(raw_feed.entrants, raw_feed.results)
    return projections.project_results(first_results).drop("seq")


def quarantine_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Split feed laps into accepted and rejected rows and return the rejection reasons."""
    output_dir = create_scratch_dir(spark, "laps")
    _, rejected = preflight.split_laps(
        read_feed(spark, folder), TableReader(spark, folder), output_dir
    )
    return rejected.select("seq", *EVENT_KEY, "driver_code", "reason")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """List warehouse constraint violations in the feed's schedule, entrant and result rows."""
    output_dir = create_scratch_dir(spark, "constraints")
    return preflight.check_constraints(
        read_feed(spark, folder), TableReader(spark, folder), output_dir
    )


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drivers, laps, rejected laps and stints that the feed yields for each event."""
    return preflight.load_summary(read_feed(spark, folder), TableReader(spark, folder))

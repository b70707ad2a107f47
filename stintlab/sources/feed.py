"""The timing feed: scheduled events with their entrants, results and laps.

Every row has a sequence number, ``seq``. Rows with the same ``seq`` are duplicates, and a
correction repeats a natural key with a higher ``seq``.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files, schemas
from stintlab.operators.keyed import distinct_keys, semi_join, union_all
from stintlab.operators.ordering import number_rows
from stintlab.schemas import EVENT_KEY, TableSpec
from stintlab.session import enable_skew_join_optimization
from stintlab.sources.landing import read_landing_files
from stintlab.sources.table import Table

# Values of the schedule's ``event_format`` column.
CONVENTIONAL = "conventional"
TESTING = "testing"


class Feed:
    """The four datasets of a feed, each loaded lazily by ``reader`` on first access."""

    def __init__(self, reader: Callable[[TableSpec], DataFrame]) -> None:
        self._read = reader

    @cached_property
    def schedule(self) -> DataFrame:
        """Schedule records; an event may have more than one."""
        return self._read(schemas.RAW_SCHEDULE)

    @cached_property
    def entrants(self) -> DataFrame:
        """The cars entered in each event."""
        return self._read(schemas.RAW_ENTRANTS)

    @cached_property
    def results(self) -> DataFrame:
        """Each car's result, including later corrections."""
        return self._read(schemas.RAW_RESULTS)

    @cached_property
    def laps(self) -> DataFrame:
        """Lap records, in arrival order."""
        return self._read(schemas.RAW_LAPS)

    def of_year(self, year: int) -> Feed:
        """Filter all four datasets to one year."""
        return Feed(lambda spec: self._read(spec).filter(F.col("year") == year))

    def of_events(self, events: DataFrame, range_filter: Column | None = None) -> Feed:
        """Filter all four datasets to the (year, round number) keys in ``events``.

        Scans use ``range_filter`` for file skipping; it defaults to the round range of ``events``.
        """
        if range_filter is None:
            min_round, max_round = events.agg(
                F.min("round_number"), F.max("round_number")
            ).first()
            range_filter = F.col("round_number").between(
                F.lit(min_round), F.lit(max_round)
            )
        return Feed(
            lambda spec: semi_join(
                self._read(spec).filter(range_filter), events, EVENT_KEY
            )
        )

    def events(self, condition: Column) -> DataFrame:
        """Return the distinct keys of events with a schedule row matching ``condition``."""
        return distinct_keys(self.schedule.filter(condition), EVENT_KEY)


def read_feed(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    quarantine: Table | None = None,
    year: int | None = None,
) -> Feed:
    """Open the feed whose datasets are stored in ``folder`` as ``raw_<name>.<file_format>``.

    Malformed CSV and JSON records are dropped, and appended to ``quarantine`` if one is given.
    If ``year`` is given, rows from other years are filtered out on read.
    """
    enable_skew_join_optimization(spark)
    # A load reads its datasets from several threads, but a table allows one writer at a time.
    quarantine_lock = threading.Lock()

    @cache
    def read_dataset(spec: TableSpec) -> DataFrame:
        path = files.join(folder, f"{spec.name}.{file_format}")
        valid_df, malformed_df = read_landing_files(
            spark, path, spec, file_format, year
        )
        if quarantine is not None and file_format != "parquet":
            with quarantine_lock:
                quarantine.append_new(malformed_df)
        return valid_df

    return Feed(read_dataset)


def matches_event_name(event_name: str) -> Column:
    """Return a predicate matching schedule rows by full event name or location, ignoring case."""
    normalized_name = F.lower(F.lit(event_name))
    return (F.lower("event_name") == normalized_name) | (
        F.lower("location") == normalized_name
    )


def has_format(formats: Sequence[str] | None) -> Column:
    """Return a predicate matching schedule rows in ``formats``; None matches all but testing."""
    event_format = F.col("event_format")
    return (
        ~event_format.eqNullSafe(TESTING)
        if formats is None
        else event_format.isin(*formats)
    )


def read_session(
    spark: SparkSession,
    folder: str,
    year: int,
    event_name: str | None = None,
    file_format: str = "parquet",
) -> Feed:
    """Open the feed for ``year``, optionally filtered to the events matching ``event_name``."""
    feed = read_feed(spark, folder, file_format, year=year)
    return (
        feed
        if event_name is None
        else feed.of_events(feed.events(matches_event_name(event_name)))
    )


def summarize_session(feed: Feed) -> DataFrame:
    """Return row counts, driver counts and ``seq`` ranges per event and dataset, even if empty."""
    datasets = {
        "entrants": (feed.entrants, "driver_code"),
        "results": (feed.results, "abbreviation"),
        "laps": (feed.laps, "driver_code"),
    }
    # Add placeholder rows so that every scheduled event has a group for each dataset, even if empty.
    placeholders = feed.schedule.select(
        *EVENT_KEY, F.explode(F.lit(list(datasets))).alias("feed")
    )
    tagged_dfs = [
        df.selectExpr(*EVENT_KEY, f"'{name}' AS feed", f"{code_column} AS code", "seq")
        for name, (df, code_column) in datasets.items()
    ]
    combined_df = union_all([placeholders, *tagged_dfs])
    return combined_df.groupBy(*EVENT_KEY, "feed").agg(
        F.count("seq").alias("row_count"),
        F.count_distinct("code").alias("drivers"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def lap_control_totals(laps: DataFrame, malformed_df: DataFrame) -> DataFrame:
    """Compute per-event control totals for reconciling received laps with the source."""
    malformed_laps = malformed_df.filter(F.col("feed") == schemas.RAW_LAPS.name)
    records = union_all([laps, malformed_laps.select(*EVENT_KEY, "raw_text")])
    agg_exprs = [
        "count(raw_text) AS malformed",
        "count(seq) AS row_count",
        "try_cast(sum(CAST(lap_time AS decimal(19,0))) AS bigint) AS total_micros",
        "count_if(isnan(position)) AS nan_positions",
        "count(seq) - count(position) AS null_positions",
        "count(seq) - count(compound) AS null_compounds",
        "coalesce(sum(length(compound)), 0) AS compound_chars",
    ]
    return records.groupBy(*EVENT_KEY).agg(*map(F.expr, agg_exprs))


def list_events(
    schedule: DataFrame, formats: Sequence[str] | None = (CONVENTIONAL,)
) -> DataFrame:
    """List each year's events in the given formats, numbered by first appearance in the schedule.

    The event name comes from the latest schedule record in one of those formats.
    """
    events = (
        schedule.filter(has_format(formats))
        .groupBy(*EVENT_KEY)
        .agg(
            F.max_by("event_name", "seq").alias("event_name"),
            F.min("seq").alias("first_seq"),
        )
    )
    numbered_events = number_rows(events, ["first_seq"], "list_order", within=["year"])
    return numbered_events.selectExpr(
        *EVENT_KEY, "event_name", "int(list_order) AS list_order"
    )

"""Streaming jobs over the timing feed.

Each ``start_*`` function takes streams with the feed schema, maintains its tables in ``folder``,
and returns the running query. See :func:`stintlab.streaming.refresh.start_incremental_refresh`
for ``interval`` and restart semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlab import schemas
from stintlab.analysis import advice
from stintlab.ingest import rules
from stintlab.ingest.projections import (
    project_laps,
    project_results,
    deduplicate_feed_laps,
)
from stintlab.operators.keyed import union_all
from stintlab.operators.stints import build_stints
from stintlab.schemas import (
    ACCEPTED_LAPS,
    BIGINT,
    CAR_KEY,
    DOUBLE,
    EVENT_KEY,
    INT,
    POINTS,
    SECONDS,
    STRING,
    event_table_spec,
)
from stintlab.session import cached, run_concurrently, stage
from stintlab.sources.feed import Feed
from stintlab.sources.table import open_for_writing
from stintlab.sources.tables import TableReader
from stintlab.streaming.refresh import AffectedKeys, start_incremental_refresh

_CAR = {"year": INT, "round_number": BIGINT, "driver_id": STRING}

# The lap columns that the stints and timing board jobs keep in their input logs.
_CAR_LAPS = event_table_spec(
    "car_laps",
    ACCEPTED_LAPS.key,
    **_CAR,
    lap_number=INT,
    seq=BIGINT,
    lap_time=SECONDS,
    position=INT,
    tire_compound=STRING,
)
LIVE_STINTS = event_table_spec(
    "live_stints",
    (*CAR_KEY, "stint_number"),
    **_CAR,
    stint_number=INT,
    start_lap=INT,
    end_lap=INT,
    tire_compound=STRING,
    stint_length=INT,
    avg_lap_time=DOUBLE,
).live()
TIMING_BOARD = event_table_spec(
    "timing_board",
    CAR_KEY,
    **_CAR,
    laps=BIGINT,
    best_time=SECONDS,
    last_lap=INT,
    last_time=SECONDS,
    tire_compound=STRING,
    position=INT,
    revision=BIGINT,
).live()
_RESULT = event_table_spec(
    "result", CAR_KEY, **_CAR, final_position=INT, points=POINTS, status=STRING
)
LIVE_RESULTS = _RESULT.extended("live_results", deliveries=BIGINT).live()
STRATEGY_ADVICE = event_table_spec(
    "strategy_advice",
    (*CAR_KEY, "revision"),
    **_CAR,
    revision=BIGINT,
    status=STRING,
    last_lap=INT,
    laps_behind=INT,
    race_laps=INT,
    distance_source=STRING,
    conditions=STRING,
    tire_compound=STRING,
    tire_life=INT,
    next_pit_lap=INT,
    stops=INT,
    plan=STRING,
    remaining_time=DOUBLE,
).live()
ADVICE_HISTORY = STRATEGY_ADVICE.extended("advice_history")


def start_lap_ingest(
    laps: DataFrame,
    folder: str,
    feed: Feed,
    tables: TableReader,
    interval: str | None = None,
) -> StreamingQuery:
    """Write valid, converted laps to ``accepted_laps`` and all others to ``rejected_laps``.

    Laps are validated against a startup snapshot of the races and drivers in ``tables`` and
    ``feed``. If an earlier delivery of a lap arrives late, it replaces the accepted one, which is
    then quarantined.
    """
    spark = laps.sparkSession
    accepted = open_for_writing(spark, folder, ACCEPTED_LAPS.live())
    quarantine = open_for_writing(spark, folder, schemas.REJECTED_LAPS.live())
    events, drivers = rules.stage_parent_keys(feed, tables)

    def refresh(affected: AffectedKeys) -> None:
        validated = rules.validate_laps(affected.rows, events, drivers)
        run_concurrently(
            spark,
            lambda: accepted.update(rules.accepted_laps(validated), affected.scope),
            lambda: quarantine.update(rules.rejected_laps(validated), affected.scope),
        )

    return start_incremental_refresh(
        laps,
        folder,
        ACCEPTED_LAPS.name,
        schemas.RAW_LAPS,
        EVENT_KEY,
        refresh,
        interval=interval,
    )


def _to_car_laps(laps: DataFrame) -> DataFrame:
    keyed_laps = project_laps(laps).filter(
        "driver_id IS NOT NULL AND lap_number IS NOT NULL"
    )
    return keyed_laps.select(*_CAR_LAPS.schema.names)


def start_stints(
    laps: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each car's stints in ``live_stints``; a late lap may split and renumber them."""
    table = open_for_writing(laps.sparkSession, folder, LIVE_STINTS)

    def refresh(affected: AffectedKeys) -> None:
        stints = affected.summed_up(
            lambda df: build_stints(deduplicate_feed_laps(df), CAR_KEY)
        )
        table.update(stints, affected.scope)

    return start_incremental_refresh(
        _to_car_laps(laps),
        folder,
        LIVE_STINTS.name,
        _CAR_LAPS,
        CAR_KEY,
        refresh,
        interval=interval,
    )


def timing_board(laps: DataFrame) -> DataFrame:
    """Aggregate deduplicated feed laps per car: lap count, best time and latest lap."""
    return laps.groupBy(*CAR_KEY).agg(
        F.count("*").alias("laps"),
        F.expr("min(if(lap_time > 0, lap_time, NULL)) AS best_time"),
        F.max("lap_number").alias("last_lap"),
        F.max_by("lap_time", "lap_number").alias("last_time"),
        F.max_by("tire_compound", "lap_number").alias("tire_compound"),
        F.max_by("position", "lap_number").alias("position"),
    )


def start_timing_board(
    laps: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per car in ``timing_board``.

    Each batch upserts the affected cars with a higher ``revision``, so that a display can fetch
    only the rows that changed since its last poll.
    """
    table = open_for_writing(laps.sparkSession, folder, TIMING_BOARD)

    def refresh(affected: AffectedKeys) -> None:
        board = affected.summed_up(lambda df: timing_board(deduplicate_feed_laps(df)))
        table.update(affected.revised(board), affected.scope)

    return start_incremental_refresh(
        _to_car_laps(laps),
        folder,
        TIMING_BOARD.name,
        _CAR_LAPS,
        CAR_KEY,
        refresh,
        interval=interval,
    )


def start_results_ingest(
    entrants: DataFrame, results: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Join entrants and results into ``live_results``, regardless of which arrives first.

    Points and status come from a car's first result, and the position from its latest correction.
    The streams are joined by grouping their union, in which entrant rows have a null ``seq``.
    """
    table = open_for_writing(results.sparkSession, folder, LIVE_RESULTS)
    entries = entrants.select(*EVENT_KEY, F.col("driver_code").alias("driver_id"))
    stream = union_all([project_results(results), entries]).filter(
        "driver_id IS NOT NULL"
    )

    def refresh(affected: AffectedKeys) -> None:
        car_results = affected.rows.groupBy(*CAR_KEY).agg(
            F.expr("bool_or(seq IS NULL) AS entered"),
            F.max_by("final_position", "seq").alias("final_position"),
            F.min_by("points", "seq").alias("points"),
            F.min_by("status", "seq").alias("status"),
            F.count_distinct("seq").alias("deliveries"),
        )
        table.update(car_results.filter("entered AND deliveries > 0"), affected.scope)

    input_spec = _RESULT.extended("result_arrivals", seq=BIGINT)
    return start_incremental_refresh(
        stream,
        folder,
        LIVE_RESULTS.name,
        input_spec,
        CAR_KEY,
        refresh,
        interval=interval,
    )


def start_strategy_advice(
    laps: DataFrame,
    folder: str,
    schedule: DataFrame,
    tables: TableReader,
    distances: DataFrame | None = None,
    settings: advice.AdviceSettings = advice.AdviceSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Recompute the pit advice for every race affected by a batch.

    ``strategy_advice`` holds the current row for each car, and each ``revision`` is appended to
    ``advice_history``. ``distances`` holds announced race distances in the ``raw_distances`` schema.
    """
    advice_table = open_for_writing(laps.sparkSession, folder, STRATEGY_ADVICE)
    history_table = open_for_writing(laps.sparkSession, folder, ADVICE_HISTORY)
    events = stage(advice.build_event_metadata(schedule, distances))
    historical_stats = advice.compute_historical_stats(tables.lap_times, tables.races)

    def refresh(affected: AffectedKeys) -> None:
        with (
            cached(
                advice.prepare_feed_laps(affected.rows).drop("seq", "position")
            ) as race_laps,
            cached(advice.build_race_state(race_laps, settings)) as race_state,
        ):
            plans = advice.recommend_pit_plans(
                race_laps, events, historical_stats, settings, race_state
            )
            advice_table.update(affected.revised(plans), affected.scope)
        history_table.append_new(advice_table.read(affected.scope), affected.scope)

    stream = laps.drop(*schemas.SECTOR_COLUMNS)
    return start_incremental_refresh(
        stream,
        folder,
        STRATEGY_ADVICE.name,
        schemas.RAW_LAPS,
        EVENT_KEY,
        refresh,
        interval=interval,
    )

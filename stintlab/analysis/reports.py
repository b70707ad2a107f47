"""Race strategy reports.

Reports group by name, as their consumers do, so drivers with the same name are merged, as is the
same race across seasons. Laps are pre-aggregated by race and driver before names are joined. Each
``*_order`` function returns a report's full sort order, with names as tiebreakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.functions.timing import mean_seconds, millis
from stintlab.operators.laps import (
    HAS_DRIVE_KEY,
    POSITION_COLUMNS,
    position_moves,
    with_position_gain,
)
from stintlab.operators.lookups import join_drivers, join_races, join_teams
from stintlab.operators.ordering import Order, top_k
from stintlab.schemas import DRIVE_KEY
from stintlab.session import stage

NAME_COLUMNS = ("race_name", "driver_name")

# Row limit for the race/driver reports, and the minimum number of gains to report a mean gain.
TOP_PAIRS = 20
MIN_PAIR_GAINS = 2


def shortest_stints_order() -> Order:
    """Order by mean stint length, ascending."""
    return ["avg_stint_length", *NAME_COLUMNS, F.asc_nulls_last("tire_compound")]


def undercut_effectiveness_order() -> Order:
    """Order by mean positions gained, descending."""
    return [F.desc("avg_positions_gained"), *NAME_COLUMNS]


def qualifying_vs_race_order() -> Order:
    """Order by mean positions gained, descending, with nulls (no grid position) first."""
    return [F.desc_nulls_first("avg_positions_gained"), "driver_name", "team_name"]


def compound_performance_order() -> Order:
    """Order by mean lap time, ascending."""
    return ["avg_lap_time", "tire_compound"]


def position_changes_order() -> Order:
    """Order by number of position changes, descending."""
    return [F.desc("position_changes"), *NAME_COLUMNS]


def _with_race_and_driver_names(
    facts: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    return join_drivers(join_races(facts, races, "race_name"), drivers)


def _gain_aggregates(gain_sql: str = "positions_gained") -> list[Column]:
    """Return aggregates for the number of rows with a gain and the total positions gained."""
    return [
        F.expr(f"count_if({gain_sql} > 0) AS gains"),
        F.expr(f"sum(greatest({gain_sql}, 0)) AS places"),
    ]


def _change_aggregates(gain_sql: str = "positions_gained") -> list[Column]:
    """Return aggregates for the number of rows with a position change and their fastest lap."""
    fastest_lap_sql = f"min(if({gain_sql} != 0, lap_time, NULL)) AS fastest_lap"
    return [F.expr(f"count_if({gain_sql} != 0) AS changes"), F.expr(fastest_lap_sql)]


def _rank_gains(
    driver_race_stats: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    min_gains: int,
    k: int | None,
) -> DataFrame:
    summary = (
        _with_race_and_driver_names(
            driver_race_stats.filter("gains > 0"), races, drivers
        )
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.sum("gains").alias("pit_stops_analyzed"),
            F.expr("sum(places) / sum(gains) AS avg_positions_gained"),
        )
        .filter(F.col("pit_stops_analyzed") >= min_gains)
    )
    return top_k(summary, undercut_effectiveness_order(), k)


def _rank_changes(
    driver_race_stats: DataFrame, races: DataFrame, drivers: DataFrame, k: int | None
) -> DataFrame:
    summary = (
        _with_race_and_driver_names(
            driver_race_stats.filter("changes > 0"), races, drivers
        )
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.sum("changes").alias("position_changes"),
            F.min("fastest_lap").alias("fastest_lap"),
        )
    )
    return top_k(summary, position_changes_order(), k)


def shortest_stints(
    stints: DataFrame, races: DataFrame, drivers: DataFrame, k: int | None = 10
) -> DataFrame:
    """Return the ``k`` race/driver/compound groups with the shortest mean stint length."""
    summary = (
        _with_race_and_driver_names(stints, races, drivers)
        .groupBy(*NAME_COLUMNS, "tire_compound")
        .agg(
            F.count("*").alias("stint_count"),
            F.avg("stint_length").alias("avg_stint_length"),
        )
    )
    return top_k(summary, shortest_stints_order(), k)


def tire_strategies(
    stints: DataFrame, races: DataFrame, drivers: DataFrame, k: int | None = 20
) -> DataFrame:
    """Return :func:`shortest_stints` for export, with a larger default ``k`` and no stint count."""
    return shortest_stints(stints, races, drivers, k).drop("stint_count")


def undercut_effectiveness(
    lap_times: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    min_gains: int = MIN_PAIR_GAINS,
    k: int | None = TOP_PAIRS,
) -> DataFrame:
    """Return the top ``k`` race/driver pairs by mean positions gained on laps with a gain.

    Only timed laps are compared. Despite the column names, any gain counts, whether or not it
    followed a pit stop. See :func:`stintlab.analysis.battles.undercut_duels` for actual undercuts.
    """
    timed_laps = lap_times.filter(f"{HAS_DRIVE_KEY} AND lap_time IS NOT NULL")
    driver_race_stats = (
        position_moves(timed_laps).groupBy(*DRIVE_KEY).agg(*_gain_aggregates())
    )
    return _rank_gains(driver_race_stats, races, drivers, min_gains, k)


def undercut_masters(
    lap_times: DataFrame, drivers: DataFrame, min_gains: int = 6, k: int | None = 10
) -> DataFrame:
    """Return the top ``k`` drivers by mean positions gained on laps with a gain, across all races.

    Untimed laps are included. A driver's laps with a null ``race_id`` are treated as one race.
    """
    moves = position_moves(lap_times.filter("driver_id IS NOT NULL"))
    driver_stats = (
        moves.groupBy("driver_id").agg(*_gain_aggregates()).filter("gains > 0")
    )
    summary = (
        join_drivers(driver_stats, drivers)
        .groupBy("driver_name")
        .agg(F.sum("gains").alias("gains"), F.sum("places").alias("places"))
        .filter(F.col("gains") >= min_gains)
        .selectExpr("driver_name", "places / gains AS avg_positions_gained")
    )
    return top_k(summary, [F.desc("avg_positions_gained"), "driver_name"], k)


def join_grid_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Compute race/driver totals over qualifying rows joined to results with a final position.

    Duplicate keys multiply the number of pairs. Each side is pre-aggregated and the totals are
    multiplied, which avoids materializing the many-to-many join.
    """
    grid_totals = qualifying.groupBy(*DRIVE_KEY).agg(
        F.count("*").cast("double").alias("entries"),
        F.count("grid_position").cast("double").alias("slots"),
        F.sum("grid_position").cast("double").alias("slot_sum"),
    )
    finish_totals = (
        results.filter("final_position IS NOT NULL")
        .groupBy(*DRIVE_KEY)
        .agg(F.count("*").alias("finishes"), F.sum("final_position").alias("place_sum"))
    )
    return grid_totals.join(finish_totals, list(DRIVE_KEY)).selectExpr(
        *DRIVE_KEY,
        "entries * finishes AS pairs",
        "slots * finishes AS pairs_with_grid",
        "slot_sum * finishes AS grid_total",
        "place_sum * entries AS finish_total",
        "slot_sum * finishes - place_sum * slots AS gain_total",
    )


def qualifying_vs_race(
    qualifying: DataFrame,
    results: DataFrame,
    drivers: DataFrame,
    teams: DataFrame,
    min_races: int = 5,
) -> DataFrame:
    """Compare mean grid position with mean finishing position, by driver and current team."""
    pair_totals = join_grid_finish(qualifying, results)
    sum_exprs = [
        F.sum(name).alias(name) for name in pair_totals.columns if name not in DRIVE_KEY
    ]
    driver_totals = pair_totals.groupBy("driver_id").agg(*sum_exprs)
    return (
        join_teams(join_drivers(driver_totals, drivers, "team_id"), teams)
        .groupBy("driver_name", "team_name")
        .agg(*sum_exprs)
        .filter(F.col("pairs") >= min_races)
        .selectExpr(
            "driver_name",
            "team_name",
            "try_divide(grid_total, pairs_with_grid) AS avg_qualifying",
            "finish_total / pairs AS avg_race_finish",
            "try_divide(gain_total, pairs_with_grid) AS avg_positions_gained",
        )
        .orderBy(*qualifying_vs_race_order())
    )


def compound_performance(lap_times: DataFrame) -> DataFrame:
    """Compute the lap time count, mean and sample standard deviation per raw compound value."""
    return (
        lap_times.filter("lap_time IS NOT NULL AND tire_compound IS NOT NULL")
        .groupBy("tire_compound")
        .agg(
            F.count("*").alias("lap_count"),
            mean_seconds("lap_time").alias("avg_lap_time"),
            (F.stddev_samp(millis("lap_time")) / 1000).alias("lap_time_consistency"),
        )
        .orderBy(*compound_performance_order())
    )


def position_changes(
    lap_times: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    k: int | None = TOP_PAIRS,
) -> DataFrame:
    """Return the top ``k`` race/driver pairs by number of position changes (gains or losses).

    ``fastest_lap`` considers only laps with a position change.
    """
    driver_race_stats = (
        position_moves(lap_times.filter(HAS_DRIVE_KEY))
        .groupBy(*DRIVE_KEY)
        .agg(*_change_aggregates())
    )
    return _rank_changes(driver_race_stats, races, drivers, k)


def build_position_reports(
    lap_times: DataFrame, races: DataFrame, drivers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`undercut_effectiveness` and :func:`position_changes`, shuffling laps once."""
    laps = with_position_gain(
        lap_times.filter(HAS_DRIVE_KEY).select(*POSITION_COLUMNS), "gain"
    )
    laps = laps.withColumn("timed", F.col("lap_time").isNotNull())
    driver_race_stats = stage(
        with_position_gain(laps, "timed_gain", among=[*DRIVE_KEY, "timed"])
        .groupBy(*DRIVE_KEY)
        .agg(*_gain_aggregates("if(timed, timed_gain, 0)"), *_change_aggregates("gain"))
    )
    return (
        _rank_gains(driver_race_stats, races, drivers, MIN_PAIR_GAINS, TOP_PAIRS),
        _rank_changes(driver_race_stats, races, drivers, TOP_PAIRS),
    )


def stint_length_summary(stints: DataFrame, races: DataFrame) -> DataFrame:
    """Roll up stint length statistics by compound, compound/circuit and compound/circuit/season.

    Exact medians come from a histogram of lengths, which stays small regardless of stint count.
    """
    group_cols = ["tire_compound", "circuit_name", "season_id"]
    length_counts = (
        join_races(
            stints.filter("tire_compound IS NOT NULL"),
            races,
            "circuit_name",
            "season_id",
        )
        .groupBy(*group_cols, "stint_length")
        .agg(F.count("*").alias("n"))
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'season' WHEN 1 THEN 'circuit' ELSE 'compound' END"
    return (
        length_counts.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            F.expr(f"{level_sql} AS level"),
            F.sum("n").alias("stints"),
            F.expr("sum(stint_length * n) / sum(n) AS avg_length"),
            F.expr("percentile(stint_length, 0.5, n) AS median_length"),
            F.max("stint_length").alias("max_length"),
        )
        .select(
            "level", *group_cols, "stints", "avg_length", "median_length", "max_length"
        )
    )

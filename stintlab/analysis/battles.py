"""Analysis of passes, undercuts and time gaps between cars in a race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlab.functions.timing import total_millis_to_seconds, millis
from stintlab.operators.dominance import aggregate_dominators
from stintlab.operators.laps import (
    lap_window,
    unique_laps,
    value_on_lap,
    with_pit_stop_flag,
)
from stintlab.schemas import DRIVE_KEY
from stintlab.session import checkpoint

RACE_LAP_KEY = ("race_id", "lap_number")

_LAP_BUCKET_SIZE = 128


def passes_per_race(lap_times: DataFrame) -> DataFrame:
    """Count each race's ``passes``: pairs of cars whose order is reversed from one lap to the next.

    ``old_tire_passes`` are those in which neither car changed tires. Races without a pass are
    omitted. Pairs are counted without being materialized.
    """
    kept_tires = F.col("tire_life").cast("long") - value_on_lap("tire_life", -1) == 1
    positions = (
        unique_laps(lap_times)
        .select(
            *RACE_LAP_KEY,
            "driver_id",
            value_on_lap("position", -1).alias("before"),
            F.col("position").alias("after"),
            F.coalesce(kept_tires, F.lit(False)).alias("kept_tires"),
        )
        .filter("before > 0 AND after > 0")
    )

    # Most cars are not involved in a pass on a given lap; filter them out with a running max and min.
    race_lap_window = Window.partitionBy(*RACE_LAP_KEY)
    ahead_window = race_lap_window.orderBy("before").rangeBetween(
        Window.unboundedPreceding, -1
    )
    behind_window = race_lap_window.orderBy(-F.col("before")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    position = F.col("after")
    is_involved = (F.max(position).over(ahead_window) > position) | (
        F.min(position).over(behind_window) < position
    )
    pass_counts = aggregate_dominators(
        positions.withColumn("involved", is_involved)
        .filter("involved")
        .drop("involved"),
        RACE_LAP_KEY,
        first=["before"],
        second=[F.desc("after")],
        passed=(F.sum, F.lit(1)),
        passed_on_old_tires=(F.sum, F.col("kept_tires").cast("int")),
    )
    return pass_counts.groupBy("race_id").agg(
        F.sum("passed").alias("passes"),
        F.expr(
            "coalesce(sum(if(kept_tires, passed_on_old_tires, 0)), 0) AS old_tire_passes"
        ),
    )


def overtakes_by_track(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Aggregate :func:`passes_per_race` by circuit, including races without a pass."""
    return (
        races.join(passes_per_race(lap_times), "race_id", "left")
        .groupBy("circuit_name")
        .agg(
            F.count("*").alias("races"),
            F.expr("coalesce(sum(passes), 0) AS passes"),
            F.expr("coalesce(sum(old_tire_passes), 0) AS old_tire_passes"),
        )
        .withColumn("passes_per_race", F.expr("passes / races"))
    )


def _get_positions_around_stops(
    lap_times: DataFrame, laps_before: int, laps_after: int
) -> DataFrame:
    """Return each ``stop`` with ``position_on``, a map from nearby laps to the driver's position.

    ``previous_stop`` is always populated if it is within ``laps_before``. Laps are collected into
    overlapping buckets to keep array sizes bounded regardless of race length.
    """
    first_lap_sql = f"lap - {laps_after}"
    last_lap_sql = f"lap + {laps_before}"
    bucket_ids_sql = f"sequence(floor(({first_lap_sql}) / {_LAP_BUCKET_SIZE}), floor(({last_lap_sql}) / {_LAP_BUCKET_SIZE}))"
    buckets = (
        with_pit_stop_flag(unique_laps(lap_times))
        .withColumn("lap", F.col("lap_number").cast("long"))
        .withColumn("stretch", F.explode(F.expr(bucket_ids_sql)))
        .groupBy(*DRIVE_KEY, "stretch")
        .agg(
            F.expr(
                "collect_list(struct(lap, position)) FILTER (WHERE position > 0) AS seen"
            ),
            F.expr("sort_array(collect_list(lap) FILTER (WHERE stopped)) AS stops"),
        )
    )
    is_near_stop_sql = f"s.lap BETWEEN stop - {laps_before} AND stop + {laps_after}"
    return (
        buckets.selectExpr("*", "posexplode(stops) AS (i, stop)")
        .filter(f"floor(stop / {_LAP_BUCKET_SIZE}) = stretch")
        .selectExpr(
            *DRIVE_KEY,
            "stop",
            "get(stops, i - 1) AS previous_stop",
            f"map_from_entries(filter(seen, s -> {is_near_stop_sql})) AS position_on",
        )
    )


def undercut_duels(
    lap_times: DataFrame, response_laps: int = 5, settle_laps: int = 2
) -> DataFrame:
    """Find undercut attempts: a driver pits, and the car just ahead pits within ``response_laps``.

    ``succeeded`` is true if the attacker is ahead ``settle_laps`` after the defender's stop, and
    null if either position is missing. Only pit stop rows are joined, on race, lap and position.
    """
    stops = checkpoint(
        _get_positions_around_stops(
            lap_times, response_laps + 1, response_laps + settle_laps
        )
    )
    attacker_stops = stops.selectExpr(
        "race_id",
        "driver_id AS attacker_id",
        "stop AS attacker_lap",
        "try_element_at(position_on, stop - 1) - 1 AS contested",
        "position_on AS attacker_on",
    )
    candidate_attack_laps = F.expr(f"sequence(stop - {response_laps}, stop - 1)")
    defender_stops = (
        stops.withColumn("attacker_lap", F.explode(candidate_attack_laps))
        .filter("previous_stop IS NULL OR previous_stop < attacker_lap")
        .selectExpr(
            "race_id",
            "driver_id AS defender_id",
            "attacker_lap",
            "try_element_at(position_on, attacker_lap - 1) AS contested",
            "stop AS defender_lap",
            f"try_element_at(position_on, stop + {settle_laps}) AS defender_after",
        )
    )
    return attacker_stops.join(
        defender_stops, ["race_id", "attacker_lap", "contested"]
    ).selectExpr(
        "race_id",
        "attacker_id",
        "int(attacker_lap) AS attacker_lap",
        "defender_id",
        "int(defender_lap) AS defender_lap",
        f"try_element_at(attacker_on, defender_lap + {settle_laps}) < defender_after AS succeeded",
    )


def with_elapsed_time(lap_times: DataFrame) -> DataFrame:
    """Add ``elapsed``, the driver's cumulative race time in milliseconds at the end of each lap.

    Elapsed time is unknown from the first missing or untimed lap onward, so those laps are dropped.
    """
    cumulative_window = lap_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        unique_laps(lap_times.filter("lap_number >= 1"))
        .filter("lap_time > 0")
        .withColumns(
            {
                "elapsed": F.sum(millis("lap_time")).over(cumulative_window),
                "timed_laps": F.row_number().over(cumulative_window),
            }
        )
        .filter("timed_laps = lap_number")
        .drop("timed_laps")
    )


def track_order_window(order_col: str) -> WindowSpec:
    """Return a window partitioned by race and lap, ordered by ``order_col`` and then driver id."""
    return Window.partitionBy(*RACE_LAP_KEY).orderBy(order_col, "driver_id")


def race_gaps(lap_times: DataFrame) -> DataFrame:
    """Compute each driver's elapsed time, running order, and gaps to the leader and the car ahead.

    All values are derived from :func:`with_elapsed_time`; the stored position is ignored.
    """
    order_window = track_order_window("elapsed")
    elapsed = F.col("elapsed")
    return with_elapsed_time(lap_times).select(
        *DRIVE_KEY,
        "lap_number",
        total_millis_to_seconds(elapsed).alias("elapsed"),
        F.row_number().over(order_window).alias("running_order"),
        total_millis_to_seconds(elapsed - F.first(elapsed).over(order_window)).alias(
            "gap_to_leader"
        ),
        total_millis_to_seconds(elapsed - F.lag(elapsed).over(order_window)).alias(
            "gap_ahead"
        ),
    )

"""Optimal dry-tire pit plans for each race, based on wear lines fitted to that race's laps."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.analysis.pit_search import WearLine, find_pareto_plans, find_fastest_plan
from stintlab.analysis.wear import fit_lines_with_aggregates
from stintlab.functions.compounds import DRY_COMPOUNDS
from stintlab.functions.timing import DEFAULT_FUEL, FuelModel
from stintlab.operators.laps import unique_laps
from stintlab.operators.solving import solve_each, repartition_by_keys
from stintlab.operators.stints import build_stints
from stintlab.schemas import DOUBLE, DRIVE_KEY, INT, STRING, columns
from stintlab.session import stage

PIT_LOSS_SECONDS = 22.0
# A plan with more stops or longer stints must save more than this to be on the Pareto front.
MIN_SAVING_SECONDS = 0.0001


def collect_wear_lines() -> Column:
    """Aggregate a group's wear lines, one per fitted compound, into the array column ``lines``."""
    line = F.when(F.col("c1").isNotNull(), F.struct(*WearLine._fields))
    return F.sort_array(F.collect_list(line)).alias("lines")


def unpack_wear_lines(row: dict[str, Any]) -> list[WearLine]:
    """Convert the ``lines`` array from :func:`collect_wear_lines` to ``WearLine`` objects."""
    return [WearLine(**line) for line in row["lines"]]


def _build_plan_inputs(lap_times: DataFrame, fuel: FuelModel) -> DataFrame:
    """Compute lap counts and up to three dry wear lines per race in one scan; drop unfitted races."""
    lap_numbers = F.collect_set("lap_number").alias("lap_numbers")
    fits = fit_lines_with_aggregates(lap_times, DRY_COMPOUNDS, fuel, lap_numbers)
    lap_count = F.size(
        F.array_distinct(F.flatten(F.collect_list("lap_numbers")))
    ).alias("laps")
    races = (
        repartition_by_keys(fits, ["race_id"])
        .groupBy("race_id")
        .agg(collect_wear_lines(), lap_count)
    )
    return races.filter("size(lines) > 0")


def _solve_fastest_plans(plan_inputs: DataFrame, pit_loss: float) -> DataFrame:
    def solve_race(race: dict[str, Any]) -> Iterator[tuple]:
        plan = find_fastest_plan(unpack_wear_lines(race), race["laps"], pit_loss)
        yield plan.total_time, plan.text, plan.stops

    result_schema = columns(total_time=DOUBLE, plan=STRING, stops=INT)
    return solve_each(plan_inputs, ["race_id", "laps"], solve_race, result_schema)


def optimal_pit_plan(
    lap_times: DataFrame,
    pit_loss: float = PIT_LOSS_SECONDS,
    fuel: FuelModel = DEFAULT_FUEL,
) -> DataFrame:
    """Find each race's fastest plan, capping stints at the maximum tire life seen at race pace."""
    return _solve_fastest_plans(_build_plan_inputs(lap_times, fuel), pit_loss)


def pit_plan_tradeoffs(
    lap_times: DataFrame,
    max_stops: int = 4,
    pit_loss: float = PIT_LOSS_SECONDS,
    fuel: FuelModel = DEFAULT_FUEL,
) -> DataFrame:
    """Return each race's Pareto-optimal plans by total time, stop count and longest stint."""

    def solve_race(race: dict[str, Any]) -> Iterator[tuple]:
        lines = unpack_wear_lines(race)
        laps = race["laps"]
        for plan in find_pareto_plans(
            lines, laps, pit_loss, max_stops, MIN_SAVING_SECONDS
        ):
            yield plan.stops, plan.longest_stint, plan.total_time, plan.text

    result_schema = columns(
        stops=INT, longest_stint=INT, total_time=DOUBLE, plan=STRING
    )
    return solve_each(
        _build_plan_inputs(lap_times, fuel), ["race_id"], solve_race, result_schema
    )


def _stint_time_sql(line: str, laps: str) -> str:
    """Build the SQL expression for the predicted time of ``laps`` laps on new tires."""
    return f"({laps}) * ({line}.c0 + {line}.c1 * ({laps} + 1) / 2)"


def one_stop_windows(
    lap_times: DataFrame,
    slack_seconds: float = 1.0,
    pit_loss: float = PIT_LOSS_SECONDS,
    fuel: FuelModel = DEFAULT_FUEL,
) -> DataFrame:
    """Find the one-stop pit windows for each race and pair of dry compounds.

    A window is a range of consecutive laps, ``opens`` to ``closes``, where stopping is within
    ``slack_seconds`` of the pair's optimum; ``total_time`` is the minimum within that window.
    Negative degradation can produce two windows. Pairs that cannot cover the race are omitted.
    """
    # A race has at most three wear lines, so exploding twice yields at most nine pairs.
    compound_pairs = (
        _build_plan_inputs(lap_times, fuel)
        .withColumn("a", F.explode("lines"))
        .withColumn("b", F.explode("lines"))
        .withColumn("earliest", F.expr("greatest(1, laps - b.max_tire_life)"))
        .withColumn("latest", F.expr("least(laps - 1, a.max_tire_life)"))
        .filter("earliest <= latest")
    )
    driving_time_sql = (
        f"{_stint_time_sql('a', 'lap')} + {_stint_time_sql('b', 'laps - lap')}"
    )
    options_sql = f"transform(sequence(earliest, latest), lap -> struct(lap, {driving_time_sql} AS time))"
    return (
        compound_pairs.withColumn("options", F.expr(options_sql))
        .withColumn("best", F.array_min("options.time"))
        .withColumn(
            "near",
            F.filter("options", lambda o: o.time <= F.col("best") + slack_seconds),
        )
        .withColumn(
            "run",
            F.expr("explode(array_distinct(transform(near, (o, i) -> o.lap - i)))"),
        )
        .withColumn("window", F.expr("filter(near, (o, i) -> o.lap - i = run)"))
        .select(
            "race_id",
            F.col("a.tire_compound").alias("from_compound"),
            F.col("b.tire_compound").alias("to_compound"),
            F.array_min("window.lap").alias("opens"),
            F.array_max("window.lap").alias("closes"),
            (F.array_min("window.time") + pit_loss).alias("total_time"),
        )
    )


def plan_regret(
    lap_times: DataFrame,
    pit_loss: float = PIT_LOSS_SECONDS,
    fuel: FuelModel = DEFAULT_FUEL,
) -> DataFrame:
    """Estimate the time of each driver's actual plan and its loss relative to the fastest plan.

    Both estimates use the race's wear lines and assume new tires, so ``regret`` isolates strategy
    from driver pace. Returns one row per race and driver. If no estimate is possible, ``reason``
    is ``no_wear_line`` (the race has no fit), ``incomplete`` (the driver is missing laps),
    ``unfitted_compound``, or ``beyond_tire_life`` (a stint exceeds ``max_tire_life``).
    """
    plan_inputs = stage(_build_plan_inputs(lap_times, fuel))
    stints = build_stints(unique_laps(lap_times), split_on_tire_reset=True)
    wear_line_sql = "get(filter(lines, l -> l.tire_compound = tire_compound), 0)"
    time_sql = _stint_time_sql("line", "stint_length")
    stint_struct = F.expr(
        "struct(stint_number, tire_compound || ':' || stint_length AS text)"
    )
    reason_sql = """CASE WHEN laps IS NULL THEN 'no_wear_line'
                     WHEN sum(stint_length) < laps THEN 'incomplete'
                     WHEN bool_or(line IS NULL) THEN 'unfitted_compound'
                     WHEN bool_or(stint_length > line.max_tire_life) THEN 'beyond_tire_life' END"""
    actual_plans = (
        stints.join(plan_inputs, "race_id", "left")
        .withColumn("line", F.expr(wear_line_sql))
        .groupBy(*DRIVE_KEY, "laps")
        .agg(
            F.array_join(F.sort_array(F.collect_list(stint_struct))["text"], ">").alias(
                "plan"
            ),
            (F.expr(f"sum({time_sql})") + (F.count("*") - 1) * pit_loss).alias(
                "plan_time"
            ),
            F.expr(reason_sql).alias("reason"),
        )
        .withColumn("plan_time", F.expr("if(reason IS NULL, plan_time, NULL)"))
    )
    fastest_plans = _solve_fastest_plans(
        repartition_by_keys(plan_inputs, ["race_id"]), pit_loss
    ).selectExpr("race_id", "plan AS best_plan", "total_time AS best_time")
    regret_sql = (
        "if(reason IS NULL, greatest(plan_time - best_time, 0), NULL) AS regret"
    )
    joined = actual_plans.join(fastest_plans, "race_id", "left")
    return joined.selectExpr(
        *DRIVE_KEY, "plan", "plan_time", "best_plan", regret_sql, "reason"
    )

"""Pit stop recommendations for live races, based on completed laps and circuit history.

* **Conditions** are wet while most cars in the front half of the field are on rain tires. Plans
  use only compounds that suit the conditions, so a car on the wrong tires must pit immediately.
* **Wear lines** are fitted to the current race once a compound has enough quick laps. Until then
  they fall back to the circuit's history, then to all circuits, adjusted to the current pace.
* **Race distance** is the announced distance, unless the leader has exceeded it. The fallbacks
  are, in order: the median of longer past races at the circuit, the same across all circuits, and
  a fixed horizon ahead of the leader. ``distance_source`` records which was used.

Lap data alone cannot distinguish a retired car from a lapped car or one with late-arriving data.
Every car therefore gets a row, and consumers can use ``laps_behind`` to filter out stale ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.analysis.pit_plans import (
    PIT_LOSS_SECONDS,
    collect_wear_lines,
    unpack_wear_lines,
)
from stintlab.analysis.pit_search import find_fastest_remaining_plans
from stintlab.analysis.strategy import compute_race_lengths
from stintlab.analysis.wear import fit_lines
from stintlab.functions.compounds import COMPOUNDS, DRY_COMPOUNDS, RAIN_COMPOUNDS
from stintlab.ingest.projections import project_laps_simple, deduplicate_feed_laps
from stintlab.operators.keyed import union_all
from stintlab.operators.laps import lap_window
from stintlab.operators.lookups import join_races
from stintlab.operators.ordering import best_per_group
from stintlab.operators.solving import solve_each, repartition_by_keys
from stintlab.schemas import CAR_KEY, DOUBLE, EVENT_KEY, INT, STRING, columns
from stintlab.session import run_concurrently, stage

_MAX_INT32 = 2**31 - 1
_DISTANCE_QUANTILES = [step / 20 for step in range(21)]
# Quantile used to summarize each wear line parameter across past races. Tires are usually changed
# before they wear out, so a high quantile is a better estimate of their maximum life.
_HISTORICAL_LINE_QUANTILES = {
    "best_offset": 0.5,
    "level_offset": 0.5,
    "slope": 0.5,
    "life": 0.9,
}

_EVENT_STATE_COLUMNS = (*EVENT_KEY, "race_laps", "distance_source", "conditions")
_CAR_ADVICE_SCHEMA = columns(
    driver_id=STRING,
    status=STRING,
    last_lap=INT,
    laps_behind=INT,
    tire_compound=STRING,
    tire_life=INT,
    next_pit_lap=INT,
    stops=INT,
    plan=STRING,
    remaining_time=DOUBLE,
)
_CAR_STATE_COLUMNS = _CAR_ADVICE_SCHEMA.names[:6]


@dataclass(frozen=True)
class AdviceSettings:
    """Assumptions and thresholds for pit stop recommendations.

    Attributes:
        min_quick_laps: Quick laps required to prefer the live wear line to the historical one.
        min_tire_life: Tire life that must also be reached to prefer the live wear line.
        horizon_laps: Number of laps to plan ahead when the race distance is unknown.
        stray_jump: Outlier threshold for a lap number, relative to the car's or field's other laps.
        max_laps_to_go: A car with more laps to go gets the status ``too_far`` instead of a plan.
    """

    pit_loss: float = PIT_LOSS_SECONDS
    min_quick_laps: int = 20
    min_tire_life: int = 8
    horizon_laps: int = 20
    stray_jump: int = 100
    max_laps_to_go: int = 100_000


class HistoricalStats(NamedTuple):
    """Historical race statistics, per circuit and across all circuits (``anywhere`` is true).

    ``distances`` holds race length quantiles. ``lines`` holds each compound's typical wear line,
    with its intercept and best lap as offsets from the race's best lap in the same conditions.
    """

    distances: DataFrame
    lines: DataFrame


def compute_historical_stats(lap_times: DataFrame, races: DataFrame) -> HistoricalStats:
    """Aggregate stored laps into the two small tables used by :func:`recommend_pit_plans`."""
    is_overall = (F.grouping("circuit_name") == 1).alias("anywhere")
    distances = (
        join_races(compute_race_lengths(lap_times), races, "circuit_name")
        .rollup("circuit_name")
        .agg(
            is_overall,
            F.percentile_approx("laps", _DISTANCE_QUANTILES).alias("distances"),
        )
    )
    compound = F.col("tire_compound")
    baseline_pace = F.min("best_time").over(
        Window.partitionBy("race_id", compound.isin(*RAIN_COMPOUNDS))
    )
    fits = (
        fit_lines(lap_times.filter(compound.isin(*COMPOUNDS)))
        .filter("c1 IS NOT NULL")
        .select(
            "race_id",
            compound,
            (F.col("best_time") - baseline_pace).alias("best_offset"),
            (F.col("c0") - baseline_pace).alias("level_offset"),
            F.col("c1").alias("slope"),
            F.col("max_tire_life").alias("life"),
        )
    )
    group_cols = ["tire_compound", "circuit_name"]
    lines = (
        join_races(fits, races, "circuit_name")
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            is_overall,
            *[
                F.percentile_approx(name, q).alias(name)
                for name, q in _HISTORICAL_LINE_QUANTILES.items()
            ],
        )
    )
    spark = lap_times.sparkSession
    return HistoricalStats(
        *run_concurrently(spark, lambda: stage(distances), lambda: stage(lines))
    )


def get_event_circuits(schedule: DataFrame) -> DataFrame:
    """Return each event's latest non-null location as ``circuit_name``."""
    valid_schedule = schedule.filter("location IS NOT NULL")
    return valid_schedule.groupBy(*EVENT_KEY).agg(
        F.max_by("location", "seq").alias("circuit_name")
    )


def get_scheduled_laps(distances: DataFrame) -> DataFrame:
    """Return the latest positive ``scheduled_laps`` announced for each event."""
    valid_distances = distances.filter("scheduled_laps > 0")
    return valid_distances.groupBy(*EVENT_KEY).agg(
        F.max_by("scheduled_laps", "seq").alias("scheduled_laps")
    )


def build_event_metadata(
    schedule: DataFrame, distances: DataFrame | None = None
) -> DataFrame:
    """Return ``circuit_name`` and ``scheduled_laps`` per announced event; either may be null."""
    circuits = get_event_circuits(schedule).withColumn(
        "scheduled_laps", F.lit(None).cast("int")
    )
    if distances is None:
        return circuits
    agg_exprs = [F.max(name).alias(name) for name in ("circuit_name", "scheduled_laps")]
    return (
        union_all([circuits, get_scheduled_laps(distances)])
        .groupBy(*EVENT_KEY)
        .agg(*agg_exprs)
    )


def prepare_feed_laps(feed_laps: DataFrame) -> DataFrame:
    """Deduplicate feed laps and normalize compound names for :func:`recommend_pit_plans`."""
    return deduplicate_feed_laps(
        project_laps_simple(feed_laps).filter("lap_number >= 1")
    )


def recommend_pit_plans(
    laps: DataFrame,
    events: DataFrame,
    history: HistoricalStats,
    settings: AdviceSettings = AdviceSettings(),
    race_state: DataFrame | None = None,
) -> DataFrame:
    """Return each car's current state and ``status``, plus its best plan if it is ``advised``.

    The other statuses are ``finished`` (the leader has completed the announced distance),
    ``stray_lap`` (the car has only outlier lap numbers), ``unknown_tires``, ``no_wear_line``
    and ``too_far``. The ``plan`` begins with the rest of the current stint, ``next_pit_lap`` is
    null if the plan has no more stops, and ``remaining_time`` is fuel-corrected and includes stops.
    The :func:`build_race_state` result is used twice, so it can be passed cached as ``race_state``.
    """
    if race_state is None:
        race_state = build_race_state(laps, settings)
    race_state = race_state.join(events, list(EVENT_KEY), "left")
    lines = _select_wear_lines(
        race_state.select(*EVENT_KEY, "circuit_name", "wet"), laps, history, settings
    )
    status_sql = f"""CASE WHEN distance_source = 'announced' AND lead_lap = race_laps THEN 'finished'
                      WHEN car.last_lap > lead_lap THEN 'stray_lap'
                      WHEN car.tire_life IS NULL THEN 'unknown_tires'
                      WHEN lines IS NULL THEN 'no_wear_line'
                      WHEN race_laps - car.last_lap > {settings.max_laps_to_go} THEN 'too_far'
                      ELSE 'advised' END"""
    car_state_sql = f"""struct(car.driver_id, car.last_lap, car.tire_compound, car.tire_life,
                       {status_sql} AS status, lead_lap - car.last_lap AS laps_behind)"""
    solver_inputs = (
        _with_race_laps(race_state, history, settings)
        .join(lines, list(EVENT_KEY), "left")
        .withColumn("conditions", F.expr("if(wet, 'wet', 'dry')"))
        .selectExpr(
            *_EVENT_STATE_COLUMNS,
            "lines",
            f"transform(cars, car -> {car_state_sql}) AS cars",
        )
    )

    def solve_event(event: dict[str, Any]) -> Iterator[tuple]:
        car_states = [
            (
                event["race_laps"] - car["last_lap"],
                car["tire_compound"],
                car["tire_life"],
            )
            for car in event["cars"]
            if car["status"] == "advised"
        ]
        plans = (
            find_fastest_remaining_plans(
                unpack_wear_lines(event), settings.pit_loss, car_states
            )
            if car_states
            else None
        )
        for car in event["cars"]:
            recommendation = (None,) * 4
            if car["status"] == "advised":
                plan = next(plans)
                next_pit_lap = (
                    car["last_lap"] + plan.stints[0][1] if plan.stops else None
                )
                recommendation = next_pit_lap, plan.stops, plan.text, plan.total_time
            yield *(car[name] for name in _CAR_STATE_COLUMNS), *recommendation

    return solve_each(
        repartition_by_keys(solver_inputs, EVENT_KEY),
        _EVENT_STATE_COLUMNS,
        solve_event,
        _CAR_ADVICE_SCHEMA,
    )


def build_race_state(laps: DataFrame, settings: AdviceSettings) -> DataFrame:
    """Return each event's state and ``cars``, extrapolating tire life from the latest report."""
    is_jump = (
        F.col("lap_number") - F.lag("lap_number").over(lap_window(CAR_KEY))
        > settings.stray_jump
    )
    has_tire_data = F.col("tire_compound").isNotNull() & (F.col("tire_life") > 0)
    tire_report = F.when(
        has_tire_data, F.struct("lap_number", "tire_compound", "tire_life")
    )
    current_tire_life = F.expr("try_add(tires.tire_life, last_lap - tires.lap_number)")
    # Split each car's laps at lap number jumps. Keep the longest run and drop the rest as outliers.
    cars = (
        laps.withColumn("jump", is_jump)
        .withColumn("run", F.count_if("jump").over(lap_window(CAR_KEY)))
        .groupBy(*CAR_KEY, "run")
        .agg(
            F.count("*").alias("n"),
            F.max("lap_number").alias("last_lap"),
            F.max(tire_report).alias("tires"),
        )
        .transform(best_per_group, CAR_KEY, [-F.col("n"), "run"], ["last_lap", "tires"])
        .withColumn(
            "tire_life",
            F.when(F.col("tires.tire_compound").isin(*COMPOUNDS), current_tire_life),
        )
        .select(*CAR_KEY, "last_lap", "tires.tire_compound", "tire_life")
    )
    rain_count_sql, dry_count_sql = (
        f"size(filter(cars, car -> car.last_lap >= middle AND car.tire_compound IN {tuple(compounds)}))"
        for compounds in (RAIN_COMPOUNDS, DRY_COMPOUNDS)
    )
    valid_laps_sql = (
        f"filter(cars.last_lap, lap -> lap <= 2L * middle + {settings.stray_jump})"
    )
    return (
        cars.groupBy(*EVENT_KEY)
        .agg(
            F.expr(
                "collect_list(struct(driver_id, last_lap, tire_compound, tire_life)) AS cars"
            ),
            F.percentile_approx("last_lap", 0.5).alias("middle"),
        )
        .withColumn("wet", F.expr(f"{rain_count_sql} > {dry_count_sql}"))
        .withColumn("lead_lap", F.expr(f"array_max({valid_laps_sql})"))
    )


def _with_race_laps(
    events: DataFrame, history: HistoricalStats, settings: AdviceSettings
) -> DataFrame:
    """Add ``race_laps`` from the first non-null source, recorded in ``distance_source``."""

    def estimate_distance(quantiles_col: str) -> Column:
        longer_distances_sql = f"filter({quantiles_col}, laps -> laps > lead_lap)"
        return F.expr(
            f"get({longer_distances_sql}, size({longer_distances_sql}) div 2)"
        )

    circuit_distances = history.distances.filter("NOT anywhere").select(
        "circuit_name", "distances"
    )
    overall_distances = (
        history.distances.filter("anywhere").select("distances").scalar()
    )
    sources = {
        "announced": F.expr("if(scheduled_laps >= lead_lap, scheduled_laps, NULL)"),
        "circuit": estimate_distance("distances"),
        "all_circuits": estimate_distance("all_distances"),
        "horizon": F.expr(f"least(lead_lap + {settings.horizon_laps}L, {_MAX_INT32})"),
    }
    source_names = [F.when(laps.isNotNull(), name) for name, laps in sources.items()]
    return (
        events.join(circuit_distances, "circuit_name", "left")
        .withColumn("all_distances", overall_distances)
        .withColumn("race_laps", F.coalesce(*sources.values()).cast("int"))
        .withColumn("distance_source", F.coalesce(*source_names))
    )


def _with_historical_lines(
    candidates: DataFrame, historical_lines: DataFrame
) -> DataFrame:
    """Add each compound's wear line parameters for the circuit, falling back to all circuits."""
    line_params = F.struct(*_HISTORICAL_LINE_QUANTILES)
    circuit_lines = historical_lines.filter("NOT anywhere").select(
        "circuit_name", "tire_compound", line_params.alias("own")
    )
    overall_lines = historical_lines.filter("anywhere").select(
        "tire_compound", line_params.alias("overall")
    )
    return (
        candidates.join(circuit_lines, ["circuit_name", "tire_compound"], "left")
        .join(overall_lines, "tire_compound", "left")
        .withColumn("usual", F.coalesce("own", "overall"))
        .select(*candidates.columns, "usual.*")
    )


def _select_wear_lines(
    events: DataFrame,
    laps: DataFrame,
    history: HistoricalStats,
    settings: AdviceSettings,
) -> DataFrame:
    """Return each event's wear ``lines`` for the compounds that suit its conditions.

    A compound with no history uses the live fit, even below the thresholds, with no life limit.
    """
    group_cols = [*EVENT_KEY, "tire_compound"]
    rain_compounds = F.lit(list(RAIN_COMPOUNDS))
    dry_compounds = F.lit(list(DRY_COMPOUNDS))
    suitable_compounds = F.when(F.col("wet"), rain_compounds).otherwise(dry_compounds)
    candidates = events.withColumn("tire_compound", F.explode(suitable_compounds))
    has_enough_data_sql = (
        f"n >= {settings.min_quick_laps} AND max_tire_life >= {settings.min_tire_life}"
    )
    use_live_fit_sql = f"c1 IS NOT NULL AND ({has_enough_data_sql} OR slope IS NULL)"
    baseline_pace_sql = (
        f"min(best_time - best_offset) OVER (PARTITION BY {', '.join(EVENT_KEY)})"
    )
    return (
        _with_historical_lines(candidates, history.lines)
        .join(fit_lines(laps, group=group_cols), group_cols, "left")
        .selectExpr(
            *group_cols,
            f"if({use_live_fit_sql}, c0, {baseline_pace_sql} + level_offset) AS c0",
            f"if({use_live_fit_sql}, c1, slope) AS c1",
            f"greatest(max_tire_life, coalesce(life, {_MAX_INT32})) AS max_tire_life",
        )
        .filter("c0 IS NOT NULL")
        .groupBy(*EVENT_KEY)
        .agg(collect_wear_lines())
    )

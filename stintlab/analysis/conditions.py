"""Infer race conditions missing from the feed (safety cars, rain, traffic) using lap data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.analysis.battles import RACE_LAP_KEY, track_order_window
from stintlab.analysis.pit_plans import PIT_LOSS_SECONDS
from stintlab.functions.compounds import COMPOUNDS, RAIN_COMPOUNDS
from stintlab.functions.timing import DEFAULT_FUEL, MICROS_PER_SECOND, FuelModel, millis
from stintlab.operators.laps import (
    lap_window,
    unique_laps,
    value_on_lap,
    with_pit_stop_flag,
)
from stintlab.operators.lookups import join_races
from stintlab.schemas import DRIVE_KEY

# A lap is neutralized when the field's time exceeds this percentage of the race's median dry pace.
NEUTRALIZED_PERCENT = 115
# Minimum number of timed cars required to classify a lap as neutralized.
MIN_FIELD_SIZE = 3

# Thresholds on the gap to the car ahead: traffic below the first, clear air at or above the second.
TRAFFIC_GAP_MS = 1_000
CLEAR_AIR_GAP_MS = 3_000
# Laps at least this many seconds off the driver's median pace are outliers unrelated to traffic.
MAX_TRAFFIC_EFFECT = 3


def _aggregate_field_laps(lap_times: DataFrame) -> DataFrame:
    """Aggregate all cars by race and lap, and add the race's median dry pace as ``usual``.

    ``track_pace`` is the median time after subtracting a full pit loss per in-lap and out-lap.
    """
    compound = F.col("tire_compound")
    on_rain_tires = F.coalesce(compound.isin(*RAIN_COMPOUNDS), F.lit(False))
    lap_time_ms = F.when(F.col("lap_time") > 0, millis("lap_time"))
    median_dry_pace = F.median(F.when(~F.col("wet"), F.col("pace"))).over(
        Window.partitionBy("race_id")
    )
    is_in_lap = F.col("stopped") | (compound != value_on_lap("tire_compound", 1))
    is_out_lap = value_on_lap("in_lap", -1) | F.expr("tire_life = 1 AND lap_number > 1")
    pit_loss_ms = (
        F.expr("int(in_lap IS TRUE) + int(out_lap IS TRUE)") * PIT_LOSS_SECONDS * 1000
    )
    return (
        with_pit_stop_flag(unique_laps(lap_times))
        .withColumn("in_lap", is_in_lap)
        .withColumn("out_lap", is_out_lap)
        .groupBy(*RACE_LAP_KEY)
        .agg(
            F.count(lap_time_ms).alias("cars"),
            F.median(lap_time_ms).alias("pace"),
            F.median(lap_time_ms - pit_loss_ms).alias("track_pace"),
            (
                2 * F.count_if(on_rain_tires) > F.count_if(compound.isin(*COMPOUNDS))
            ).alias("wet"),
            F.count_if("stopped").alias("stops"),
        )
        .withColumn("usual", median_dry_pace)
    )


def _merge_consecutive_laps(lap_times: DataFrame, condition: Column) -> DataFrame:
    """Merge each race's consecutive laps matching ``condition`` into periods (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("race_id").orderBy("lap_number")
    )
    return (
        _aggregate_field_laps(lap_times)
        .filter(condition)
        .withColumn("run", F.col("lap_number").cast("long") - row_number)
        .groupBy("race_id", "run")
        .agg(
            F.min("lap_number").alias("start_lap"),
            F.max("lap_number").alias("end_lap"),
            F.expr("avg(pace / usual) AS slowdown"),
            F.sum("stops").alias("stops"),
        )
        .drop("run")
    )


def wet_periods(lap_times: DataFrame) -> DataFrame:
    """Find the periods in which most cars with a standard compound were on rain tires.

    ``stops`` counts the pit stops in a period. ``slowdown`` is the mean ratio of the field's median
    lap time to the race's median dry pace, or null if the race had no dry laps.
    """
    return _merge_consecutive_laps(lap_times, F.col("wet"))


def safety_car_periods(lap_times: DataFrame) -> DataFrame:
    """Find safety car periods: consecutive dry laps on which the field as a whole was slow.

    The output schema matches :func:`wet_periods`. Pit time is excluded, so a field-wide tire
    change does not cause a false positive, and stops under a safety car do not mask the period.
    """
    is_slow_sql = f"track_pace * 100 > usual * {NEUTRALIZED_PERCENT}"
    return _merge_consecutive_laps(
        lap_times, F.expr(f"NOT wet AND cars >= {MIN_FIELD_SIZE} AND {is_slow_sql}")
    )


def traffic_cost(
    lap_times: DataFrame, races: DataFrame, fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Estimate, per circuit, the time lost when a lap starts close behind another car.

    Cars run closest on fresh tires, so tire wear confounds the effect. ``seconds_lost`` is
    therefore fitted to the fuel-corrected ``traffic_laps`` and ``clear_laps`` jointly with a wear
    line per race, driver and compound. It is null if traffic cannot be separated from wear.

    A gap is known only if all earlier laps of the car, and of the car one position ahead, are
    timed. The leader is always in clear air. Non-outlier laps with an unknown gap are counted as
    ``unmeasured_laps``.
    """
    group_cols = (*DRIVE_KEY, "tire_compound")
    median_pace = F.median("micros").over(Window.partitionBy(*group_cols))
    preceding_window = lap_window().rowsBetween(Window.unboundedPreceding, -1)
    all_prior_laps_timed = F.count("lap_time").over(preceding_window) + 1 == F.col(
        "lap_number"
    )
    start_time = F.col("began_at")
    position = F.col("place")
    order_window = track_order_window("place")
    has_car_ahead = F.lag(position).over(order_window) == position - 1
    gap = F.when(position == 1, CLEAR_AIR_GAP_MS).when(
        has_car_ahead, start_time - F.lag(start_time).over(order_window)
    )
    in_traffic_sql = f"if(gap >= {CLEAR_AIR_GAP_MS}, 0, if(gap >= 0 AND gap < {TRAFFIC_GAP_MS}, 1, NULL))"
    laps = (
        unique_laps(lap_times.filter("lap_number >= 1"))
        .withColumn("lap_time", F.expr("if(lap_time > 0, lap_time, NULL)"))
        .withColumn(
            "began_at",
            F.when(
                all_prior_laps_timed, F.sum(millis("lap_time")).over(preceding_window)
            ),
        )
        .withColumn("place", value_on_lap("position", -1).cast("long"))
        .withColumn("micros", fuel.corrected_micros())
        .withColumn("off_pace", F.col("micros") - median_pace)
        .filter("lap_number > 1")
        .withColumn("gap", gap)
        .filter(
            f"tire_life > 0 AND abs(off_pace) < {MAX_TRAFFIC_EFFECT * MICROS_PER_SECOND}"
        )
        .withColumn("held_up", F.expr(in_traffic_sql))
        .withColumn("life", F.expr("if(held_up IS NULL, NULL, tire_life)"))
    )

    def sum_residual_products(name: str) -> Column:
        """Return the centred sum of products with ``held_up``, controlling for tire life."""
        explained_sql = (
            f"coalesce(regr_slope(held_up, life) * regr_sxy({name}, life), 0)"
        )
        return F.expr(f"regr_sxy({name}, held_up) - {explained_sql}")

    count_predicates = {
        "traffic_laps": "held_up = 1",
        "clear_laps": "held_up = 0",
        "unmeasured_laps": "gap IS NULL OR gap < 0",
    }
    group_stats = laps.groupBy(*group_cols).agg(
        *[
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in count_predicates.items()
        ],
        sum_residual_products("off_pace").alias("effect"),
        sum_residual_products("held_up").alias("contrast"),
    )
    seconds_lost_sql = f"if(sum(contrast) > 1e-6, sum(effect) / sum(contrast) / {MICROS_PER_SECOND}, NULL)"
    return (
        join_races(group_stats, races, "circuit_name")
        .groupBy("circuit_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_predicates],
            F.expr(seconds_lost_sql).alias("seconds_lost"),
        )
    )

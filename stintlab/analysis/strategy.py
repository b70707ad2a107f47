"""Analyze the performance of the tire strategies used in races."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.functions.timing import total_millis_to_seconds, millis
from stintlab.operators.dominance import aggregate_dominators
from stintlab.operators.laps import (
    lap_window,
    unique_laps,
    value_on_lap,
    with_pit_stop_flag,
)
from stintlab.operators.lookups import join_races
from stintlab.operators.medians import median_and_mean
from stintlab.operators.stints import drive_strategies
from stintlab.schemas import DRIVE_KEY
from stintlab.session import checkpoint


def compute_race_lengths(lap_times: DataFrame) -> DataFrame:
    """Count each race's distinct lap numbers as ``laps``."""
    return lap_times.groupBy("race_id").agg(
        F.count_distinct("lap_number").alias("laps")
    )


def _collect_lap_set() -> Column:
    """Aggregate a drive's lap numbers, storing only the count if they are contiguous from 1."""
    is_contiguous = "min(lap_number) = 1 AND max(lap_number) = count(*)"
    irregular_sql = (
        f"if({is_contiguous}, NULL, sort_array(collect_list(lap_number))) AS irregular"
    )
    return F.expr(
        f"struct(if({is_contiguous}, count(*), 0) AS up_to, {irregular_sql}) AS lap_set"
    )


def _filter_full_distance(drives: DataFrame) -> DataFrame:
    """Keep the drives whose ``timed_laps`` cover every lap number in any ``lap_set`` of the race.

    The result stays partitioned by race for downstream comparisons.
    """
    race_window = Window.partitionBy("race_id")
    extra_laps_sql = "size(filter(array_distinct(flatten(irregular)), lap -> lap NOT BETWEEN 1 AND up_to))"
    return (
        drives.withColumn("up_to", F.max("lap_set.up_to").over(race_window))
        .withColumn("irregular", F.collect_set("lap_set.irregular").over(race_window))
        .filter("timed_laps >= up_to")
        .withColumn("laps", F.expr(f"up_to + {extra_laps_sql}"))
        .filter("timed_laps >= laps")
    )


def strategy_comparison(lap_times: DataFrame) -> DataFrame:
    """Rank each race's compound sequences by the mean total time of their full-distance drives."""
    drives = drive_strategies(
        unique_laps(lap_times),
        F.count("lap_time").alias("timed_laps"),
        F.sum(millis("lap_time")).alias("total_millis"),
        _collect_lap_set(),
    )
    strategies = (
        _filter_full_distance(drives)
        .groupBy("race_id", "strategy", "stops")
        .agg(
            F.count("*").alias("drivers"),
            F.expr("sum(total_millis) / (count(*) * 1000) AS avg_total_time"),
        )
    )
    rank_window = Window.partitionBy("race_id").orderBy("avg_total_time")
    return strategies.withColumns(
        {
            "gap": F.col("avg_total_time")
            - F.first("avg_total_time").over(rank_window),
            "strategy_rank": F.rank().over(rank_window),
        }
    )


def pareto_strategies(lap_times: DataFrame) -> DataFrame:
    """Return the full-distance drives that are Pareto-optimal on time, tire age and consistency.

    A drive is dominated if another in the same race is no worse on all three and better on one.
    These drives have equal lap counts, so ``n * sum(t^2) - sum(t)^2`` compares consistency exactly.
    """
    drives = (
        unique_laps(lap_times)
        .withColumn("t", millis("lap_time"))
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("t").alias("timed_laps"),
            F.sum("t").cast("decimal(18,0)").alias("total"),
            F.expr("sum(CAST(t * t AS decimal(18,0))) AS squares"),
            F.max("tire_life").alias("max_tire_life"),
            _collect_lap_set(),
        )
        .transform(_filter_full_distance)
        .filter("timed_laps > 1 AND max_tire_life IS NOT NULL")
    )
    drive_metrics = drives.selectExpr(
        *DRIVE_KEY,
        "laps",
        "total",
        "max_tire_life",
        "int(laps) * squares - total * total AS scatter",
    )
    # A row that sorts earlier in both orderings is no worse on time and tire age, and is not
    # tied on all three metrics.
    with_rival_scatter = aggregate_dominators(
        drive_metrics,
        ["race_id"],
        first=["total", "max_tire_life", "scatter"],
        second=["max_tire_life", "total", "scatter"],
        rival_scatter=(F.min, F.col("scatter")),
    )
    return with_rival_scatter.filter(
        "rival_scatter IS NULL OR rival_scatter > scatter"
    ).select(
        *DRIVE_KEY,
        total_millis_to_seconds(F.col("total")).alias("total_time"),
        "max_tire_life",
        F.expr("sqrt(double(scatter) / (laps * (laps - 1))) / 1000 AS lap_time_sd"),
    )


def frequent_strategies(lap_times: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the compound sequences with ``uses`` of at least ``min_percent`` of all drives.

    Map-side aggregation combines frequent sequences before the shuffle, so the counts are exact at
    no extra cost.
    """
    counts = checkpoint(
        drive_strategies(unique_laps(lap_times))
        .groupBy("strategy")
        .agg(F.count("*").alias("uses"))
    )
    total = counts.agg(F.sum("uses")).scalar()
    return counts.withColumn("total", total).filter(
        F.col("uses") * 100 >= F.col("total") * min_percent
    )


def pit_windows(lap_times: DataFrame, settle_laps: int = 3) -> DataFrame:
    """Rank the laps on which drivers changed compound by the average positions gained.

    The gain is measured from the lap before the stop to ``settle_laps`` after it. Ranks are
    computed per race and compound pair.
    """
    stops = (
        unique_laps(lap_times)
        .select(
            "race_id",
            F.col("tire_compound").alias("from_compound"),
            F.lead("tire_compound").over(lap_window()).alias("to_compound"),
            F.col("lap_number").alias("pit_lap"),
            value_on_lap("position", -1).alias("before"),
            value_on_lap("position", settle_laps).alias("after"),
        )
        .filter("from_compound != to_compound AND before > 0 AND after > 0")
    )
    transition_key = ("race_id", "from_compound", "to_compound")
    pit_lap_stats = (
        stops.repartition(*transition_key)
        .groupBy(*transition_key, "pit_lap")
        .agg(F.count("*").alias("stops"), F.expr("avg(before - after) AS avg_gain"))
    )
    rank_window = Window.partitionBy(*transition_key).orderBy(F.desc("avg_gain"))
    return pit_lap_stats.withColumn("window_rank", F.rank().over(rank_window))


def pit_stop_loss(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the median and mean pit stop time loss per circuit.

    The loss is the in-lap time plus the out-lap time, minus twice the drive's median lap time.
    """
    median_millis = F.median("t").over(Window.partitionBy(*DRIVE_KEY))
    loss = F.col("t") + value_on_lap("t", 1) - (2 * median_millis).cast("long")
    stops = (
        with_pit_stop_flag(unique_laps(lap_times).withColumn("t", millis("lap_time")))
        .withColumn("loss", loss)
        .filter("stopped AND loss IS NOT NULL")
    )
    losses = median_and_mean(
        join_races(stops, races, "circuit_name"), ["circuit_name"], "loss"
    )
    return losses.selectExpr(
        "circuit_name",
        "n AS stops",
        "median / 1000 AS median_loss",
        "mean / 1000 AS avg_loss",
    )

"""Datasets for the race dashboard's selectors, charts, cards and table.

Each dataset is computed for all races in its input. To serve a selection, filter the input
first, for example with ``Tables(spark, folder, race_ids=..., driver_ids=...)``. Functions that
take ``stints`` expect the ``driver_name`` column added by :func:`join_driver_names`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlab.functions import labels
from stintlab.functions.compounds import COMPOUNDS, compound_color
from stintlab.operators.keyed import union_all
from stintlab.operators.lookups import join_drivers, join_races
from stintlab.operators.ordering import best_per_group, number_rows
from stintlab.operators.skew import with_row_number
from stintlab.schemas import DRIVE_KEY

# Titles of the three headline cards.
FASTEST_CARD = "Fastest Stint"
LONGEST_CARD = "Longest Stint"
AGGRESSIVE_CARD = "Most Aggressive Strategy"

STINT_KEY_COLUMNS = (*DRIVE_KEY, "stint_number")
STINT_SORT_COLUMNS = ("start_lap", "driver_name", "driver_id")


def race_list(races: DataFrame) -> DataFrame:
    """Number all races for the selector by descending date, with null dates first."""
    options = races.select("race_id", "race_name", "circuit_name", "race_date")
    return number_rows(
        options, [F.desc_nulls_first("race_date"), "race_id"], "list_order"
    )


def driver_list(drivers: DataFrame) -> DataFrame:
    """Number all drivers for the selector, ordered by name."""
    options = drivers.select("driver_id", "driver_name", "team_id")
    return number_rows(options, ["driver_name", "driver_id"], "list_order")


def join_driver_names(stints: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``driver_name`` to each stint, dropping stints with no matching driver."""
    return join_drivers(stints, drivers).select(
        *STINT_KEY_COLUMNS,
        "driver_name",
        "tire_compound",
        "start_lap",
        "end_lap",
        "stint_length",
        "avg_lap_time",
    )


def race_stints(stints: DataFrame) -> DataFrame:
    """Number each race's stints, ordered by start lap."""
    race_window = Window.partitionBy("race_id").orderBy(*STINT_SORT_COLUMNS)
    return stints.withColumn("list_order", F.row_number().over(race_window))


def race_laps(lap_times: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add driver names and number each race's rows by lap, keeping untimed and duplicate laps."""
    laps = join_drivers(lap_times.filter("race_id IS NOT NULL"), drivers).select(
        "lap_id",
        *DRIVE_KEY,
        "driver_name",
        "lap_number",
        "lap_time",
        "position",
        "tire_compound",
        "tire_life",
    )
    order_cols = ["lap_number", "driver_name", "lap_id"]
    numbered_laps = with_row_number(laps, ["race_id"], order_cols, "list_order")
    return numbered_laps.withColumn("list_order", F.col("list_order").cast("int"))


def stint_timeline(stints: DataFrame) -> DataFrame:
    """Return one chart bar per stint: position (``driver_order``), base, height, colour, labels."""
    first_lap = F.min("start_lap").over(Window.partitionBy("race_id", "driver_name"))
    driver_order_window = Window.partitionBy("race_id").orderBy(
        "first_lap", "driver_name"
    )
    # Repartition by race so that both windows share a single shuffle.
    return (
        stints.repartition("race_id")
        .withColumn("first_lap", first_lap)
        .select(
            *STINT_KEY_COLUMNS,
            "driver_name",
            F.dense_rank().over(driver_order_window).alias("driver_order"),
            F.col("start_lap").alias("base"),
            F.col("stint_length").alias("height"),
            compound_color("tire_compound").alias("color"),
            labels.format_stint_name().alias("name"),
            labels.format_stint_span().alias("label"),
        )
    )


def lap_time_trace(lap_times: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return one chart series per race and driver name, as two arrays in lap order.

    Each series is collected into a single row. Use :func:`race_laps` for one row per point.
    """
    point = F.struct(
        "lap_number", "lap_id", F.col("lap_time").cast("double").alias("seconds")
    )
    return (
        join_drivers(lap_times.filter("race_id IS NOT NULL"), drivers)
        .groupBy("race_id", "driver_name")
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
        .selectExpr(
            "race_id",
            "driver_name",
            "size(series) AS points",
            "series.lap_number AS lap_numbers",
            "series.seconds AS lap_seconds",
        )
    )


def fastest_stint(stints: DataFrame) -> DataFrame:
    """Find each race's stint with the lowest mean lap time, breaking ties by earliest start."""
    return best_per_group(
        stints.filter("avg_lap_time IS NOT NULL"),
        ["race_id"],
        ["avg_lap_time", *STINT_SORT_COLUMNS],
        ["driver_name", "tire_compound", "start_lap", "avg_lap_time"],
    )


def longest_stint(stints: DataFrame) -> DataFrame:
    """Find each race's stint with the most laps, breaking ties by earliest start."""
    return best_per_group(
        stints,
        ["race_id"],
        [-F.col("stint_length"), *STINT_SORT_COLUMNS],
        ["driver_name", "tire_compound", "start_lap", "stint_length"],
    )


def most_aggressive(stints: DataFrame) -> DataFrame:
    """Find each race's driver name with the shortest mean stint, breaking ties by name."""
    avg_lengths = stints.groupBy("race_id", "driver_name").agg(
        F.avg("stint_length").alias("avg_stint_length")
    )
    return best_per_group(
        avg_lengths,
        ["race_id"],
        ["avg_stint_length", "driver_name"],
        ["driver_name", "avg_stint_length"],
    )


def build_headline_cards(stints: DataFrame) -> DataFrame:
    """Return each race's three cards as display text: ``card``, ``headline`` and ``detail``."""
    cards = {
        FASTEST_CARD: (
            fastest_stint(stints),
            labels.format_stint_name(),
            labels.format_metric(labels.FASTEST_DETAIL_TEMPLATE, "avg_lap_time", 2),
        ),
        LONGEST_CARD: (
            longest_stint(stints),
            labels.format_stint_name(),
            labels.format_metric(labels.LONGEST_DETAIL_TEMPLATE, "stint_length", 0),
        ),
        AGGRESSIVE_CARD: (
            most_aggressive(stints),
            F.col("driver_name"),
            labels.format_metric(
                labels.AGGRESSIVE_DETAIL_TEMPLATE, "avg_stint_length", 1
            ),
        ),
    }
    card_dfs = [
        df.select("race_id", F.lit(title), *text_cols).toDF(
            "race_id", "card", "headline", "detail"
        )
        for title, (df, *text_cols) in cards.items()
    ]
    return union_all(card_dfs)


def compound_usage(
    stints: DataFrame, compounds: Sequence[str] | None = COMPOUNDS
) -> DataFrame:
    """Count stints per compound for each race and driver name, ignoring null compounds.

    Each of ``compounds`` gets a lowercase column, and ``other`` counts the remaining values.
    If ``compounds`` is None, pivot on all distinct values and use them as column names unchanged.
    """
    compound = F.col("tire_compound")
    grouped_stints = stints.filter(compound.isNotNull()).groupBy(
        "race_id", "driver_name"
    )
    if compounds is None:
        return grouped_stints.pivot("tire_compound").count().fillna(0)
    return grouped_stints.agg(
        *[
            F.count_if(compound == name).alias(name.lower())
            for name in sorted(compounds)
        ],
        F.count_if(~compound.isin(*compounds)).alias("other"),
    )


def summarize_selection(stints: DataFrame, races: DataFrame) -> DataFrame:
    """Summarize stints by race and driver, flagging drivers with the race's fastest input stint."""
    drive_stats = stints.groupBy(*DRIVE_KEY, "driver_name").agg(
        F.sum("stint_length").alias("laps"),
        F.count("*").alias("stints"),
        F.min("avg_lap_time").alias("best_stint_time"),
    )
    best_in_race = F.min("best_stint_time").over(Window.partitionBy("race_id"))
    return join_races(drive_stats, races, "race_name").select(
        *DRIVE_KEY,
        "race_name",
        "driver_name",
        "laps",
        "stints",
        "best_stint_time",
        F.coalesce(F.col("best_stint_time") == best_in_race, F.lit(False)).alias(
            "is_fastest"
        ),
    )

"""Driver and circuit pace analysis: ideal laps, lap time statistics and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlab.operators.keyed import join_null_safe
from stintlab.operators.laps import HAS_DRIVE_KEY
from stintlab.operators.lookups import join_races
from stintlab.schemas import DRIVE_KEY

CIRCUIT_COMPOUND_KEY = ("circuit_name", "tire_compound")

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# An HLL sketch with 2^16 registers is near-exact for a few thousand drivers, and within 1% beyond.
SKETCH_BITS = 16

# Co-located laps share a bucket, so each scan task sees few buckets and its limit keeps few rows.
_SAMPLE_BUCKET_SQL = "pmod(shiftright(lap_id, 20), 1024)"


def sector_bests(lap_times: DataFrame) -> DataFrame:
    """Sum each driver's best sector times into an ``ideal_lap`` and rank it within the race.

    ``time_left`` is the best actual lap time minus the ideal lap time.
    """
    source_cols = {
        "best_s1": "sector1_time",
        "best_s2": "sector2_time",
        "best_s3": "sector3_time",
        "best_lap": "lap_time",
    }
    agg_exprs = [
        f"min(if({time_col} > 0, {time_col}, NULL)) AS {name}"
        for name, time_col in source_cols.items()
    ]
    rank = F.rank().over(
        Window.partitionBy("race_id").orderBy(F.asc_nulls_last("ideal_lap"))
    )
    return (
        lap_times.filter(HAS_DRIVE_KEY)
        .groupBy(*DRIVE_KEY)
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "ideal_lap", F.expr("CAST(best_s1 + best_s2 + best_s3 AS decimal(12,3))")
        )
        .withColumn("time_left", F.expr("CAST(best_lap - ideal_lap AS decimal(12,3))"))
        .withColumn("ideal_rank", F.when(F.col("ideal_lap").isNotNull(), rank))
    )


def _get_timed_laps_with_circuit(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    timed_laps = lap_times.filter("lap_time IS NOT NULL AND tire_compound IS NOT NULL")
    return join_races(timed_laps, races, "circuit_name")


def lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate lap time percentiles per circuit and compound using mergeable sketches."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        _get_timed_laps_with_circuit(lap_times, races)
        .groupBy(*CIRCUIT_COMPOUND_KEY)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("lap_time", quantiles, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .selectExpr(
            *CIRCUIT_COMPOUND_KEY,
            "n",
            *[f"found[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)],
        )
    )


def compound_reach(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Count the laps, races, drivers and cars (``entries``) on each compound, per season.

    A null season marks the total across seasons. Laps are pre-aggregated to entries. The driver
    count uses a HyperLogLog sketch to avoid a second distinct count; the other counts are exact.
    """
    entries = (
        lap_times.filter(f"{HAS_DRIVE_KEY} AND tire_compound IS NOT NULL")
        .groupBy(*DRIVE_KEY, "tire_compound")
        .agg(F.count("*").alias("laps"))
    )
    group_cols = ["tire_compound", "season_id"]
    driver_sketch = F.hll_sketch_agg(F.xxhash64("driver_id"), SKETCH_BITS)
    return (
        join_races(entries, races, "season_id")
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            F.sum("laps").alias("laps"),
            F.count_distinct("race_id").alias("races"),
            F.hll_sketch_estimate(driver_sketch).alias("drivers"),
            F.count("*").alias("entries"),
        )
    )


def degradation_chart_sample(
    lap_times: DataFrame, races: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` laps per circuit and compound, with a sampling ``weight``.

    The laps with the lowest seeded hash of their id are selected, so the sample is uniform and
    independent of row order. The limit is applied per bucket first, then across the whole group.
    """
    laps = _get_timed_laps_with_circuit(lap_times.filter("tire_life > 0"), races)
    sample = laps.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "lap_id"), "slice": F.expr(_SAMPLE_BUCKET_SQL)}
    )
    for partition_cols in ([*CIRCUIT_COMPOUND_KEY, "slice"], CIRCUIT_COMPOUND_KEY):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", "lap_id")
        )
        sample = sample.withColumn("place", row_number).filter(
            F.col("place") <= sample_size
        )
    group_sizes = laps.groupBy(*CIRCUIT_COMPOUND_KEY).agg(F.count("*").alias("n"))
    return join_null_safe(sample, group_sizes, CIRCUIT_COMPOUND_KEY).select(
        "lap_id",
        *CIRCUIT_COMPOUND_KEY,
        "tire_life",
        "lap_time",
        (F.col("n") / F.least("n", F.lit(sample_size))).alias("weight"),
    )

"""Driver pace ratings that are comparable across different races and opponents.

A driver's pace in a race, the log of their median lap time, is modelled as a race effect plus a
driver offset. The fit is least squares with a ridge penalty on the offsets. The optimal race
effect is the race's mean residual, which leaves one linear equation per driver::

    offset + (sum over their races of: offset - the race's mean offset)
           =  sum over their races of: pace - the race's mean pace

The solver uses matrix-free conjugate gradient, as building the matrix would require every pair of
drivers in each race. The unknowns stay in a DataFrame; each iteration collects only four scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stintlab.operators.keyed import sum_by_key
from stintlab.operators.laps import unique_laps
from stintlab.schemas import DRIVE_KEY
from stintlab.session import cached, checkpoint

MIN_LAPS = 10

# The matrix is diagonally dominant by a margin of 1, so the largest residual bounds the error in
# every offset. The relative tolerance allows for floating-point error in very long sums.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-15
MAX_STEPS = 1_000

# Broadcast the per-driver vector up to this size (about 50 MB) to avoid shuffling the pace rows.
MAX_BROADCAST_DRIVERS = 1_000_000


def compute_driver_race_pace(
    lap_times: DataFrame, min_laps: int = MIN_LAPS
) -> DataFrame:
    """Compute ``pace`` for each race and driver with at least ``min_laps`` positive lap times."""
    return (
        unique_laps(lap_times)
        .filter("lap_time > 0")
        .groupBy(*DRIVE_KEY)
        .agg(F.count("*").alias("laps"), F.expr("ln(median(double(lap_time))) AS pace"))
        .filter(F.col("laps") >= min_laps)
        .drop("laps")
    )


def driver_pace_ratings(lap_times: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Return each driver's ``pace_ratio`` (below 1 is faster than average) and ``races`` count."""
    race_paces = (
        compute_driver_race_pace(lap_times, min_laps)
        .repartition("race_id")
        .sortWithinPartitions("race_id")
    )
    with cached(race_paces):
        offsets = _solve_conjugate_gradient(race_paces)
    return offsets.selectExpr("driver_id", "races", "exp(offset) AS pace_ratio")


def _solve_conjugate_gradient(race_paces: DataFrame) -> DataFrame:
    """Solve for the offsets using single-reduction conjugate gradient with a Jacobi preconditioner."""
    race_window = Window.partitionBy("race_id")
    state = checkpoint(
        race_paces.select(
            "driver_id",
            (F.col("pace") - F.avg("pace").over(race_window)).alias("relative_pace"),
            (1 - 1 / F.count("*").over(race_window)).alias("own_share"),
        )
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("races"),
            (1 + F.sum("own_share")).alias("diagonal"),
            F.sum("relative_pace").alias("residual"),
        )
        .selectExpr("*", "0D AS offset", "0D AS direction", "0D AS effect")
    )
    driver_count = state.count()
    if not driver_count:
        return state
    prev_norm = prev_alpha = None
    for _ in range(MAX_STEPS):
        state, totals = _compute_iteration_terms(
            race_paces, state, driver_count <= MAX_BROADCAST_DRIVERS
        )
        if not totals["unsolved"]:
            # The exact offsets sum to zero, so mean-centering only reduces the error.
            return state.withColumn("offset", F.col("offset") - totals["mean_offset"])
        norm = totals["norm"]
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (
            totals["curvature"] - (beta * norm / prev_alpha if prev_alpha else 0.0)
        )
        direction_sql = f"(guess + {beta!r}D * direction)"
        effect_sql = f"(guess_effect + {beta!r}D * effect)"
        state = state.selectExpr(
            "driver_id",
            "races",
            "diagonal",
            f"residual - {alpha!r}D * {effect_sql} AS residual",
            f"offset + {alpha!r}D * {direction_sql} AS offset",
            f"{direction_sql} AS direction",
            f"{effect_sql} AS effect",
        )
        prev_norm, prev_alpha = norm, alpha
    raise RuntimeError(f"the pace ratings did not converge in {MAX_STEPS} steps")


def _compute_iteration_terms(
    race_paces: DataFrame, state: DataFrame, use_broadcast: bool
) -> tuple[DataFrame, Row]:
    """Add the preconditioned residual (``guess``) and its matrix-vector product (``guess_effect``).

    Also returns the aggregates used to check convergence and compute the step size.
    """
    state = state.withColumn("guess", F.expr("residual / diagonal"))
    preconditioned = state.select("driver_id", "guess")
    race_terms = race_paces.join(
        F.broadcast(preconditioned) if use_broadcast else preconditioned, "driver_id"
    ).selectExpr(
        "driver_id", "guess - avg(guess) OVER (PARTITION BY race_id) AS guess_effect"
    )
    # Union the state with the per-race terms so the aggregation's shuffle also does the join.
    ridge_terms = state.withColumn("guess_effect", F.col("guess"))
    updated_state = checkpoint(sum_by_key(["driver_id"], [ridge_terms, race_terms]))
    tolerance_sql = f"{ABSOLUTE_TOLERANCE} + {RELATIVE_TOLERANCE} * diagonal"
    totals = updated_state.selectExpr(
        f"count_if(abs(residual) > {tolerance_sql}) AS unsolved",
        "avg(offset) AS mean_offset",
        "sum(guess * residual) AS norm",
        "sum(guess * guess_effect) AS curvature",
    )
    return updated_state, totals.first()

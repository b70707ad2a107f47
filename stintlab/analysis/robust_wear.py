"""Robust wear regression per circuit and compound that downweights outliers without dropping them.

The fit minimizes the Huber loss: quadratic for residuals up to one second, linear beyond. Laps
can be heavily skewed by circuit, so a group's laps are never collected in one task. Each iteration

1. bins the laps on a log scale by tire life and by residual from the current fit, which produces
   a bounded number of weighted bins per group;
2. fits a line to the bin centroids.

The loss is convex, so the minimum binned loss is a lower bound on the minimum exact loss. A group
converges once its exact loss is within tolerance of that bound, usually on the second iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.analysis.wear import wear_laps
from stintlab.functions.timing import DEFAULT_FUEL, FuelModel
from stintlab.operators.keyed import join_null_safe, union_all
from stintlab.operators.lookups import join_races
from stintlab.operators.solving import solve_each, repartition_by_keys
from stintlab.schemas import DOUBLE, columns
from stintlab.session import stage

GROUP = ("circuit_name", "tire_compound")

# Residual threshold, in seconds, at which the loss switches from quadratic to linear.
HUBER_DELTA_SECONDS = 1.0
RELATIVE_TOLERANCE = 5e-5
ABSOLUTE_TOLERANCE = 5e-7
MAX_PASSES = 25

# Log-scale bins: 2% wide for tire life (at most 1,100) and 1% for residuals (at most 4,800).
_TIRE_LIFE_BIN_SQL = "floor(ln(x) * 50)"
_RESIDUAL_BIN_SQL = "floor(sign(r) * log1p(abs(r) * 1e4) * 100)"

_MAX_NEWTON_STEPS = 200
_OUTLIER_CURVATURE = 1e-9


def robust_degradation(
    lap_times: DataFrame, races: DataFrame, fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Fit ``corrected time = c0 + c1 * tire_life`` to all ``n`` laps of each circuit and compound.

    ``loss`` is the Huber loss. The fit is null with fewer than two distinct ``tire_life`` values.
    """
    points = stage(
        join_races(wear_laps(lap_times, fuel), races, "circuit_name")
        .groupBy(*GROUP, F.col("tire_life").alias("x"), F.col("seconds").alias("y"))
        .agg(F.count("*").alias("w"))
    )
    group_stats = stage(
        points.groupBy(*GROUP).agg(
            F.sum("w").alias("n"),
            F.expr("min(x) < max(x) AS solvable"),
            F.expr("exp(sum(w * ln(y)) / sum(w)) AS typical"),
        )
    )
    results = [group_stats.filter("NOT solvable").select(*GROUP, "n")]
    active_fits = group_stats.filter("solvable").selectExpr(
        *GROUP, "typical AS c0", "0D AS c1"
    )
    converged_sql = (
        f"loss - bound <= greatest({RELATIVE_TOLERANCE} * bound, {ABSOLUTE_TOLERANCE})"
    )
    for _ in range(MAX_PASSES):
        evaluated_fits = stage(_evaluate_fits(points, active_fits))
        results.append(
            evaluated_fits.filter(converged_sql).select(*GROUP, "n", "c0", "c1", "loss")
        )
        active_fits = evaluated_fits.filter(f"NOT ({converged_sql})").selectExpr(
            *GROUP, "next_c0 AS c0", "next_c1 AS c1"
        )
        if active_fits.isEmpty():
            return union_all(results)
    raise RuntimeError(f"the robust wear lines did not converge in {MAX_PASSES} passes")


def _evaluate_fits(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute each fit's exact ``loss``, a lower ``bound`` on the loss, and updated coefficients."""
    delta = f"{HUBER_DELTA_SECONDS}D"
    loss_sql = f"if(abs(r) <= {delta}, r * r / 2, {delta} * (abs(r) - {delta} / 2))"
    bins = (
        join_null_safe(points, fits, GROUP)
        .withColumn("r", F.expr("y - (c0 + c1 * x)"))
        .groupBy(
            *GROUP, "c0", "c1", F.expr(_TIRE_LIFE_BIN_SQL), F.expr(_RESIDUAL_BIN_SQL)
        )
        .agg(
            F.sum("w").alias("laps"),
            F.expr(
                "array(sum(w), sum(double(w) * x) / sum(w), sum(w * r) / sum(w)) AS cell"
            ),
            F.expr(f"sum(w * {loss_sql}) AS loss"),
        )
    )
    solver_inputs = (
        repartition_by_keys(bins, GROUP)
        .groupBy(*GROUP, "c0", "c1")
        .agg(
            F.sum("laps").alias("n"),
            F.sum("loss").alias("loss"),
            F.flatten(F.collect_list("cell")).alias("cells"),
        )
    )
    result_schema = columns(bound=DOUBLE, next_c0=DOUBLE, next_c1=DOUBLE)
    return solve_each(
        solver_inputs, [*GROUP, "n", "c0", "c1", "loss"], _refine_fit, result_schema
    )


def _refine_fit(problem: dict[str, Any]) -> Iterator[tuple[float, float, float]]:
    weight, x, residual = np.reshape(problem["cells"], (-1, 3)).T
    loss, intercept, slope = fit_huber_line(x, residual, weight)
    yield loss, problem["c0"] + intercept, problem["c1"] + slope


def huber_loss(residual: np.ndarray, weight: np.ndarray) -> float:
    """Return the weighted Huber loss of the residuals."""
    abs_residual = np.abs(residual)
    clipped = np.minimum(abs_residual, HUBER_DELTA_SECONDS)
    return float(weight @ (clipped * (abs_residual - clipped / 2)))


def fit_huber_line(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted Huber regression line and return ``(loss, intercept, slope)``.

    The loss is piecewise quadratic, so Newton's method with exact line search converges quickly.
    """
    intercept = slope = 0.0
    residual, loss = y, huber_loss(y, weight)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = weight * residual.clip(-HUBER_DELTA_SECONDS, HUBER_DELTA_SECONDS)
        # Give outliers a tiny curvature so the step is defined even with fewer than two inliers.
        curvature = weight * np.where(
            np.abs(residual) <= HUBER_DELTA_SECONDS, 1.0, _OUTLIER_CURVATURE
        )
        x_mean = curvature @ x / curvature.sum()
        x_centered = x - x_mean
        sum_squares = curvature @ x_centered**2
        intercept_delta = gradient.sum() / curvature.sum()
        slope_delta = gradient @ x_centered / sum_squares if sum_squares else 0.0
        direction = intercept_delta + slope_delta * x_centered
        step = _exact_line_search(residual, direction, weight)
        next_residual = residual - step * direction
        next_loss = huber_loss(next_residual, weight)
        if next_loss >= loss * (1 - 1e-14):
            break
        intercept = intercept + step * (intercept_delta - slope_delta * x_mean)
        slope = slope + step * slope_delta
        residual, loss = next_residual, next_loss
    return loss, float(intercept), float(slope)


def _exact_line_search(
    residual: np.ndarray, direction: np.ndarray, weight: np.ndarray
) -> float:
    """Return the step size that minimizes the loss along ``direction``.

    The derivative is piecewise linear, with breakpoints where a point enters or leaves the inlier
    set, so it is enough to binary search the breakpoints and interpolate.
    """
    weighted_direction = weight * direction

    def compute_descent_rate(step: float) -> float:
        return weighted_direction @ (residual - step * direction).clip(
            -HUBER_DELTA_SECONDS, HUBER_DELTA_SECONDS
        )

    if compute_descent_rate(0.0) <= 0:
        return 0.0
    nonzero_mask = direction != 0
    breakpoints = (
        residual[nonzero_mask] + [[-HUBER_DELTA_SECONDS], [HUBER_DELTA_SECONDS]]
    ) / direction[nonzero_mask]
    steps = np.concatenate([[0.0], np.sort(breakpoints[breakpoints > 0])])
    low, high = 0, len(steps) - 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if compute_descent_rate(steps[middle]) > 0 else (low, middle)
        )
    rate_low = compute_descent_rate(steps[low])
    rate_high = min(compute_descent_rate(steps[high]), 0.0)
    return steps[low] + (steps[high] - steps[low]) * rate_low / (rate_low - rate_high)

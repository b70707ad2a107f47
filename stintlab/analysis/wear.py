"""Model the effect of tire wear and fuel load on lap time.

Within a stint, fuel load and tire life are collinear, so wear is fitted to fuel-corrected times.
Starts, pit laps and safety-car laps are outliers that would dominate the fits, so only *quick*
laps are used: those within 107% of the best time for the same race and compound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.functions.timing import (
    DEFAULT_FUEL,
    MICROS_PER_SECOND,
    FuelModel,
    is_quick,
    mean_seconds,
    millis,
)
from stintlab.operators.laps import unique_laps
from stintlab.operators.lookups import join_races
from stintlab.operators.skew import Attach, apply_per_group, with_group_aggregates
from stintlab.operators.stints import segment_stints
from stintlab.schemas import DRIVE_KEY

RACE_COMPOUND_KEY = ("race_id", "tire_compound")

# Fuel and tire life are treated as collinear when 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12

# Coefficients per wear model, simplest model first, and the tolerance for treating errors as tied.
_COEFFICIENT_COUNTS = {"linear": 2, "exponential": 2, "quadratic": 3}
_ERROR_TIE_TOLERANCE = 1e-6


def fuel_corrected_laps(
    lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Return each lap with its ``fuel_kg``, fuel time ``penalty`` and ``corrected_time``."""
    return lap_times.select(
        "lap_id",
        *DRIVE_KEY,
        "lap_number",
        "lap_time",
        fuel.kilograms().alias("fuel_kg"),
        fuel.penalty().alias("penalty"),
        (F.col("lap_time").cast("double") - fuel.penalty()).alias("corrected_time"),
    )


def wear_laps(lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL) -> DataFrame:
    """Filter to laps that are valid for wear analysis, and add ``micros`` and ``seconds``.

    Both columns hold the fuel-corrected time. A valid lap has a compound, a positive tire life and
    a positive corrected time.
    """
    return (
        lap_times.filter("tire_compound IS NOT NULL AND tire_life > 0")
        .withColumn("micros", fuel.corrected_micros())
        .filter("micros > 0")
        .withColumn("seconds", F.col("micros") / MICROS_PER_SECOND)
    )


def mark_quick_laps(
    laps: DataFrame, group: Sequence[str] = RACE_COMPOUND_KEY
) -> DataFrame:
    """Add each group's minimum ``micros`` as ``best_micros``, and an ``is_quick`` flag."""
    keyed_laps = laps.filter(" AND ".join(f"{name} IS NOT NULL" for name in group))
    laps_with_best = with_group_aggregates(
        keyed_laps, group, best_micros=F.min("micros")
    )
    return laps_with_best.withColumn("is_quick", is_quick("micros", "best_micros"))


def filter_quick_laps(
    lap_times: DataFrame,
    fuel: FuelModel = DEFAULT_FUEL,
    group: Sequence[str] = RACE_COMPOUND_KEY,
) -> DataFrame:
    """Filter the output of :func:`wear_laps` to quick laps."""
    return mark_quick_laps(wear_laps(lap_times, fuel), group).filter("is_quick")


def _null_if_constant(aggregate_sql: str, *columns: str) -> Column:
    """Return an aggregate that is null unless each column has at least two distinct values.

    Comparing min and max is exact, whereas the computed variance of equal values may not be 0.
    """
    all_vary = " AND ".join(f"min({name}) < max({name})" for name in columns)
    return F.expr(f"CASE WHEN {all_vary} THEN {aggregate_sql} END")


def _linear_fit_aggregates(y: str, x: str) -> list[Column]:
    """Return the least-squares intercept ``c0`` and slope ``c1``, null unless ``x`` varies."""
    return [
        _null_if_constant(f"regr_intercept({y}, {x})", x).alias("c0"),
        _null_if_constant(f"regr_slope({y}, {x})", x).alias("c1"),
    ]


def fit_lines(
    lap_times: DataFrame,
    fuel: FuelModel = DEFAULT_FUEL,
    group: Sequence[str] = RACE_COMPOUND_KEY,
    logarithmic: bool = False,
) -> DataFrame:
    """Fit ``corrected time = c0 + c1 * tire_life`` to each group's ``n`` quick laps.

    With ``logarithmic``, the log of the time is fitted, giving an exponential curve. The fit is
    null with fewer than two distinct tire life values; ``r2`` is also null if all times are equal.
    ``max_tire_life`` is the upper bound of the fitted data, and ``best_time`` is the fastest lap.
    """
    y = "ln(seconds)" if logarithmic else "seconds"
    return (
        filter_quick_laps(lap_times, fuel, group)
        .groupBy(*group)
        .agg(
            F.count("*").alias("n"),
            F.max("tire_life").alias("max_tire_life"),
            F.min("seconds").alias("best_time"),
            *_linear_fit_aggregates(y, "tire_life"),
            _null_if_constant(f"regr_r2({y}, tire_life)", "tire_life", "micros").alias(
                "r2"
            ),
        )
    )


def fit_lines_with_aggregates(
    lap_times: DataFrame, compounds: Sequence[str], fuel: FuelModel, *aggregates: Column
) -> DataFrame:
    """Fit the :func:`fit_lines` model for ``compounds`` and aggregate all laps in the same pass.

    Returns ``c0``, ``c1`` and ``max_tire_life``. The ``aggregates`` also cover slow laps. Laps on
    other compounds or invalid for wear analysis form one extra group per race, with a null fit.
    """
    is_eligible = F.col("tire_compound").isin(*compounds) & F.expr(
        "tire_life > 0 AND micros > 0"
    )
    laps = (
        lap_times.withColumn("micros", fuel.corrected_micros())
        .withColumn("micros", F.when(is_eligible, F.col("micros")))
        .withColumn("tire_compound", F.expr("if(micros IS NULL, '', tire_compound)"))
    )
    return (
        mark_quick_laps(laps)
        .withColumn("quick_life", F.expr("if(is_quick, tire_life, NULL)"))
        .groupBy(*RACE_COMPOUND_KEY)
        .agg(
            F.max("quick_life").alias("max_tire_life"),
            *_linear_fit_aggregates(f"micros / {MICROS_PER_SECOND}", "quick_life"),
            *aggregates,
        )
    )


def _aggregate_by_tire_life(lap_times: DataFrame, fuel: FuelModel) -> DataFrame:
    """Aggregate each group's quick laps to one row per tire life ``x``.

    Each row has the lap count ``w``, the mean gap ``y`` to the group's best time, and the
    population variance ``scatter``.
    """
    return (
        filter_quick_laps(lap_times, fuel)
        .withColumn("y", F.expr(f"(micros - best_micros) / {MICROS_PER_SECOND}"))
        .groupBy(*RACE_COMPOUND_KEY, "best_micros", F.col("tire_life").alias("x"))
        .agg(
            F.count("*").cast("double").alias("w"),
            F.avg("y").alias("y"),
            F.var_pop("y").alias("scatter"),
            F.avg(F.ln("seconds")).alias("log_time"),
        )
    )


def _weighted_sum_sql(term: str) -> str:
    """Build SQL for the window sum of ``term`` per race and compound, weighted by lap count."""
    return f"sum(w * {term}) OVER (PARTITION BY {', '.join(RACE_COMPOUND_KEY)})"


def _with_orthogonal_basis(tire_life_stats: DataFrame) -> DataFrame:
    """Add the centred time ``dy``, and polynomials in ``x`` that are orthogonal over the group.

    They are ``p1 = x - mean_x`` and ``p2 = (p1 - skew) * p1 - spread``. Fitting by projection onto
    this basis avoids the catastrophic cancellation of raw power sums.
    """
    return (
        tire_life_stats.selectExpr(
            "*",
            *[
                f"{_weighted_sum_sql(axis)} / {_weighted_sum_sql('1')} AS mean_{axis}"
                for axis in "xy"
            ],
        )
        .selectExpr("*", "x - mean_x AS p1", "y - mean_y AS dy")
        .selectExpr(
            "*",
            f"try_divide({_weighted_sum_sql('p1 * p1 * p1')}, {_weighted_sum_sql('p1 * p1')}) AS skew",
            f"{_weighted_sum_sql('p1 * p1')} / {_weighted_sum_sql('1')} AS spread",
        )
        .selectExpr("*", "(p1 - skew) * p1 - spread AS p2")
    )


def fit_quadratic_curves(
    lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Fit ``c0 + c1 * tire_life + c2 * tire_life^2`` to the quick laps per race and compound.

    The fit is null with fewer than three distinct tire life values.
    """
    basis = _with_orthogonal_basis(_aggregate_by_tire_life(lap_times, fuel))
    group_stat_cols = ("best_micros", "mean_x", "mean_y", "skew", "spread")
    sums = basis.groupBy(*RACE_COMPOUND_KEY, *group_stat_cols).agg(
        F.expr("bigint(sum(w)) AS n"),
        F.expr("try_divide(sum(w * p1 * dy), sum(w * p1 * p1)) AS b1"),
        F.expr(
            "if(count(*) >= 3, try_divide(sum(w * p2 * dy), sum(w * p2 * p2)), NULL) AS b2"
        ),
        F.expr("sum(w * p1 * dy) AS along_p1"),
        F.expr("sum(w * p2 * dy) AS along_p2"),
        F.expr("sum(w * (scatter + dy * dy)) AS total_squares"),
    )
    group_mean_sql = f"best_micros / {MICROS_PER_SECOND} + mean_y"
    return sums.selectExpr(
        *RACE_COMPOUND_KEY,
        "n",
        f"{group_mean_sql} - b1 * mean_x + b2 * ((mean_x + skew) * mean_x - spread) AS c0",
        "b1 - b2 * (2 * mean_x + skew) AS c1",
        "b2 AS c2",
        "try_divide(b1 * along_p1 + b2 * along_p2, total_squares) AS r2",
    )


def degradation_curves(
    lap_times: DataFrame, model: str = "linear", fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Fit a ``linear``, ``quadratic`` or ``exponential`` wear curve per race and compound."""
    if model == "quadratic":
        return fit_quadratic_curves(lap_times, fuel)
    if model not in ("linear", "exponential"):
        raise ValueError(f"unknown wear model {model!r}")
    fits = fit_lines(lap_times, fuel, logarithmic=model == "exponential")
    return fits.select(*RACE_COMPOUND_KEY, "n", "c0", "c1", "r2")


def wear_curve_chart(lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL) -> DataFrame:
    """Return the mean quick lap time and all three fitted times per race, compound and tire life.

    ``best_model`` has the lowest squared error in seconds per degree of freedom; near ties go to
    the simpler model. A model is eligible only with more laps than coefficients. The laps are
    shuffled once, and all later steps run on the per-tire-life aggregates.
    """
    group_mean_sql = f"best_micros / {MICROS_PER_SECOND} + mean_y"

    def projection_sql(polynomial: str, response: str, min_points: int) -> str:
        inner_product, squared_norm = (
            _weighted_sum_sql(f"{polynomial} * {factor}")
            for factor in (response, polynomial)
        )
        coefficient = f"try_divide({inner_product}, {squared_norm})"
        return f"if(lives >= {min_points}, {coefficient} * {polynomial}, NULL)"

    error_exprs = [
        f"{_weighted_sum_sql(f'(scatter + pow(mean_time - {model}_time, 2))')}"
        f" / if({_weighted_sum_sql('1')} > {num_coeffs}, {_weighted_sum_sql('1')} - {num_coeffs}, NULL) AS {model}"
        for model, num_coeffs in _COEFFICIENT_COUNTS.items()
    ]
    error_threshold = (
        f"least({', '.join(_COEFFICIENT_COUNTS)}) + {_ERROR_TIE_TOLERANCE}"
    )
    candidate_exprs = [
        f"if({model} <= {error_threshold}, '{model}', NULL)"
        for model in _COEFFICIENT_COUNTS
    ]
    return (
        _with_orthogonal_basis(_aggregate_by_tire_life(lap_times, fuel))
        .withColumn("lives", F.count("*").over(Window.partitionBy(*RACE_COMPOUND_KEY)))
        .selectExpr(
            "*",
            f"{_weighted_sum_sql('log_time')} / {_weighted_sum_sql('1')} AS mean_log",
        )
        .selectExpr(
            "*",
            f"{group_mean_sql} + dy AS mean_time",
            f"{group_mean_sql} + {projection_sql('p1', 'dy', 2)} AS linear_time",
            f"{group_mean_sql} + {projection_sql('p1', 'dy', 3)} + {projection_sql('p2', 'dy', 3)} AS quadratic_time",
            f"exp(mean_log + {projection_sql('p1', '(log_time - mean_log)', 2)}) AS exponential_time",
        )
        .selectExpr("*", *error_exprs)
        .selectExpr(
            *RACE_COMPOUND_KEY,
            "x AS tire_life",
            "bigint(w) AS laps",
            *[
                f"{kind}_time"
                for kind in ("mean", "linear", "quadratic", "exponential")
            ],
            f"coalesce({', '.join(candidate_exprs)}) AS best_model",
        )
    )


def fitted_vs_actual(lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL) -> DataFrame:
    """Compute residuals against the linear wear fit per race and compound, including slow laps."""

    def with_fitted(laps: DataFrame, add_aggregates: Attach) -> DataFrame:
        flagged_laps = (
            add_aggregates(laps, best_micros=F.min("micros"))
            .withColumn("is_quick", is_quick("micros", "best_micros"))
            .withColumn("quick_life", F.expr("if(is_quick, tire_life, NULL)"))
        )
        return add_aggregates(
            flagged_laps,
            c0=F.regr_intercept("seconds", "quick_life"),
            c1=F.regr_slope("seconds", "quick_life"),
            youngest=F.min("quick_life"),
            oldest=F.max("quick_life"),
        ).withColumn(
            "fitted", F.expr("if(youngest < oldest, c0 + c1 * tire_life, NULL)")
        )

    laps = wear_laps(lap_times.filter("race_id IS NOT NULL"), fuel)
    return apply_per_group(laps, RACE_COMPOUND_KEY, with_fitted).selectExpr(
        "lap_id",
        *DRIVE_KEY,
        "lap_number",
        "is_quick",
        "seconds AS actual",
        "fitted",
        "seconds - fitted AS residual",
    )


def fuel_effect(
    lap_times: DataFrame, races: DataFrame, fuel: FuelModel = DEFAULT_FUEL
) -> DataFrame:
    """Estimate each circuit's lap time cost per kilogram of fuel and per lap of tire life.

    Uncorrected quick lap times are regressed on both, with a fixed effect per race and compound.
    Mean-centring each group removes the fixed effects, so only five sums per group are rolled up
    to the circuit level. Both slopes are null where the predictors are collinear.
    """
    laps = lap_times.filter("tire_life > 0 AND lap_time > 0").select(
        *RACE_COMPOUND_KEY,
        (millis("lap_time") * 1000).alias("micros"),
        fuel.kilograms().alias("fuel"),
        F.col("tire_life").alias("life"),
    )
    # Centred sums of products, where f = fuel, l = tire life and t = time.
    cross_products = {
        "ff": ("fuel", "fuel"),
        "fl": ("fuel", "life"),
        "ll": ("life", "life"),
        "ft": ("fuel", "micros"),
        "lt": ("life", "micros"),
    }
    group_sums = (
        mark_quick_laps(laps)
        .filter("is_quick")
        .groupBy(*RACE_COMPOUND_KEY)
        .agg(
            F.count("*").alias("n"),
            *[
                _null_if_constant(f"regr_sxy({a}, {b})", a, b).alias(k)
                for k, (a, b) in cross_products.items()
            ],
        )
    )
    circuits = (
        join_races(group_sums, races, "circuit_name")
        .groupBy("circuit_name")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n", *cross_products)
            ]
        )
    )
    determinant = f"if(ff * ll - fl * fl > {_COLLINEARITY_TOLERANCE} * ff * ll, ff * ll - fl * fl, NULL)"
    return circuits.selectExpr(
        "circuit_name",
        "n",
        f"(ft * ll - lt * fl) / {determinant} / {MICROS_PER_SECOND} AS sec_per_kg",
        f"(lt * ff - ft * fl) / {determinant} / {MICROS_PER_SECOND} AS wear_rate",
    )


def stint_metrics(lap_times: DataFrame, fuel: FuelModel = DEFAULT_FUEL) -> DataFrame:
    """Compute the pace, consistency and wear rate of each stint.

    The wear rate is the slope of corrected time on tire life over the stint's own quick laps.
    """
    stint_key = (*DRIVE_KEY, "stint_number")
    is_eligible = (F.col("tire_life") > 0) & is_quick("millis", "best_millis")
    return (
        segment_stints(unique_laps(lap_times))
        .withColumn("millis", millis("lap_time"))
        .withColumn("best_millis", F.min("millis").over(Window.partitionBy(*stint_key)))
        .withColumns(
            {
                "quick_life": F.when(is_eligible, F.col("tire_life")),
                "seconds": fuel.corrected_micros() / MICROS_PER_SECOND,
            }
        )
        .groupBy(*stint_key, "tire_compound")
        .agg(
            F.count("lap_time").alias("timed_laps"),
            mean_seconds("lap_time").alias("mean_time"),
            F.min("lap_time").alias("best_time"),
            (F.stddev_samp("millis") / 1000).alias("sd_time"),
            _null_if_constant("regr_slope(seconds, quick_life)", "quick_life").alias(
                "wear_rate"
            ),
        )
    )


def track_profile(
    lap_times: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    fuel: FuelModel = DEFAULT_FUEL,
) -> DataFrame:
    """Compute quick-lap pace and wear per circuit and compound, joined with circuit attributes.

    Each race is pre-aggregated to means and centred sums to avoid a lap-level join.
    """
    race_stats = (
        filter_quick_laps(lap_times, fuel)
        .groupBy(*RACE_COMPOUND_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg("tire_life").alias("x"),
            F.avg("seconds").alias("y"),
            F.regr_sxx("seconds", "tire_life").alias("xx"),
            F.regr_sxy("seconds", "tire_life").alias("xy"),
            F.min("tire_life").alias("youngest"),
            F.max("tire_life").alias("oldest"),
        )
    )
    circuit_stats = (
        join_races(race_stats, races, "circuit_name")
        .groupBy("circuit_name", "tire_compound")
        .agg(
            F.sum("n").alias("laps"),
            F.expr("sum(n * y) / sum(n) AS mean_time"),
            F.expr(
                "sum(xx) + (sum(n * x * x) - sum(n * x) * sum(n * x) / sum(n)) AS xx"
            ),
            F.expr(
                "sum(xy) + (sum(n * x * y) - sum(n * x) * sum(n * y) / sum(n)) AS xy"
            ),
            F.expr("min(youngest) < max(oldest) AS varied"),
        )
    )
    has_valid_length = "length_km > 0 AND length_km < double('Infinity')"
    return circuit_stats.join(circuits, "circuit_name", "left").selectExpr(
        "circuit_name",
        "tire_compound",
        "length_km",
        "corners",
        "grip",
        "laps",
        f"if({has_valid_length}, mean_time / length_km, NULL) AS sec_per_km",
        "if(varied, try_divide(xy, xx), NULL) AS wear_rate",
    )

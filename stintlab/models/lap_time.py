"""Predict lap time as the sum of a circuit level, a driver offset, and fuel and tire effects.

Levels and offsets are medians, and the fuel and tire regression is fitted only on laps near their
circuit's median, so pit stops, safety cars and red flags do not distort the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.functions.compounds import COMPOUNDS
from stintlab.functions.timing import DEFAULT_FUEL, millis
from stintlab.models.backtest import (
    Backtest,
    Scores,
    feature_vector,
    leverage_weight,
    run_backtest,
    save_mllib_model,
)
from stintlab.operators.keyed import anti_join, union_all
from stintlab.operators.lookups import join_races
from stintlab.operators.medians import quantize_sql, median_and_mean, rounded_median
from stintlab.session import checkpoint, publish, run_concurrently, stage

# Imputed when tire life is missing.
DEFAULT_TIRE_LIFE = 12

_RIDGE_PENALTY = 1e-4
_MEDIAN_STEP = 0.01
_CIRCUIT_FEATURES = ("length_km", "corners", "grip")
_HAS_VALID_CIRCUIT_FEATURES = " AND ".join(
    f"{name} > 0 AND {name} < double('Infinity')" for name in _CIRCUIT_FEATURES
)

_TIRE_AGE = f"if(tire_life > 0, tire_life, {DEFAULT_TIRE_LIFE})"
_LAPS_OF_FUEL = DEFAULT_FUEL.start_kg / DEFAULT_FUEL.kg_per_lap
_CAR_FEATURES = {
    "laps_burnt": f"least(greatest(lap_number, 1) - 1, {_LAPS_OF_FUEL}D)",
    "start": "int(lap_number = 1)",
    "out_lap": "int(lap_number > 1 AND tire_life <=> 1)",
    "age": _TIRE_AGE,
    **{name: f"int(tire_compound <=> '{name}')" for name in COMPOUNDS},
    **{
        f"{name}_age": f"if(tire_compound = '{name}', {_TIRE_AGE}, 0)"
        for name in COMPOUNDS
    },
}


@dataclass(frozen=True)
class LapTimeSettings:
    """Regularization and outlier-handling hyperparameters.

    Attributes:
        normal_range: The regression is fitted on laps within this fraction of the circuit median.
        prior_laps: Number of average pseudo-laps used to shrink each driver's offset.
        prior_circuits: Number of zero-effect pseudo-circuits used to shrink circuit coefficients.
    """

    normal_range: float = 0.15
    prior_laps: float = 50
    prior_circuits: float = 0.1


def _car_effect(car_model: LinearRegressionModel) -> Column:
    """Express the regression as a SQL sum to avoid building a feature vector for every lap."""
    terms = [
        f"{float(coef)!r}D * {expr}"
        for coef, expr in zip(car_model.coefficients, _CAR_FEATURES.values())
    ]
    return F.expr(" + ".join(terms)) + car_model.intercept


@dataclass(frozen=True)
class LapTimeModel:
    """A regression on car features, with per-circuit levels and per-driver offsets.

    The row with a null ``circuit_name`` is the fallback for unknown circuits.
    """

    OUTPUT: ClassVar[str] = "predicted"

    car: LinearRegressionModel
    circuits: DataFrame
    drivers: DataFrame

    @classmethod
    def fit(
        cls, laps: DataFrame, circuits: DataFrame, settings: LapTimeSettings
    ) -> LapTimeModel:
        """Fit on circuit features and timed laps, which need a ``circuit_name`` column."""
        medians = stage(_compute_circuit_medians(laps))
        laps = _with_circuit_values(laps, medians, ["baseline"])
        laps = laps.withColumn("excess", F.expr("double(lap_time) - baseline"))
        car_model = _fit_car_regression(laps, settings.normal_range)

        laps = laps.withColumn("rest", F.col("excess") - _car_effect(car_model))
        median_residual = rounded_median("rest", _MEDIAN_STEP).alias("shift")
        circuit_residuals = laps.groupBy("circuit_name").agg(median_residual)
        levels = stage(
            medians.join(circuit_residuals, "circuit_name", "left").selectExpr(
                "circuit_name", "baseline", "baseline + coalesce(shift, 0) AS level"
            )
        )
        shrinkage_factor = F.count("*") / (F.count("*") + settings.prior_laps)
        driver_offsets = (
            laps.filter("driver_id IS NOT NULL")
            .join(levels.select("circuit_name", "level"), "circuit_name")
            .groupBy("driver_id")
            .agg(
                (
                    rounded_median("baseline + rest - level", _MEDIAN_STEP)
                    * shrinkage_factor
                ).alias("offset")
            )
        )
        estimated_levels = _estimate_circuit_levels(
            levels, circuits, settings.prior_circuits
        )
        return cls(car_model, union_all([levels, *estimated_levels]), driver_offsets)

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        run_concurrently(
            self.circuits.sparkSession,
            lambda: save_mllib_model(self.car, model_dir, "car"),
            lambda: publish(self.circuits, model_dir, "circuit_levels"),
            lambda: publish(self.drivers, model_dir, "driver_offsets"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LapTimeModel:
        """Load a saved model."""
        return cls(
            LinearRegressionModel.load(files.join(model_dir, "car")),
            spark.read.parquet(files.join(model_dir, "circuit_levels")),
            spark.read.parquet(files.join(model_dir, "driver_offsets")),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted`` seconds, and the circuit's historical median as the ``baseline``."""
        predicted = F.expr("level + coalesce(offset, 0)") + _car_effect(self.car)
        return (
            _with_circuit_values(examples, self.circuits, ["baseline", "level"])
            .join(self.drivers, "driver_id", "left")
            .select(*examples.columns, predicted.alias("predicted"), "baseline")
        )

    @staticmethod
    def score(predictions: DataFrame) -> Scores:
        """Return the median absolute error of the model and the baseline, in seconds."""
        errors = predictions.filter("lap_time > 0").selectExpr(
            "percentile_approx(abs(predicted - lap_time), 0.5) AS model_error",
            "percentile_approx(abs(baseline - lap_time), 0.5) AS baseline_error",
        )
        return errors.first().asDict()


def _compute_circuit_medians(laps: DataFrame) -> DataFrame:
    """Return the exact median lap time per circuit, plus the global median under a null name."""
    group_key = F.explode(F.expr("array_distinct(array(circuit_name, NULL))")).alias(
        "circuit_name"
    )
    lap_times = laps.select(group_key, millis("lap_time").alias("millis"))
    medians = median_and_mean(lap_times, ["circuit_name"], "millis")
    return medians.selectExpr("circuit_name", "median / 1000 AS baseline")


def _with_circuit_values(
    laps: DataFrame, circuits: DataFrame, columns: list[str]
) -> DataFrame:
    """Join circuit ``columns`` onto laps, filling nulls from the row with a null ``circuit_name``."""
    fallback = circuits.filter("circuit_name IS NULL").select(*columns).first()
    joined = laps.join(
        circuits.select("circuit_name", *columns), "circuit_name", "left"
    )
    return joined.fillna(fallback.asDict())


def _fit_car_regression(laps: DataFrame, normal_range: float) -> LinearRegressionModel:
    """Regress lap time minus the baseline on the car features, excluding outlier laps.

    Laps with identical features are pre-aggregated, which gives the same fit on far fewer rows.
    """
    is_inlier = f"abs(excess) <= {normal_range} * baseline"
    # Groups with no inliers keep an epsilon weight so the regression can always be fitted.
    aggregated = laps.groupBy(
        *[F.expr(expr).alias(name) for name, expr in _CAR_FEATURES.items()]
    ).agg(
        F.expr(f"count_if({is_inlier}) + 1e-9 AS laps"),
        F.expr(f"coalesce(avg(excess) FILTER (WHERE {is_inlier}), 0) AS label"),
    )
    aggregated = stage(aggregated)
    quantized_age = quantize_sql("age", 1, 8)
    (median_age,) = aggregated.selectExpr(
        f"percentile({quantized_age}, 0.5, bigint(ceil(laps)))"
    ).first()
    weight = F.expr(f"laps * {leverage_weight('age', median_age)} AS laps")
    examples = aggregated.select(
        feature_vector(*_CAR_FEATURES).alias("features"), "label", weight
    )
    regression = LinearRegression(
        weightCol="laps", solver="normal", regParam=_RIDGE_PENALTY
    )
    return regression.fit(examples)


def _estimate_circuit_levels(
    levels: DataFrame, circuits: DataFrame, prior_circuits: float
) -> list[DataFrame]:
    """Estimate levels for circuits with no training laps from their length, corners and grip."""
    featurized = circuits.filter(_HAS_VALID_CIRCUIT_FEATURES).withColumn(
        "features", feature_vector(*_CIRCUIT_FEATURES)
    )
    examples = checkpoint(featurized.join(levels, "circuit_name"))
    n_circuits, label_stddev = examples.agg(F.count("*"), F.stddev_pop("level")).first()
    if not n_circuits:
        return []
    # MLlib divides the penalty by the label standard deviation.
    reg_param = label_stddev * prior_circuits / n_circuits
    regression = LinearRegression(labelCol="level", solver="normal", regParam=reg_param)
    unseen_circuits = anti_join(featurized, levels, ["circuit_name"])
    predictions = regression.fit(examples).transform(unseen_circuits)
    return [predictions.selectExpr("circuit_name", "prediction AS level")]


def backtest_lap_times(
    lap_times: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    first_test_season: int,
    output_dir: str,
    settings: LapTimeSettings = LapTimeSettings(),
) -> Backtest:
    """Train on seasons before ``first_test_season`` and predict all laps from that season on."""
    input_columns = (
        "circuit_name",
        "driver_id",
        "lap_number",
        "lap_time",
        "tire_compound",
        "tire_life",
    )
    laps = join_races(lap_times, races, "season_id", "circuit_name")
    is_train = F.col("season_id") < first_test_season
    return run_backtest(
        LapTimeModel,
        partial(LapTimeModel.fit, circuits=circuits, settings=settings),
        stage(laps.filter(is_train).filter("lap_time > 0").select(*input_columns)),
        laps.filter(~is_train).select("lap_id", *input_columns),
        output_dir,
    )

"""Predict a driver's finishing position from qualifying results and past positions gained."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab import files
from stintlab.models.backtest import (
    Backtest,
    Scores,
    feature_vector,
    leverage_weight,
    run_backtest,
    save_mllib_model,
)
from stintlab.operators.keyed import first_per_key
from stintlab.operators.laps import HAS_DRIVE_KEY
from stintlab.operators.lookups import join_races
from stintlab.operators.medians import median_and_mean, rounded_median
from stintlab.schemas import DRIVE_KEY
from stintlab.session import publish, run_concurrently, stage


@dataclass(frozen=True)
class FinishSettings:
    """Regularization and outlier-handling hyperparameters.

    Attributes:
        prior_races: Number of pseudo-races with no positions gained, used to shrink driver form.
        huber_width: Multiple of the median error beyond which the loss is linear, not quadratic.
        reweightings: Number of regression fits, each reweighted by the previous residuals.
    """

    prior_races: float = 10
    huber_width: float = 2
    reweightings: int = 2


def build_finish_examples(
    qualifying: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Build features from each drive's first qualifying row, labelled with its first result.

    ``pace_rank`` ranks a race's drivers by best qualifying lap, and is the fallback for a missing
    grid position.
    """
    entries = first_per_key(
        qualifying.filter(HAS_DRIVE_KEY), DRIVE_KEY, "qualifying_id"
    )
    finishes = first_per_key(results.filter(HAS_DRIVE_KEY), DRIVE_KEY, "result_id")
    best_lap = F.least(
        *[F.when(F.col(f"q{n}_time") > 0, F.col(f"q{n}_time")) for n in (1, 2, 3)]
    )
    race_window = Window.partitionBy("race_id")
    return (
        entries.join(
            finishes.select(*DRIVE_KEY, "final_position"), list(DRIVE_KEY), "left"
        )
        .transform(join_races, races, "season_id")
        .withColumns(
            {
                "pace_rank": F.rank().over(
                    race_window.orderBy(best_lap.asc_nulls_last())
                ),
                "field_size": F.count("*").over(race_window),
            }
        )
        .selectExpr(
            *DRIVE_KEY,
            "season_id",
            "final_position",
            "bigint(if(grid_position > 0, grid_position, pace_rank)) AS start",
            "pace_rank",
            "field_size",
        )
    )


def _with_features(examples: DataFrame, avg_gain_sql: str) -> DataFrame:
    features = feature_vector(
        "start", "pace_rank", "field_size", f"coalesce({avg_gain_sql}, 0)"
    )
    return examples.withColumn("features", features)


@dataclass(frozen=True)
class FinishPositionModel:
    """A fitted regression, per-driver form (races and positions gained) and the median finish."""

    OUTPUT: ClassVar[str] = "predicted"

    regression: LinearRegressionModel
    form: DataFrame
    median: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, settings: FinishSettings) -> FinishPositionModel:
        """Fit with Huber loss on :func:`build_finish_examples` rows that have a positive position."""
        examples = examples.withColumn("label", F.col("final_position"))
        (median_error,) = examples.agg(rounded_median("abs(start - label)", 1)).first()
        huber_delta = settings.huber_width * max(median_error, 1)

        def with_weights(df: DataFrame, prediction_col: str) -> DataFrame:
            huber_weight = f"{huber_delta}D / greatest(abs({prediction_col} - label), {huber_delta}D)"
            weight = F.expr(
                f"{huber_weight} * {leverage_weight('start', 'greatest(field_size, label)')}"
            )
            return df.withColumn("weight", weight)

        examples = with_weights(examples, "start").selectExpr(
            "*", "weight * (start - label) AS gain"
        )
        effective_races = (F.sum("weight") + settings.prior_races).alias("races")
        form = stage(
            examples.groupBy("driver_id").agg(
                effective_races, F.sum("gain").alias("gained")
            )
        )
        # Exclude each example's own result from its driver's form to avoid target leakage.
        leave_one_out_gain = "try_divide(gained - gain, races - weight)"
        examples = _with_features(
            stage(examples.join(form, "driver_id")), leave_one_out_gain
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        )
        model = regression.fit(examples)
        for _ in range(settings.reweightings - 1):
            reweighted = with_weights(model.transform(examples), "prediction")
            model = regression.fit(reweighted.drop("prediction"))
        return cls(model, form, median_and_mean(examples, [], "label").select("median"))

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        run_concurrently(
            self.form.sparkSession,
            lambda: save_mllib_model(self.regression, model_dir, "regression"),
            lambda: publish(self.form, model_dir, "form"),
            lambda: publish(self.median, model_dir, "median"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FinishPositionModel:
        """Load a saved model."""
        return cls(
            LinearRegressionModel.load(files.join(model_dir, "regression")),
            spark.read.parquet(files.join(model_dir, "form")),
            spark.read.parquet(files.join(model_dir, "median")),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted`` position, and the historical median finish as the ``baseline``."""
        with_form = examples.join(self.form, "driver_id", "left")
        return self.regression.transform(
            _with_features(with_form, "gained / races")
        ).select(
            *examples.columns,
            F.greatest("prediction", F.lit(1.0)).alias("predicted"),
            self.median.scalar().alias("baseline"),
        )

    @staticmethod
    def score(predictions: DataFrame) -> Scores:
        """Return the mean absolute error of the model and the baseline, in positions."""
        errors = predictions.filter("final_position > 0").selectExpr(
            "avg(abs(predicted - final_position)) AS model_error",
            "avg(abs(baseline - final_position)) AS baseline_error",
        )
        return errors.first().asDict()


def backtest_finish_positions(
    qualifying: DataFrame,
    results: DataFrame,
    races: DataFrame,
    first_test_season: int,
    output_dir: str,
    settings: FinishSettings = FinishSettings(),
) -> Backtest:
    """Train on seasons before ``first_test_season`` and predict all entries from that season on."""
    examples = stage(build_finish_examples(qualifying, results, races))
    is_train = F.col("season_id") < first_test_season
    return run_backtest(
        FinishPositionModel,
        partial(FinishPositionModel.fit, settings=settings),
        examples.filter(is_train).filter("final_position > 0"),
        examples.filter(~is_train),
        output_dir,
    )

"""Predict the probability that a driver pits at the end of a lap.

A decision tree uses tire compound, tire age, track grip and the expected laps remaining at the
circuit. These features have low cardinality, so the tree is trained on distinct examples weighted
by count, and the size of the training table does not depend on the number of laps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.functions.compounds import COMPOUNDS
from stintlab.models.backtest import (
    Backtest,
    Scores,
    feature_vector,
    run_backtest,
    save_mllib_model,
)
from stintlab.operators.laps import unique_laps, with_pit_stop_flag
from stintlab.operators.lookups import join_races
from stintlab.operators.medians import quantize_sql, rounded_median
from stintlab.schemas import LAP
from stintlab.session import checkpoint, publish, run_concurrently, stage

# Features are quantized but never clipped. Unknown circuits default to mid-race and average grip.
_FEATURE_EXPRESSIONS = {
    **{name.lower(): f"tire_compound <=> '{name}'" for name in COMPOUNDS},
    "age": quantize_sql("tire_life", 1, 7),
    "to_go": quantize_sql("coalesce(usual_laps - lap_number, 30)", 2, 5),
    "surface": quantize_sql(
        "if(grip > 0 AND grip < double('Infinity'), grip, 1)", 0.1, 5
    ),
}


@dataclass(frozen=True)
class PitStopSettings:
    """Tree hyperparameters: maximum depth, and minimum fraction and count of training laps per leaf."""

    depth: int = 8
    min_leaf_share: float = 0.002
    min_leaf_laps: int = 200


def build_pit_stop_examples(
    lap_times: DataFrame, races: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Return one example per lap with a non-null ``stopped`` label (pitted at the end of the lap)."""
    laps = with_pit_stop_flag(unique_laps(lap_times)).filter("stopped IS NOT NULL")
    race_laps = join_races(laps, races, "season_id", "circuit_name")
    return race_laps.join(
        circuits.select("circuit_name", "grip"), "circuit_name", "left"
    ).select(
        *LAP,
        "season_id",
        "circuit_name",
        "grip",
        "tire_compound",
        "tire_life",
        "stopped",
    )


def _with_features(examples: DataFrame, distances: DataFrame) -> DataFrame:
    features = {
        name: F.expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()
    }
    return examples.join(distances, "circuit_name", "left").withColumns(features)


@dataclass(frozen=True)
class PitStopModel:
    """A fitted decision tree and the median race length of each circuit."""

    OUTPUT: ClassVar[str] = "probability"

    tree: DecisionTreeRegressionModel
    distances: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, settings: PitStopSettings) -> PitStopModel:
        """Train the model on the output of :func:`build_pit_stop_examples`."""
        distances = stage(
            examples.groupBy("circuit_name", "race_id")
            .agg(F.max("lap_number").alias("laps"))
            .groupBy("circuit_name")
            .agg(rounded_median("laps", 1).cast("long").alias("usual_laps"))
        )
        weighted_examples = checkpoint(
            _with_features(examples, distances)
            .groupBy(
                *_FEATURE_EXPRESSIONS, F.col("stopped").cast("double").alias("label")
            )
            .agg(F.count("*").alias("laps"))
            .select(
                feature_vector(*_FEATURE_EXPRESSIONS).alias("features"), "label", "laps"
            )
        )
        (total_laps,) = weighted_examples.agg(F.sum("laps")).first()
        min_leaf_fraction = max(
            settings.min_leaf_share, settings.min_leaf_laps / total_laps
        )
        # A leaf's mean 0/1 label is its pit stop rate. With this many bins MLlib computes splits
        # from all rows instead of a sample, which makes training deterministic.
        regressor = DecisionTreeRegressor(
            predictionCol=cls.OUTPUT,
            weightCol="laps",
            maxDepth=settings.depth,
            maxBins=1024,
            minWeightFractionPerNode=min(min_leaf_fraction, 0.25),
            seed=0,
        )
        return cls(regressor.fit(weighted_examples), distances)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        run_concurrently(
            self.distances.sparkSession,
            lambda: save_mllib_model(self.tree, folder, "tree"),
            lambda: publish(self.distances, folder, "distances"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PitStopModel:
        """Load a saved model from ``folder``."""
        return cls(
            DecisionTreeRegressionModel.load(files.join(folder, "tree")),
            spark.read.parquet(files.join(folder, "distances")),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the pit stop ``probability`` and a ``baseline`` score equal to tire life."""
        laps = _with_features(examples, self.distances)
        scored = self.tree.transform(
            laps.withColumn("features", feature_vector(*_FEATURE_EXPRESSIONS))
        )
        return scored.selectExpr(
            *examples.columns,
            "least(greatest(probability, 0), 1) AS probability",
            "double(tire_life) AS baseline",
        )

    @staticmethod
    def score(predictions: DataFrame) -> Scores:
        """Return the ROC AUC of the model and of the baseline."""
        labelled = predictions.withColumn("label", F.col("stopped").cast("double"))

        def compute_auc(column: str) -> float:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol=column)
            return evaluator.evaluate(labelled)

        auc_scores = run_concurrently(
            predictions.sparkSession,
            partial(compute_auc, "probability"),
            partial(compute_auc, "baseline"),
        )
        return dict(zip(("model_auc", "baseline_auc"), auc_scores))


def backtest_pit_stops(
    lap_times: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    first_test_season: int,
    folder: str,
    settings: PitStopSettings = PitStopSettings(),
) -> Backtest:
    """Train on the seasons before ``first_test_season`` and evaluate on the remaining seasons."""
    examples = stage(build_pit_stop_examples(lap_times, races, circuits))
    is_train = F.col("season_id") < first_test_season
    fit = partial(PitStopModel.fit, settings=settings)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    return run_backtest(PitStopModel, fit, train_df, test_df, folder)

"""Train a model on earlier seasons and evaluate it on later ones."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import ClassVar, NamedTuple, Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.session import publish

log = logging.getLogger(__name__)

Scores = dict[str, float | None]


class Model(Protocol):
    """A fitted model that can be saved to and loaded from a directory."""

    # The column that ``predict`` adds.
    OUTPUT: ClassVar[str]

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        """Load a saved model."""

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the output column and the ``baseline`` it is evaluated against."""

    @staticmethod
    def score(predictions: DataFrame) -> Scores:
        """Evaluate the model and its baseline on labelled rows."""


class Backtest(NamedTuple):
    """Test set predictions, with evaluation metrics for the model and its baseline."""

    predictions: DataFrame
    scores: Scores


def feature_vector(*expressions: str) -> Column:
    """Assemble SQL expressions into an MLlib vector. All values must be non-null."""
    values = ", ".join(f"double({expression})" for expression in expressions)
    return array_to_vector(F.expr(f"array({values})"))


def leverage_weight(value: str, typical_value: float | str) -> str:
    """Return SQL for a regression weight that downweights high-leverage inputs without clipping.

    The weight is 1 up to five times ``typical_value``, then decays faster than leverage grows.
    """
    return f"pow(least(5D * ({typical_value}) / greatest({value}, 1), 1), 3)"


def save_mllib_model(model: MLWritable, model_dir: str, name: str) -> None:
    """Save an MLlib model as ``name`` in ``model_dir``, overwriting any existing model."""
    path = files.join(model_dir, name)
    files.validate_output_folder(SparkSession.active(), path, "metadata", "data")
    model.write().overwrite().save(path)


def run_backtest(
    model_cls: type[Model],
    fit: Callable[[DataFrame], Model],
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
) -> Backtest:
    """Fit and save a model, then reload it and evaluate it on the test set.

    The model, its ``predictions`` and its ``scores`` are written to ``output_dir``. If the
    training set is empty, nothing is saved and the predictions are null.
    """
    if train_df.isEmpty():
        return Backtest(
            test_df.withColumn(model_cls.OUTPUT, F.lit(None).cast("double")), {}
        )
    spark = train_df.sparkSession
    fit(train_df).save(output_dir)
    predictions = publish(
        model_cls.load(spark, output_dir).predict(test_df), output_dir, "predictions"
    )
    scores = model_cls.score(predictions)
    score_columns = [
        F.lit(value).cast("double").alias(name) for name, value in scores.items()
    ]
    publish(
        spark.range(1, numPartitions=1).select(*score_columns), output_dir, "scores"
    )
    log.info("%s: %s", model_cls.__name__, scores)
    return Backtest(predictions, scores)

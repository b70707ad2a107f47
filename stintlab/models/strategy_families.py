"""Cluster tire strategies with k-means on each drive's share of laps per compound."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.compounds import COMPOUNDS
from stintlab.models.backtest import feature_vector
from stintlab.operators.laps import unique_laps
from stintlab.schemas import DRIVE_KEY
from stintlab.session import checkpoint, publish, stage

SHARE_COLUMNS = tuple(f"{name.lower()}_share" for name in COMPOUNDS)


def compute_compound_shares(lap_times: DataFrame) -> DataFrame:
    """Return the fraction of each drive's laps run on each standard compound."""
    shares = [
        F.expr(f"count_if(tire_compound = '{compound}') / count(*) AS {column}")
        for compound, column in zip(COMPOUNDS, SHARE_COLUMNS)
    ]
    return unique_laps(lap_times).groupBy(*DRIVE_KEY).agg(*shares)


def cluster_strategies(
    lap_times: DataFrame,
    folder: str,
    num_clusters: int = 6,
    target_cost_ratio: float = 0.35,
    max_runs: int = 10,
) -> DataFrame:
    """Return each drive's compound shares and ``cluster_id``.

    Each cluster's size and mean shares are written to ``strategy_families`` in ``folder``.
    k-means can converge to a poor local optimum, so it is rerun with new seeds until the fraction
    of unexplained variance is at most ``target_cost_ratio``. If that is not reached within
    ``max_runs``, the model with the lowest cost is used.
    """
    drives = stage(compute_compound_shares(lap_times)).withColumn(
        "features", feature_vector(*SHARE_COLUMNS)
    )
    variance_sql = " + ".join(f"var_pop({column})" for column in SHARE_COLUMNS)
    has_variance_sql = " OR ".join(
        f"min({column}) < max({column})" for column in SHARE_COLUMNS
    )
    sum_of_squares, has_variance = drives.selectExpr(
        f"count(*) * ({variance_sql})", has_variance_sql
    ).first()
    if has_variance:
        clustered = _fit_kmeans(
            drives, num_clusters, target_cost_ratio * sum_of_squares, max_runs
        ).transform(drives)
    else:
        clustered = drives.withColumn("cluster_id", F.lit(0))
    summary = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("drives"),
        *[F.avg(column).alias(column) for column in SHARE_COLUMNS],
    )
    publish(summary, folder, "strategy_families")
    return clustered.drop("features")


def _fit_kmeans(
    drives: DataFrame, num_clusters: int, target_cost: float, max_runs: int
) -> KMeansModel:
    """Fit k-means on the distinct compound share vectors, weighted by drive count."""
    weighted_shares = checkpoint(
        drives.groupBy(*SHARE_COLUMNS)
        .count()
        .select(feature_vector(*SHARE_COLUMNS).alias("features"), "count")
    )
    k = min(num_clusters, weighted_shares.count())
    models = []
    for seed in range(max_runs):
        kmeans = KMeans(
            k=k, weightCol="count", predictionCol="cluster_id", tol=0.005, seed=seed
        )
        models.append(kmeans.fit(weighted_shares))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)

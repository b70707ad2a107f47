"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintlab.models.finish_position import backtest_finish_positions
from stintlab.models.lap_time import backtest_lap_times
from stintlab.models.pit_stop import backtest_pit_stops
from stintlab.plans import models
from stintlab.session import run_concurrently
from stintlab.sources.tables import TableReader
from tests.building import build_driver_laps, rows, write_tables
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows

QUERIES = (
    "lap_time_model",
    "pit_stop_model",
    "finish_position_model",
    "strategy_clusters",
)


def run_model_queries(spark, input_dir, output, **options) -> dict[str, pd.DataFrame]:
    def make_job(name):
        query = getattr(models, name)
        return lambda: query(
            spark, input_dir, model_folder=str(output / name), **options
        ).toArrow()

    names = [name for name in QUERIES if not options or name != "strategy_clusters"]
    results = run_concurrently(spark, *map(make_job, names))
    return {name: result.to_pandas() for name, result in zip(names, results)}


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def predictions(spark, sample, output) -> dict[str, pd.DataFrame]:
    return run_model_queries(spark, sample, output)


@pytest.fixture(scope="module")
def laps(sample) -> pd.DataFrame:
    statement = (
        "SELECT *, lap_time::DOUBLE AS time FROM lap_times JOIN races USING (race_id)"
    )
    with connect_duckdb(sample) as conn:
        return conn.sql(f"{statement} ORDER BY lap_id").df()


def test_lap_time_model_beats_circuit_median_baseline(predictions, laps, output):
    train_df = laps.query("season_id < 2023 and time > 0")
    test_df = laps.query("season_id >= 2023")
    assert sorted(predictions["lap_time_model"].lap_id) == list(test_df.lap_id)

    test_df = test_df.merge(predictions["lap_time_model"], on="lap_id").query(
        "time > 0"
    )
    circuit_medians = test_df.circuit_name.map(
        train_df.groupby("circuit_name").time.median()
    )
    baseline_error = (
        (test_df.time - circuit_medians.fillna(train_df.time.median())).abs().median()
    )
    model_error = (test_df.time - test_df.predicted).abs().median()
    assert model_error <= 0.6 * baseline_error
    scores = pd.read_parquet(output / "lap_time_model" / "scores").iloc[0]
    assert list(scores) == pytest.approx([model_error, baseline_error], abs=0.01)


def test_pit_stop_model_beats_tire_life_baseline(predictions, laps, output):
    join_keys = ["race_id", "driver_id", "lap_number"]
    test_df = predictions["pit_stop_model"].merge(
        laps.drop_duplicates(join_keys), on=join_keys
    )
    aucs = [
        roc_auc(test_df[column], test_df.stopped)
        for column in ("probability", "tire_life")
    ]
    assert aucs[0] >= aucs[1] + 0.05
    scores = pd.read_parquet(output / "pit_stop_model" / "scores").iloc[0]
    assert list(scores) == pytest.approx(aucs)


def test_finish_position_model_beats_median_baseline(predictions, output):
    finishers_df = predictions["finish_position_model"].query("final_position > 0")
    scores = pd.read_parquet(output / "finish_position_model" / "scores").iloc[0]
    errors = finishers_df.predicted - finishers_df.final_position
    assert scores.model_error == pytest.approx(errors.abs().mean())
    assert scores.model_error <= 0.75 * scores.baseline_error


def test_strategy_clusters_explain_most_variance(predictions, output):
    drives = predictions["strategy_clusters"]
    shares = drives.filter(like="_share")
    residuals = shares - shares.groupby(drives.cluster_id).transform("mean")
    assert set(drives.cluster_id) == set(range(6))
    assert (residuals**2).to_numpy().sum() <= 0.35 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert drives.groupby(list(shares)).cluster_id.nunique().max() == 1
    clusters_df = pd.read_parquet(output / "strategy_clusters" / "strategy_families")
    assert clusters_df.drives.sum() == len(drives)


def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample, predictions, tmp_path
):
    tables = TableReader(spark, sample)
    is_holdout = F.col("race_id").isin(
        [
            race_id
            for (race_id,) in collect_rows(
                tables.races.where("season_id >= 2023"), "race_id"
            )
        ]
    )

    def mask_holdout(df, column):
        return df.withColumn(column, F.when(is_holdout, 1).otherwise(F.col(column)))

    laps = mask_holdout(mask_holdout(tables.lap_times, "lap_time"), "position")
    results = mask_holdout(tables.race_results, "final_position")
    qualifying = tables.qualifying_results
    races = tables.races
    circuits = tables.circuits
    lap_backtest, finish_backtest = run_concurrently(
        spark,
        lambda: backtest_lap_times(laps, races, circuits, 2023, str(tmp_path / "laps")),
        lambda: backtest_finish_positions(
            qualifying, results, races, 2023, str(tmp_path / "end")
        ),
    )
    for backtest, name, columns in (
        (lap_backtest, "lap_time_model", ["lap_id", "predicted"]),
        (
            finish_backtest,
            "finish_position_model",
            ["race_id", "driver_id", "predicted"],
        ),
    ):
        expected = predictions[name][columns].itertuples(index=False, name=None)
        assert_same_rows(collect_rows(backtest.predictions, *columns), expected)


def test_future_laps_do_not_leak_into_pit_stop_probability(
    spark, sample, predictions, tmp_path
):
    tables = TableReader(spark, sample)
    laps = tables.lap_times.join(tables.races.select("race_id", "season_id"), "race_id")
    truncated_df = laps.where("season_id < 2023 OR lap_number <= 21").withColumn(
        "tire_life",
        F.expr("if(season_id >= 2023 AND lap_number = 21, sign(tire_life), tire_life)"),
    )
    backtest = backtest_pit_stops(
        truncated_df.drop("season_id"),
        tables.races,
        tables.circuits,
        2023,
        str(tmp_path),
    )
    expected = (
        predictions["pit_stop_model"].query("lap_number <= 20").drop(columns="stopped")
    )
    assert_same_rows(
        collect_rows(backtest.predictions, *expected), expected.itertuples(False, None)
    )


def seasons(num_races: int) -> list[dict]:
    """Build race rows across three circuits, with the last three races in the holdout season."""
    races = [
        (n, 2022 + (n >= num_races - 3), f"circuit {n % 3}") for n in range(num_races)
    ]
    return rows("race_id season_id circuit_name", *races)


def test_lap_time_model_fits_long_laps_and_old_tires_without_clipping(spark, tmp_path):
    def lap_time(race: int, age: int) -> float:
        return round(1200 + 4000 * (race % 3) + 0.05 * age, 3)

    def build_laps(race: int) -> list[dict]:
        return build_driver_laps(
            race,
            "AAA",
            *[(lap_time(race, age), 1, "HARD", age) for age in range(1, 201)],
        )

    outlier_laps = build_driver_laps(
        0, "BBB", (999_999, 1, "HARD", 3), (1205, 1, "HARD", 2**31 - 1)
    )
    normal_laps = [lap for race in range(9) for lap in build_laps(race)]
    input_dir = write_tables(
        tmp_path, races=seasons(9), lap_times=normal_laps + outlier_laps
    )
    result_df = models.lap_time_model(
        spark, input_dir, model_folder=f"{input_dir}/model"
    ).toPandas()
    baseline_error = np.median(
        [abs(lap_time(0, age) - lap_time(0, 100.5)) for age in range(1, 201)]
    )
    assert (
        result_df.predicted - result_df.lap_time.astype(float)
    ).abs().max() <= 0.1 * baseline_error
    scores = pd.read_parquet(f"{input_dir}/model/scores").iloc[0]
    assert scores.baseline_error == pytest.approx(baseline_error, abs=0.03)


def test_finish_position_model_fits_large_grids_and_is_robust_to_outliers(
    spark, tmp_path
):
    entries = [
        (n, f"{car:03}", (car + 7 * n) % 200 + 1)
        for n in range(11)
        for car in range(200)
    ]
    grid = rows(
        "race_id driver_id grid_position", *entries, (0, "X", 5), (1, "X", 10**9)
    )
    results = rows(
        "race_id driver_id final_position", *entries, (0, "X", 10**9), (1, "X", 5)
    )
    tables = {"races": seasons(11), "qualifying_results": grid, "race_results": results}
    input_dir = write_tables(tmp_path, **tables)
    result_df = models.finish_position_model(
        spark, input_dir, model_folder=f"{input_dir}/model"
    ).toPandas()
    assert (result_df.predicted - result_df.final_position).abs().mean() < 1
    scores = pd.read_parquet(f"{input_dir}/model/scores").iloc[0]
    assert (
        scores.baseline_error == (result_df.final_position - 100.5).abs().mean() == 50
    )


def test_pit_stop_model_predicts_stops_after_very_long_stints(spark, tmp_path):
    stints = [("SOFT", 80), ("HARD", 120), ("SOFT", 80), ("HARD", 30)]
    laps = [
        (90, 1, compound, age)
        for compound, length in stints
        for age in range(1, length + 1)
    ]
    drives = [
        build_driver_laps(race, f"{car:03}", *laps[car:])
        for race in range(9)
        for car in range(40)
    ]
    input_dir = write_tables(
        tmp_path, races=seasons(9), lap_times=[x for d in drives for x in d]
    )
    result_df = models.pit_stop_model(spark, input_dir).toPandas()
    assert roc_auc(result_df.probability, result_df.stopped) > 0.995


def test_predictions_are_finite_for_edge_case_input(spark, hostile, tmp_path):
    results = run_model_queries(spark, hostile, tmp_path)
    assert all(len(result_df) for result_df in results.values())
    assert np.isfinite(results["lap_time_model"].predicted).all()
    assert results["pit_stop_model"].probability.between(0, 1).all()
    assert (
        results["finish_position_model"]
        .predicted.between(1, math.inf, inclusive="left")
        .all()
    )
    assert results["strategy_clusters"].cluster_id.between(0, 5).all()


def test_predictions_are_null_without_training_data(spark, hostile, tmp_path):
    for result_df in run_model_queries(
        spark, hostile, tmp_path, first_season=1900
    ).values():
        assert len(result_df)
        assert result_df.iloc[:, -1].isna().all()


def test_each_compound_mix_gets_own_cluster_when_fewer_mixes_than_clusters(
    spark, tmp_path
):
    soft = (80, 1, "SOFT", 1)
    hard = (80, 1, "HARD", 1)
    laps = [
        *build_driver_laps(1, "AAA", soft),
        *build_driver_laps(1, "BBB", soft),
        *build_driver_laps(1, "CCC", soft, hard),
    ]
    clusters_df = models.strategy_clusters(
        spark, write_tables(tmp_path, lap_times=laps)
    )
    cluster_by_driver = dict(collect_rows(clusters_df, "driver_id", "cluster_id"))
    assert (
        cluster_by_driver["AAA"] == cluster_by_driver["BBB"] != cluster_by_driver["CCC"]
    )

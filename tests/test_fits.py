"""Tests for model fits and estimates against NumPy reference solutions on small tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from stintlab.analysis import pace, ratings, robust_wear, wear
from stintlab.plans.shared_sql import LAPS, WEAR_LAPS
from stintlab.schemas import LAP_TIMES, RACES
from stintlab.sources.tables import TableReader
from tests.building import build_driver_laps, create_df, fuel_penalty, rows
from tests.comparing import assert_same_rows, query_duckdb, collect_rows

# From this lap on the tank is empty, so fuel-corrected and raw lap times are equal.
EMPTY_TANK_LAP = 70


def build_compound_laps(compound: str, *points: tuple[int, float]) -> list[dict]:
    return rows(
        "tire_life lap_time",
        *points,
        race_id=1,
        lap_number=EMPTY_TANK_LAP,
        tire_compound=compound,
    )


def compute_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss via iteratively reweighted least squares (slow but reliable)."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.ones(len(x))
    for _ in range(400):
        weighted = design.T * weights
        residuals = y - design @ np.linalg.solve(weighted @ design, weighted @ y)
        weights = 1 / np.maximum(np.abs(residuals), 1)
    return huber_loss(residuals)


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()
    )


def test_underdetermined_fits_return_null(spark):
    laps = [
        *build_compound_laps("one age", (3, 80.1), (3, 80.2), (3, 80.4)),
        *build_compound_laps("two ages", (1, 80), (2, 81), (9, 200)),
        *build_compound_laps("flat", (1, 80.1), (2, 80.1), (3, 80.1)),
    ]
    laps_df = create_df(spark, LAP_TIMES, laps)
    assert_same_rows(
        collect_rows(wear.degradation_curves(laps_df, "linear").drop("race_id")),
        [
            ("one age", 3, None, None, None),
            ("two ages", 2, 79.0, 1.0, 1.0),
            ("flat", 3, 80.1, 0.0, None),
        ],
    )
    assert_same_rows(
        collect_rows(
            wear.degradation_curves(laps_df, "quadratic"), "tire_compound", "c2", "r2"
        ),
        [("one age", None, None), ("two ages", None, None), ("flat", 0.0, None)],
    )


def test_quadratic_fit_is_numerically_stable_at_high_tire_age(spark):
    points = [(age, 80 + 0.25 * (age - 5000) ** 2) for age in (4999, 5000, 5001, 5002)]
    fit_df = wear.fit_quadratic_curves(
        create_df(spark, LAP_TIMES, build_compound_laps("SOFT", *points))
    )
    assert_same_rows(
        collect_rows(fit_df, "c0", "c1", "c2", "r2"),
        [(6_250_080.0, -2500.0, 0.25, 1.0)],
    )


def test_rejects_unknown_wear_model(spark):
    with pytest.raises(ValueError, match="cubic"):
        wear.degradation_curves(create_df(spark, LAP_TIMES, []), "cubic")


def test_fuel_and_wear_effects_are_identifiable_only_with_pit_stop(spark):
    def build_laps(race_id, tire_ages):
        times = [
            80 + fuel_penalty(lap) + age / 10
            for lap, age in enumerate(tire_ages, start=1)
        ]
        return build_driver_laps(
            race_id,
            "AAA",
            *[(round(t, 3), 1, "SOFT", a) for t, a in zip(times, tire_ages)],
        )

    laps_df = create_df(
        spark,
        LAP_TIMES,
        [*build_laps(1, [1, 2, 3, 1, 2]), *build_laps(2, [1, 2, 3, 4, 5])],
    )
    races_df = create_df(
        spark, RACES, rows("race_id circuit_name", (1, "with stop"), (2, "no stop"))
    )
    assert_same_rows(
        collect_rows(wear.fuel_effect(laps_df, races_df)),
        [("with stop", 5, 0.03, 0.1), ("no stop", 5, None, None)],
    )


@pytest.mark.parametrize("seed", range(12))
def test_huber_fit_minimizes_loss(seed):
    rng = np.random.default_rng(seed)
    x = np.append(rng.integers(1, 40, rng.integers(1, 60)), 41).astype(float)
    y = 0.1 * x + rng.standard_cauchy(len(x)) * rng.choice([0.01, 1, 50])
    loss, intercept, slope = robust_wear.fit_huber_line(x, y, np.ones(len(x)))
    assert loss == pytest.approx(huber_loss(y - intercept - slope * x), abs=1e-9)
    assert loss <= compute_min_huber_loss(x, y) * (1 + 1e-9) + 1e-9


def test_robust_degradation_loss_is_within_tolerance(spark, hostile):
    points = defaultdict(list)
    statement = f"""WITH {WEAR_LAPS} SELECT circuit_name, tire_compound, tire_life, y
        FROM wear_laps JOIN races USING (race_id)"""
    for circuit, compound, *point in query_duckdb(hostile, statement):
        points[circuit, compound].append(point)

    tables = TableReader(spark, hostile)
    fits = collect_rows(robust_wear.robust_degradation(tables.lap_times, tables.races))
    assert len(fits) == len(points)
    for circuit, compound, n, c0, c1, loss in fits:
        x, y = np.array(points[circuit, compound]).T
        assert n == len(x)
        if len(set(x)) < 2:
            assert (c0, c1, loss) == (None, None, None)
        else:
            assert loss == pytest.approx(huber_loss(y - c0 - c1 * x), abs=1e-9)
            assert loss <= compute_min_huber_loss(x, y) * 1.0001 + 1e-6


def test_ratings_match_direct_least_squares_solution(spark, hostile, monkeypatch):
    monkeypatch.setattr(ratings, "MAX_BROADCAST_DRIVERS", 0)
    statement = f"""WITH {LAPS} SELECT race_id, driver_id, ln(median(lap_time::DOUBLE)) FROM laps
        WHERE lap_time > 0 GROUP BY ALL HAVING count(*) >= 10"""
    race_ids, driver_ids, log_paces = map(
        np.array, zip(*query_duckdb(hostile, statement))
    )
    unique_drivers = np.unique(driver_ids)
    driver_one_hot = driver_ids[:, None] == unique_drivers
    design = np.hstack([driver_one_hot, race_ids[:, None] == np.unique(race_ids)])
    ridge = np.eye(len(unique_drivers), design.shape[1])
    solution = np.linalg.lstsq(
        np.vstack([design, ridge]), np.append(log_paces, 0.0 * ridge[:, 0])
    )[0]

    assert_same_rows(
        collect_rows(
            ratings.driver_pace_ratings(TableReader(spark, hostile).lap_times)
        ),
        zip(
            unique_drivers.tolist(),
            driver_one_hot.sum(axis=0).tolist(),
            np.exp(solution).tolist(),
        ),
    )


def test_sole_driver_is_rated_average_and_driver_below_min_laps_is_excluded(spark):
    lap = (80, 1, "SOFT", 1)
    laps_df = create_df(
        spark,
        LAP_TIMES,
        [
            *build_driver_laps(1, "AAA", *[lap] * 10),
            *build_driver_laps(1, "BBB", *[lap] * 9),
        ],
    )
    assert collect_rows(ratings.driver_pace_ratings(laps_df)) == [("AAA", 1, 1.0)]


@pytest.fixture(scope="module")
def track(spark):
    """Build 3,000 soft laps with times increasing by ID, three hard laps and some invalid laps."""
    laps = [
        *build_compound_laps(
            "SOFT", *[(1 + i % 30, (70_000 + i) / 1000) for i in range(1, 3001)]
        ),
        *build_compound_laps("HARD", (1, 90), (2, 91), (3, 92), (0, 93), (4, None)),
        *build_compound_laps(None, (1, 90)),
    ]
    laps_with_ids = [{"lap_id": i, **lap} for i, lap in enumerate(laps)]
    shuffled_laps = random.Random(3).sample(laps_with_ids, len(laps_with_ids))
    races_df = create_df(spark, RACES, [{"race_id": 1}])
    return (
        create_df(spark, LAP_TIMES, laps_with_ids),
        create_df(spark, LAP_TIMES, shuffled_laps),
        races_df,
    )


def test_quantiles_are_within_rank_error_tolerance(track):
    laps_df, _, races_df = track
    hard_row, soft_row = sorted(
        collect_rows(pace.lap_time_quantiles(laps_df, races_df).drop("circuit_name"))
    )
    assert hard_row == ("HARD", 4, 90, 91, 93, 93)
    ranks = [int((lap_time - 70) * 1000) for lap_time in soft_row[2:]]
    assert ranks == pytest.approx([300, 1500, 2700, 2970], abs=0.002 * 3000 + 1)


def test_chart_sample_is_uniform_weighted_and_deterministic(track):
    laps_df, shuffled_df, races_df = track
    sample = collect_rows(pace.degradation_chart_sample(laps_df, races_df))
    soft_rows = [row for row in sample if row[2] == "SOFT"]

    assert len({row[0] for row in soft_rows}) == 200
    assert {(row[2], row[-1]) for row in sample} == {("SOFT", 15.0), ("HARD", 1.0)}
    normalized_ranks = np.sort([row[0] / 3000 for row in soft_rows])
    assert np.abs(normalized_ranks - np.arange(200) / 200).max() < 0.12
    assert_same_rows(
        collect_rows(pace.degradation_chart_sample(shuffled_df, races_df)), sample
    )
    assert set(
        collect_rows(pace.degradation_chart_sample(laps_df, races_df, seed=1))
    ) != set(sample)

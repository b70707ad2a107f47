"""Tests for the pit plan search against brute-force enumeration."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import pytest

from stintlab.analysis import pit_plans
from stintlab.analysis.pit_search import (
    Plan,
    WearLine,
    find_pareto_plans,
    find_fastest_remaining_plans,
    find_fastest_plan,
)
from stintlab.schemas import LAP_TIMES
from tests.building import build_driver_laps, create_df, fuel_penalty
from tests.comparing import assert_same_rows, collect_rows

MARGIN = pit_plans.MIN_SAVING_SECONDS


def compute_plan_time(
    wear_lines: Sequence[WearLine], stints: Sequence[tuple[str, int]], pit_loss: float
) -> float:
    line_by_compound = {line.tire_compound: line for line in wear_lines}
    assert all(
        1 <= length <= line_by_compound[compound].max_tire_life
        for compound, length in stints
    )
    tire_states = [
        (line_by_compound[compound], age)
        for compound, length in stints
        for age in range(1, length + 1)
    ]
    return sum(line.c0 + line.c1 * age for line, age in tire_states) + pit_loss * (
        len(stints) - 1
    )


def enumerate_stint_splits(
    wear_lines: Sequence[WearLine], num_laps: int
) -> Iterator[list[tuple[str, int]]]:
    if not num_laps:
        yield []
    for line in wear_lines:
        for first_length in range(1, min(num_laps, line.max_tire_life) + 1):
            for remaining_stints in enumerate_stint_splits(
                wear_lines, num_laps - first_length
            ):
                yield [(line.tire_compound, first_length), *remaining_stints]


def enumerate_plans(
    wear_lines: Sequence[WearLine], num_laps: int, pit_loss: float
) -> list[Plan]:
    return [
        Plan(compute_plan_time(wear_lines, stints, pit_loss), stints)
        for stints in enumerate_stint_splits(wear_lines, num_laps)
    ]


def compute_pareto_frontier(
    plans: Sequence[Plan], max_stops: int
) -> list[tuple[int, int, float]]:
    best_times: dict[tuple[int, int], float] = {}
    for plan in sorted(plans, reverse=True):
        if plan.stops <= max_stops:
            best_times[plan.stops, plan.longest_stint] = plan.total_time
    return [
        (*key, time)
        for key, time in best_times.items()
        if all(
            time < other_time - MARGIN
            for other_key, other_time in best_times.items()
            if other_key != key and other_key[0] <= key[0] and other_key[1] <= key[1]
        )
    ]


def generate_random_race(seed: int) -> tuple[list[WearLine], int, float]:
    """Generate random wear lines, a lap count and a pit loss.

    Wear rates may be steep, zero or negative. Integer base lap times make ties common.
    """
    rng = random.Random(seed)
    wear_lines = [
        WearLine(
            compound,
            rng.randint(78, 82),
            rng.choice((-0.5, 0, 1, 3)),
            rng.randint(1, 9),
        )
        for compound in rng.sample(("SOFT", "MEDIUM", "HARD"), rng.randint(1, 3))
    ]
    return wear_lines, rng.randint(1, 7), rng.choice((0.0, 2.0, 22.0))


@pytest.mark.parametrize("seed", range(30))
def test_plan_search_matches_brute_force(seed):
    wear_lines, num_laps, pit_loss = generate_random_race(seed)
    all_plans = enumerate_plans(wear_lines, num_laps, pit_loss)
    fastest_plan = find_fastest_plan(wear_lines, num_laps, pit_loss)
    pareto_plans = list(find_pareto_plans(wear_lines, num_laps, pit_loss, 3, MARGIN))

    assert fastest_plan.total_time == pytest.approx(min(all_plans).total_time)
    assert_same_rows(
        [(plan.stops, plan.longest_stint, plan.total_time) for plan in pareto_plans],
        compute_pareto_frontier(all_plans, 3),
    )
    for plan in (fastest_plan, *pareto_plans):
        assert sum(length for _, length in plan.stints) == num_laps
        assert compute_plan_time(wear_lines, plan.stints, pit_loss) == pytest.approx(
            plan.total_time
        )


@pytest.mark.parametrize("seed", range(15))
def test_remaining_plan_on_used_tires_matches_brute_force(seed):
    wear_lines, num_laps, pit_loss = generate_random_race(seed)
    current_line, age = wear_lines[0], seed % 5
    candidate_times = [
        sum(
            current_line.c0 + current_line.c1 * (age + lap)
            for lap in range(1, laps_before_stop + 1)
        )
        + pit_loss
        + min(
            enumerate_plans(wear_lines, num_laps - laps_before_stop, pit_loss)
        ).total_time
        for laps_before_stop in range(
            min(num_laps, max(current_line.max_tire_life - age, 0)) + 1
        )
    ]
    car_states = [
        (num_laps + extra_laps, current_line.tire_compound, age)
        for extra_laps in (3, 0)
    ]
    _, plan = find_fastest_remaining_plans(wear_lines, pit_loss, car_states)
    assert plan.total_time == pytest.approx(min(candidate_times))
    assert sum(length for _, length in plan.stints) == num_laps


WEAR_LINES = [WearLine("SOFT", 78.0, 1.5, 4), WearLine("HARD", 82.0, 0.25, 7)]


def build_laps_from_wear_lines(
    race_id: int, driver_id: str, *stints: tuple[WearLine, int]
) -> list[dict]:
    tire_states = [
        (line, age) for line, length in stints for age in range(1, length + 1)
    ]
    laps = [
        (
            round(line.c0 + line.c1 * age + fuel_penalty(lap), 3),
            1,
            line.tire_compound,
            age,
        )
        for lap, (line, age) in enumerate(tire_states, start=1)
    ]
    return build_driver_laps(race_id, driver_id, *laps)


@pytest.fixture(scope="module")
def lap_times(spark):
    """Build a seven-lap race whose fit matches ``WEAR_LINES``, a wet race and a one-lap race."""
    soft, hard = WEAR_LINES
    laps = [
        *build_laps_from_wear_lines(1, "AAA", (soft, 4), (hard, 3)),
        *build_laps_from_wear_lines(1, "BBB", (hard, 7)),
        *build_laps_from_wear_lines(1, "OUT", (soft, 2)),
        *build_laps_from_wear_lines(
            1, "ODD", (hard, 6), (WearLine("MEDIUM", 80.0, 0.0, 1), 1)
        ),
        *build_laps_from_wear_lines(1, "OLD", (WearLine("SOFT", 120.0, 0.0, 7), 7)),
        *build_laps_from_wear_lines(2, "AAA", (WearLine("WET", 95.0, 0.1, 5), 5)),
        *build_laps_from_wear_lines(3, "AAA", (soft, 1)),
    ]
    return create_df(spark, LAP_TIMES, laps)


def test_optimal_pit_plan_skips_races_without_dry_wear_line(lap_times):
    best_plan = min(enumerate_plans(WEAR_LINES, 7, 2.0))
    result_df = pit_plans.optimal_pit_plan(lap_times, pit_loss=2.0)
    assert_same_rows(
        collect_rows(result_df.drop("plan")),
        [(1, 7, best_plan.total_time, best_plan.stops)],
    )


def test_tradeoffs_match_brute_force_pareto_frontier(lap_times):
    result_df = pit_plans.pit_plan_tradeoffs(lap_times, max_stops=4, pit_loss=2.0)
    assert_same_rows(
        collect_rows(result_df, "stops", "longest_stint", "total_time"),
        compute_pareto_frontier(enumerate_plans(WEAR_LINES, 7, 2.0), 4),
    )


def test_plan_regret_returns_regret_or_reason_for_every_drive(lap_times):
    best_time = min(enumerate_plans(WEAR_LINES, 7, 2.0)).total_time
    regret_df = pit_plans.plan_regret(lap_times, pit_loss=2.0)
    assert_same_rows(
        collect_rows(regret_df, "driver_id", "plan", "regret", "reason"),
        [
            (
                "AAA",
                "SOFT:4>HARD:3",
                compute_plan_time(WEAR_LINES, [("SOFT", 4), ("HARD", 3)], 2.0)
                - best_time,
                None,
            ),
            (
                "BBB",
                "HARD:7",
                compute_plan_time(WEAR_LINES, [("HARD", 7)], 2.0) - best_time,
                None,
            ),
            ("OUT", "SOFT:2", None, "incomplete"),
            ("ODD", "HARD:6>MEDIUM:1", None, "unfitted_compound"),
            ("OLD", "SOFT:7", None, "beyond_tire_life"),
            ("AAA", "WET:5", None, "no_wear_line"),
            ("AAA", "SOFT:1", None, "no_wear_line"),
        ],
    )


@pytest.mark.parametrize(
    "wear, windows", [(0.2, [(8, 12)]), (-0.05, [(1, 2), (18, 19)])]
)
def test_one_stop_windows_contain_exactly_the_laps_within_tolerance(
    spark, wear, windows
):
    line = WearLine("HARD", 90.0, wear, 20)
    plan_times = {
        n: compute_plan_time([line], [("HARD", n), ("HARD", 20 - n)], 22.0)
        for n in range(1, 20)
    }
    near_optimal_laps = [
        lap for lap, time in plan_times.items() if time <= min(plan_times.values()) + 1
    ]
    assert near_optimal_laps == [
        lap for start, end in windows for lap in range(start, end + 1)
    ]

    result_df = pit_plans.one_stop_windows(
        create_df(spark, LAP_TIMES, build_laps_from_wear_lines(1, "A", (line, 20)))
    )
    expected = [(*window, min(plan_times.values())) for window in windows]
    assert_same_rows(collect_rows(result_df, "opens", "closes", "total_time"), expected)

"""Tests that every car in a live race gets a pit advice row, even when data is missing."""

from __future__ import annotations

import pytest

from stintlab.analysis import advice
from stintlab.schemas import LAP_TIMES, RACES, RAW_DISTANCES, RAW_LAPS, RAW_SCHEDULE
from tests.building import build_driver_laps, create_df, fuel_penalty, rows
from tests.comparing import assert_same_rows, collect_rows

ADVICE_COLUMNS = (
    "round_number",
    "driver_id",
    "status",
    "race_laps",
    "distance_source",
    "plan",
)


def seconds(lap: int) -> float:
    return round(80 + 0.01 * lap + fuel_penalty(lap), 3)


def car(
    round_number: int, driver_code: str, lap_numbers, compound: str | None = "HARD"
) -> list[dict]:
    laps = [(lap, round(seconds(lap) * 1e6), lap) for lap in lap_numbers]
    common_fields = {
        "year": 2023,
        "round_number": round_number,
        "driver_code": driver_code,
        "compound": compound,
    }
    return rows("lap_number lap_time tire_life", *laps, **common_fields)


@pytest.fixture(scope="module")
def advise(spark):
    schedule = rows(
        "round_number location", *[(n, "Short") for n in range(1, 8)], year=2023
    )
    scheduled_laps = [(4, 99), (4, 12), (4, 0), (5, 5), (6, 3), (7, 2**31 - 1)]
    scheduled_laps = rows("round_number scheduled_laps", *scheduled_laps, year=2023)
    distances_df = create_df(spark, RAW_DISTANCES, scheduled_laps)
    events_df = advice.build_event_metadata(
        create_df(spark, RAW_SCHEDULE, schedule), distances_df
    )
    races_df = create_df(
        spark, RACES, rows("race_id circuit_name", (1, "Short"), (2, "Long"))
    )

    def get_recommendations(historical_lap_counts: list[int], *laps_by_car: list[dict]):
        historical_laps = [
            build_driver_laps(
                race_id,
                "OLD",
                *[(seconds(lap), 1, "HARD", lap) for lap in range(1, lap_count + 1)],
            )
            for race_id, lap_count in enumerate(historical_lap_counts, start=1)
        ]
        history = advice.compute_historical_stats(
            create_df(spark, LAP_TIMES, sum(historical_laps, [])), races_df
        )
        laps_df = advice.prepare_feed_laps(
            create_df(spark, RAW_LAPS, sum(laps_by_car, []))
        )
        return collect_rows(
            advice.recommend_pit_plans(laps_df, events_df, history), *ADVICE_COLUMNS
        )

    return get_recommendations


def test_reports_status_and_distance_source_for_each_car(advise):
    five_laps = range(1, 6)
    actual = advise(
        [10, 30],
        car(1, "AAA", five_laps),
        car(1, "LAP", [1]),
        car(1, "ODD", five_laps, "test_unknown"),
        car(1, "NIL", five_laps, None),
        car(1, "JMP", [*five_laps, 70_000]),
        car(1, "BAD", [70_000]),
        car(2, "AAA", range(1, 16)),
        car(3, "AAA", range(1, 41)),
        car(4, "AAA", five_laps),
        car(5, "AAA", five_laps),
        car(5, "LAP", range(1, 5)),
        car(6, "AAA", five_laps),
        car(7, "AAA", five_laps),
    )
    assert_same_rows(
        actual,
        [
            (1, "AAA", "advised", 10, "circuit", "HARD:5"),
            (1, "LAP", "advised", 10, "circuit", "HARD:9"),
            (1, "ODD", "unknown_tires", 10, "circuit", None),
            (1, "NIL", "unknown_tires", 10, "circuit", None),
            (1, "JMP", "advised", 10, "circuit", "HARD:5"),
            (1, "BAD", "stray_lap", 10, "circuit", None),
            (2, "AAA", "advised", 30, "all_circuits", "HARD:0>HARD:15"),
            (3, "AAA", "advised", 60, "horizon", "HARD:0>HARD:20"),
            (4, "AAA", "advised", 12, "announced", "HARD:1>HARD:6"),
            (5, "AAA", "finished", 5, "announced", None),
            (5, "LAP", "finished", 5, "announced", None),
            (6, "AAA", "advised", 10, "circuit", "HARD:5"),
            (7, "AAA", "too_far", 2**31 - 1, "announced", None),
        ],
    )


def test_falls_back_to_current_race_without_history(advise):
    assert_same_rows(
        advise([], car(1, "AAA", range(1, 4)), car(99, "AAA", [1])),
        [
            (1, "AAA", "advised", 23, "horizon", "HARD:20"),
            (99, "AAA", "no_wear_line", 21, "horizon", None),
        ],
    )

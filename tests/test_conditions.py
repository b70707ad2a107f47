"""Tests for safety car, rain and traffic detection on synthetic races."""

from __future__ import annotations

from stintlab.analysis import conditions
from stintlab.schemas import LAP_TIMES, RACES
from tests.building import build_driver_laps, create_df, fuel_penalty, rows
from tests.comparing import assert_same_rows, collect_rows


def race(race_id: int, num_cars: int, slow=(), change=("SOFT", "HARD")) -> list[dict]:
    """Build 20 laps per car at 80 s (112 s if in ``slow``); pitting adds 14 s to laps 8 and 9."""
    laps = [
        (
            80 + 32 * (lap in slow) + 14 * (lap in (8, 9)),
            1,
            change[lap > 8],
            lap - 8 * (lap > 8),
        )
        for lap in range(1, 21)
    ]
    return [
        lap
        for i in range(num_cars)
        for lap in build_driver_laps(race_id, f"CA{i}", *laps)
    ]


def test_distinguishes_safety_cars_from_pit_stops_and_rain(spark):
    laps_df = create_df(
        spark,
        LAP_TIMES,
        [
            *race(1, 5),
            *race(2, 5, slow=range(7, 11)),
            *race(3, 2, slow=[3]),
            *race(4, 5, slow=range(1, 9), change=("INTERMEDIATE", "MEDIUM")),
            *race(5, 3, slow=[2, 15, 16]),
        ],
    )
    assert_same_rows(
        collect_rows(conditions.safety_car_periods(laps_df)),
        [(2, 7, 10, 119 / 80, 5), (5, 2, 2, 1.4, 0), (5, 15, 16, 1.4, 0)],
    )
    assert_same_rows(
        collect_rows(conditions.wet_periods(laps_df)),
        [(4, 1, 8, (112 + 14 / 8) / 80, 5)],
    )


def test_traffic_cost_recovers_known_delay_despite_missing_leader_times(spark):
    def build_laps(race_id, driver_code, position, time_deltas):
        laps = [
            (
                None if delta is None else round(80 + delta + fuel_penalty(lap), 3),
                position,
                "HARD",
                lap,
            )
            for lap, delta in enumerate(time_deltas, start=1)
        ]
        return build_driver_laps(race_id, driver_code, *laps)

    # The follower starts laps 3 and 4 in traffic, and 2 and 5 far behind. The leader's outlier laps
    # set up those gaps and are too far off its pace to be counted. In race 2 all gaps are unknown.
    leader_deltas = [0, 10, 0, -10, 0, None, 0, 0, 0]
    follower_deltas = [10.2, 0, 0.4, 0.4, 0]
    unknown_gap_laps = [
        *build_laps(2, "AAA", 1, [None, None, None]),
        *build_laps(2, "BBB", 2, [0, 0.4, 0.8]),
    ]
    known_gap_laps = [
        *build_laps(1, "AAA", 1, leader_deltas),
        *build_laps(1, "BBB", 2, follower_deltas),
    ]
    laps_df = create_df(spark, LAP_TIMES, known_gap_laps + unknown_gap_laps)
    races_df = create_df(
        spark, RACES, rows("race_id circuit_name", (1, "Ring"), (2, "Ring"))
    )
    ((_, traffic_laps, clear_laps, unmeasured_laps, time_lost),) = collect_rows(
        conditions.traffic_cost(laps_df, races_df)
    )
    assert (traffic_laps, clear_laps, unmeasured_laps) == (2, 7, 2)
    assert_same_rows([[time_lost]], [[0.4]])

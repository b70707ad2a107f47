"""Tests for strategy, wear, pace and audit queries against hand-calculated results."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import partial

import pytest

from stintlab import schemas
from stintlab.ingest import audits
from stintlab.plans.catalog import named_queries
from stintlab.sources.tables import TableReader
from tests.building import build_driver_laps, rows, write_parquet_file, write_tables
from tests.comparing import assert_same_rows, collect_rows

S, H = "SOFT", "HARD"
RACES = rows(
    "race_id season_id round_number circuit_name",
    (1, 2023, 1, "Ring"),
    (2, 2022, 1, "Ring"),
    (3, 2023, 3, None),
)

# In race 1, AAA undercuts BBB, CCC ties with AAA without pitting, and OUT has one null lap time
# and missing laps. The last row is a later duplicate that must be ignored. Race 2 has no lap 2.
BATTLE_TABLES = {
    "races": RACES,
    "lap_times": [
        *build_driver_laps(
            1,
            "AAA",
            (81, 2, S, 1),
            (90, 3, S, 2),
            (90, 3, H, 1),
            (80, 2, H, 2),
            (79, 1, H, 3),
        ),
        *build_driver_laps(
            1,
            "BBB",
            (80, 1, S, 1),
            (80, 1, S, 2),
            (92, 2, S, 3),
            (92, 3, H, 1),
            (80, 3, H, 2),
        ),
        *build_driver_laps(
            1,
            "CCC",
            *[
                (84, position, None, n + 1)
                for n, position in enumerate((3, 2, 1, 1, 1))
            ],
        ),
        *rows(
            "lap_number lap_time tire_compound",
            (1, 85, S),
            (2, None, S),
            (5, 85, S),
            race_id=1,
            driver_id="OUT",
        ),
        *rows(
            "lap_number tire_life",
            (1, 1),
            (3, 3),
            race_id=2,
            driver_id="AAA",
            lap_time=70,
        ),
        *build_driver_laps(1, "AAA", (60, 9, H, 9)),
    ],
}
BATTLE_EXPECTED = {
    "strategy_comparison": [
        (1, "?", 0, 1, 420.0, 0.0, 1),
        (1, "SOFT>HARD", 1, 2, 422.0, 2.0, 2),
        (2, "?", 0, 1, 140.0, 0.0, 1),
    ],
    "pareto_strategies": [
        (1, "AAA", 420, 3, math.sqrt(122 / 4)),
        (1, "CCC", 420, 5, 0.0),
        (2, "AAA", 140, 3, 0.0),
    ],
    "frequent_strategies": [("SOFT>HARD", 2, 5), ("?", 2, 5), ("SOFT", 1, 5)],
    "pit_windows": [(1, S, H, 2, 1, 1.0, 1)],
    "pit_stop_loss": [("Ring", 2, 21.0, 21.0)],
    "overtakes_by_track": [("Ring", 2, 3, 2, 1.5), (None, 1, 0, 0, 0.0)],
    "undercut_duels": [(1, "AAA", 2, "BBB", 3, True)],
    "race_gaps": [
        (1, "BBB", 1, 80, 1, 0, None),
        (1, "AAA", 1, 81, 2, 1, 1),
        (1, "CCC", 1, 84, 3, 4, 3),
        (1, "OUT", 1, 85, 4, 5, 1),
        (1, "BBB", 2, 160, 1, 0, None),
        (1, "CCC", 2, 168, 2, 8, 8),
        (1, "AAA", 2, 171, 3, 11, 3),
        (1, "BBB", 3, 252, 1, 0, None),
        (1, "CCC", 3, 252, 2, 0, 0),
        (1, "AAA", 3, 261, 3, 9, 9),
        (1, "CCC", 4, 336, 1, 0, None),
        (1, "AAA", 4, 341, 2, 5, 5),
        (1, "BBB", 4, 344, 3, 8, 3),
        (1, "AAA", 5, 420, 1, 0, None),
        (1, "CCC", 5, 420, 2, 0, 0),
        (1, "BBB", 5, 424, 3, 4, 4),
        (2, "AAA", 1, 70, 1, 0, None),
    ],
    "stint_length_summary": [
        (level, compound, *group_keys, *stats)
        for compound, *stats in ((S, 3, 8 / 3, 3.0, 3), (H, 2, 2.5, 2.5, 3))
        for level, *group_keys in (
            ("season", "Ring", 2023),
            ("circuit", "Ring", None),
            ("compound", None, None),
        )
    ],
    "compound_reach": [
        (compound, season, *counts)
        for compound, *counts in ((S, 8, 1, 3, 3), (H, 6, 1, 2, 2))
        for season in (2023, None)
    ],
    "lap_coverage": [
        (1, "AAA", 5, 5, 0, 0, 0, 0, 0),
        (1, "BBB", 5, 5, 0, 0, 0, 0, 0),
        (1, "CCC", 5, 5, 0, 0, 0, 5, 0),
        (1, "OUT", 3, 5, 2, 2, 1, 0, 0),
        (2, "AAA", 2, 3, 1, 1, 0, 2, 0),
    ],
}

# The fuel penalty is zero from lap 64. SOFT lap times rise by exactly 2% per lap, followed by a
# slow outlier. WET has one distinct tire_life value and a lap at exactly 107% of its best time.
wear_laps = partial(
    rows, "lap_number lap_time tire_compound tire_life", driver_id="AAA"
)
WEAR_TABLES = {
    "races": RACES,
    "circuits": rows("circuit_name length_km corners grip", ("Ring", 4.0, 12, 1.0)),
    "lap_times": [
        *wear_laps((71, 100, S, 1), (72, 102, S, 2), (73, 104.04, S, 3), race_id=1),
        *wear_laps((74, 120, S, 4), (75, None, H, 1), race_id=1),
        *wear_laps((71, 100, "WET", 5), (72, 107, "WET", 5), race_id=3),
    ],
}
MEAN, SLOPE = 306.04 / 3, 2.02
SOFT_TIMES = (100.0, 102.0, 104.04, 120.0)
SOFT_LAPS = [
    (n, time, MEAN + SLOPE * (n - 2)) for n, time in enumerate(SOFT_TIMES, start=1)
]
SOFT_SD = math.sqrt(sum((time - 106.51) ** 2 for _, time, _ in SOFT_LAPS) / 3)
WEAR_EXPECTED = {
    "degradation_exponential": [
        (1, S, 3, math.log(100 / 1.02), math.log(1.02), 1.0),
        (3, "WET", 2, None, None, None),
    ],
    "fitted_vs_actual": [
        *[
            (n, 1, "AAA", 70 + n, n < 4, time, fitted, time - fitted)
            for n, time, fitted in SOFT_LAPS
        ],
        (6, 3, "AAA", 71, True, 100.0, None, None),
        (7, 3, "AAA", 72, True, 107.0, None, None),
    ],
    "wear_curve_chart": [
        *[
            (1, S, n, 1, time, fitted, time, time, "exponential")
            for n, time, fitted in SOFT_LAPS[:3]
        ],
        (3, "WET", 5, 2, 103.5, None, None, None, None),
    ],
    "stint_metrics": [
        (1, "AAA", 1, S, 4, 106.51, 100, SOFT_SD, SLOPE),
        (1, "AAA", 2, H, 0, None, None, None, None),
        (3, "AAA", 1, "WET", 2, 103.5, 100, 7 / math.sqrt(2), None),
    ],
    "track_profile": [
        ("Ring", S, 4.0, 12, 1.0, 3, MEAN / 4, SLOPE),
        (None, "WET", None, None, None, 2, None, None),
    ],
}

build_sector_rows = partial(
    rows, "driver_id lap_time sector1_time sector2_time sector3_time", race_id=1
)
SECTOR_TABLES = {
    "lap_times": build_sector_rows(
        ("AAA", 62, 20, 21, 21),
        ("AAA", 61, 21, 20, 20),
        ("BBB", 59, 19, 20, 21),
        ("CCC", None, 30, 30, 30),
        ("DDD", 70, 0, -1, 20),
        (None, 1, 1, 1, 1),
    )
}
SECTOR_EXPECTED = {
    "sector_bests": [
        (1, "AAA", 20, 20, 20, 61, 60, 1, 1),
        (1, "BBB", 19, 20, 21, 59, 60, -1, 1),
        (1, "CCC", 30, 30, 30, None, 90, None, 3),
        (1, "DDD", None, None, 20, 70, None, None, None),
    ]
}

FEED_TABLES = {
    "races": RACES[:1],
    "drivers": rows(
        "driver_id driver_name team_id", ("AAA", "Ann", "GONE"), ("BBB", "Bo", None)
    ),
    "race_results": rows(
        "race_id driver_id", (1, "AAA"), (1, "AAA"), (9, None), (None, "aaa")
    ),
    "lap_times": build_driver_laps(
        1, "AAA", (80, 1, S, 1), (81, 1, S, 2), (None, 1, S, 3), (83, 1, S, 4)
    ),
    "raw_schedule": rows(
        "round_number event_name event_format",
        (5, "First Name", "conventional"),
        (1, "x" * 101, "conventional"),
        (5, None, "conventional"),
        (6, "Other Case", "Conventional"),
        year=2023,
    ),
    "raw_entrants": rows(
        "round_number driver_code full_name",
        (1, "AAA", "Ann"),
        (1, "AAA", None),
        (7, "LONG", "Too Long"),
        year=2023,
    ),
    "raw_results": rows(
        "abbreviation points",
        ("AAA", 999.995),
        ("ZZZ", math.nan),
        year=2023,
        round_number=1,
    ),
    "raw_laps": rows(
        "driver_code lap_number lap_time compound",
        ("AAA", 1.9, 80_000_400, S),
        ("AAA", 1.0, 99_000_000, H),
        ("AAA", 2.0, 81_000_500, None),
        ("AAA", 3.0, 0, None),
        ("AAA", 6.0, 85_000_000, S),
        (None, 1.0, 80_000_000, S),
        year=2023,
        round_number=1,
    ),
}
FACT_RULES = (
    "null_race",
    "null_driver",
    "unknown_race",
    "unknown_driver",
    "repeated_key",
)
FEED_EXPECTED = {
    "conventional_events": [(2023, 5, None, 1), (2023, 1, "x" * 101, 2)],
    "check_constraints": [
        ("schedule", 2, "name_long"),
        ("schedule", 3, "name_null"),
        ("schedule", 3, "repeated_key"),
        ("entrants", 2, "name_null"),
        ("entrants", 2, "repeated_key"),
        ("entrants", 3, "code_long"),
        ("entrants", 3, "unknown_race"),
        ("results", 1, "points_range"),
        ("results", 2, "unknown_driver"),
    ],
    "load_summary": [
        (2023, 1, 1, 4, 2, 3),
        *[(2023, n, 0, 0, 0, 0) for n in (5, 6, 7)],
    ],
    "reconcile_laps": [
        (1, "AAA", 2, "time_changed", 81, Decimal("81.001")),
        (1, "AAA", 4, "only_stored", 83, None),
        (1, "AAA", 6, "only_feed", None, 85),
    ],
    "audit_warehouse": [
        ("drivers", "unknown_team", 2, 1),
        *[("qualifying_results", rule, 0, 0) for rule in FACT_RULES],
        *[("race_results", rule, 4, 1) for rule in FACT_RULES],
        *[("lap_times", rule, 4, 0) for rule in FACT_RULES],
    ],
}

CASES = {
    name: (tables, expected)
    for tables, expected_by_query in (
        (BATTLE_TABLES, BATTLE_EXPECTED),
        (WEAR_TABLES, WEAR_EXPECTED),
        (SECTOR_TABLES, SECTOR_EXPECTED),
        (FEED_TABLES, FEED_EXPECTED),
    )
    for name, expected in expected_by_query.items()
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    actual_df = named_queries()[name](spark, write_tables(tmp_path, **tables))
    assert_same_rows(collect_rows(actual_df), expected)


def test_audit_counts_all_stint_and_race_violations(spark, tmp_path):
    stint_defaults = {
        "driver_id": "AAA",
        "stint_number": 1,
        "start_lap": 1,
        "end_lap": 1,
        "stint_length": 1,
    }
    stints = rows(
        "race_id avg_lap_time",
        (1, 80 + 1e-8),
        (2, 80.0),
        (2, 80.1),
        (3, None),
        (9, 80.0),
        **stint_defaults,
    )
    stints.append(stints[0] | {"driver_id": "X"})
    write_parquet_file(tmp_path / "stints.parquet", schemas.STINTS, stints)
    write_parquet_file(
        tmp_path / "seasons.parquet",
        schemas.SEASONS,
        [{"season_id": 2023, "year": 2023}],
    )
    data_dir = write_tables(
        tmp_path,
        races=[*RACES, RACES[0] | {"race_id": 4}],
        drivers=[{"driver_id": "AAA"}],
        lap_times=[
            lap
            for race in (1, 2, 3)
            for lap in build_driver_laps(race, "AAA", (80, 1, None, 1))
        ],
    )
    assert_same_rows(
        collect_rows(audits.audit_stints_races(TableReader(spark, data_dir))),
        [
            *[("stints", "stale", race, 1) for race in (1, 2, 3, 9)],
            ("stints", "missing", 3, 1),
            ("stints", "repeated_key", 2, 1),
            ("stints", "unknown_race", 9, 1),
            ("stints", "unknown_driver", 1, 1),
            ("races", "unknown_season", 2, 1),
            ("races", "repeated_key", 4, 1),
        ],
    )

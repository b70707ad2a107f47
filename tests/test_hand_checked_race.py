"""Test stints, reports and dashboard datasets against hand-computed results for a small race."""

from __future__ import annotations

import itertools
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlab.analysis import reports as analysis
from stintlab.operators.laps import unique_laps
from stintlab.operators.stints import build_stints
from stintlab.plans import dashboard, reports, stints
from stintlab.schemas import LAP_TIMES
from stintlab.sources.tables import TableReader
from tests.building import build_driver_laps, create_df, rows, write_tables
from tests.comparing import assert_same_rows, collect_rows

LAPS = [
    *build_driver_laps(
        1,
        "AAA",
        (90.0, 3, "SOFT", 1),
        (91.0, 2, "SOFT", 2),
        (95.0, 3, "HARD", 1),
        (None, 1, "HARD", 2),
        (92.0, 2, "HARD", 3),
        (93.0, 1, "HARD", 4),
    ),
    *build_driver_laps(
        1,
        "BBB",
        (89.5, 1, "MEDIUM", 1),
        (90.5, 1, "MEDIUM", 2),
        (91.5, 1, "MEDIUM", 3),
        (96.0, 3, "MEDIUM", 1),
        (90.0, 3, "MEDIUM", 2),
        (91.5, 2, "MEDIUM", 3),
    ),
    *build_driver_laps(
        1,
        "CCC",
        (90.25, 2, "SOFT", 1),
        (94.0, 3, None, None),
        (93.0, 2, None, None),
        (99.0, 2, "INTERMEDIATE", 1),
        (98.0, 1, "INTERMEDIATE", 2),
    ),
]


@pytest.fixture(scope="module")
def race(tmp_path_factory) -> str:
    """Write the tables for the race in LAPS, plus results with five finishes for Ann and four for Bo."""
    entry_keys = [
        (race_id, driver_id) for race_id in range(1, 6) for driver_id in ("AAA", "BBB")
    ]
    results = rows("race_id driver_id", *entry_keys, final_position=2)
    results[-1]["final_position"] = None
    qualifying = rows("race_id driver_id", *entry_keys, grid_position=5)
    qualifying[0]["grid_position"] = None
    return write_tables(
        tmp_path_factory.mktemp("race"),
        lap_times=LAPS,
        race_results=results,
        qualifying_results=qualifying,
        races=rows(
            "race_id season_id round_number race_name", (1, 2023, 1, "Harbour Cup")
        ),
        teams=rows("team_id team_name", ("HERON", "Heron")),
        drivers=rows(
            "driver_id driver_name",
            ("AAA", "Ann"),
            ("BBB", "Bo"),
            ("CCC", "Cy"),
            team_id="HERON",
        ),
    )


def test_stints_count_untimed_laps_and_merge_null_compounds(spark, race):
    assert_same_rows(
        collect_rows(TableReader(spark, race).stints.drop("race_id")),
        [
            ("AAA", 1, 1, 2, "SOFT", 2, 90.5),
            ("AAA", 2, 3, 6, "HARD", 4, 280 / 3),
            ("BBB", 1, 1, 6, "MEDIUM", 6, 91.5),
            ("CCC", 1, 1, 1, "SOFT", 1, 90.25),
            ("CCC", 2, 2, 3, None, 2, 93.5),
            ("CCC", 3, 4, 5, "INTERMEDIATE", 2, 98.5),
        ],
    )


def test_tire_set_stints_split_on_new_set_of_same_compound(spark, race):
    stints_df = stints.tire_set_stints(spark, race).filter("driver_id = 'BBB'")
    assert_same_rows(
        collect_rows(stints_df, "started_by", "start_lap"),
        [("start", 1), ("tire_reset", 4)],
    )


def test_undercut_effectiveness_drops_untimed_laps_before_comparing(spark, race):
    report_df = reports.undercut_effectiveness(spark, race).drop("race_name")
    assert collect_rows(report_df) == [("Ann", 3, 1.0), ("Cy", 2, 1.0)]


def test_undercut_masters_keeps_untimed_laps_and_applies_threshold(spark, race):
    reader = TableReader(spark, race)
    report_df = analysis.undercut_masters(reader.lap_times, reader.drivers, min_gains=2)
    assert_same_rows(
        collect_rows(report_df), [("Ann", 4 / 3), ("Cy", 1.0)], ordered=True
    )


def test_position_changes_reports_fastest_lap_with_position_change(spark, race):
    report_df = reports.position_changes(spark, race).drop("race_name")
    assert collect_rows(report_df) == [
        ("Ann", 5, 91),
        ("Cy", 3, 93),
        ("Bo", 2, Decimal("91.5")),
    ]


def test_compound_performance_uses_sample_stddev(spark, race):
    report_rows = collect_rows(reports.compound_performance(spark, race))
    assert [row[0] for row in report_rows] == ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE"]
    assert report_rows[-1][1:] == pytest.approx((2, 98.5, 0.5**0.5))


def test_null_grid_position_counts_toward_minimum_races(spark, race):
    assert collect_rows(reports.qualifying_vs_race(spark, race)) == [
        ("Ann", "Heron", 5.0, 2.0, 3.0)
    ]


def test_headline_cards(spark, race):
    assert_same_rows(
        collect_rows(dashboard.dashboard_refresh(spark, race)),
        [
            (1, "Fastest Stint", "Cy - SOFT", "Avg Lap: 90.25s"),
            (1, "Longest Stint", "Bo - MEDIUM", "6 laps"),
            (1, "Most Aggressive Strategy", "Cy", "Avg stint: 1.7 laps"),
        ],
    )


def test_compound_usage_pivots_on_given_compounds(spark, race):
    usage_df = dashboard.compound_usage(spark, race, compounds=["SOFT", "HARD"]).drop(
        "race_id"
    )
    assert usage_df.columns == ["driver_name", "hard", "soft", "other"]
    assert_same_rows(
        collect_rows(usage_df), [("Ann", 1, 1, 0), ("Bo", 0, 0, 1), ("Cy", 0, 1, 1)]
    )


def test_compound_usage_infers_case_sensitive_pivot_columns(spark, race, hostile):
    usage_df = dashboard.compound_usage(spark, race, compounds=None).drop("race_id")
    assert usage_df.columns == ["driver_name", "HARD", "INTERMEDIATE", "MEDIUM", "SOFT"]
    assert_same_rows(
        collect_rows(usage_df),
        [("Ann", 1, 0, 0, 1), ("Bo", 0, 0, 1, 0), ("Cy", 0, 1, 0, 1)],
    )
    assert {"HARD", "Hard"} <= set(
        dashboard.compound_usage(spark, hostile, compounds=None).columns
    )


def test_dashboard_filters_apply_before_aggregation(spark, race):
    fastest_df = dashboard.fastest_stint(
        spark, race, race_ids=[1], driver_ids=["AAA", "BBB"]
    )
    assert collect_rows(fastest_df) == [(1, "Ann", "SOFT", 1, 90.5)]
    all_drivers_df = dashboard.dashboard_selection(
        spark, race, race_ids=[1], driver_ids=[]
    )
    assert_same_rows(
        collect_rows(all_drivers_df, "driver_id", "is_fastest"),
        [("AAA", False), ("BBB", False), ("CCC", True)],
    )
    assert dashboard.race_laps(spark, race, race_ids=[2]).isEmpty()


def test_parameterized_sql_prevents_injection(spark, race):
    statement = "SELECT count(*) FROM stints JOIN drivers USING (driver_id) WHERE driver_name = :x"
    reader = TableReader(spark, race)
    assert collect_rows(reader.sql(statement, {"x": "Cy"})) == [(3,)]
    # Synthetic SQL injection attempt for this test.
    assert collect_rows(reader.sql(statement, {"x": "x' OR '1' = '1"})) == [(0,)]


stored_laps = st.lists(
    st.tuples(
        st.sampled_from("ABC"), st.integers(-1, 25), st.sampled_from([None, "", "SOFT"])
    ),
    min_size=40,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(stored_laps)
def test_stints_match_compound_runs_of_deduplicated_laps(spark, laps):
    compound_by_lap = {
        (driver, lap): compound for driver, lap, compound in reversed(laps)
    }
    expected = []
    for (driver, compound), lap_keys in itertools.groupby(
        sorted(compound_by_lap), key=lambda key: (key[0], compound_by_lap[key])
    ):
        lap_numbers = [lap for _, lap in lap_keys]
        stint_number = 1 + sum(stint[0] == driver for stint in expected)
        expected.append(
            (
                driver,
                stint_number,
                lap_numbers[0],
                lap_numbers[-1],
                compound,
                len(lap_numbers),
            )
        )

    laps_df = create_df(
        spark, LAP_TIMES, rows("driver_id lap_number tire_compound", *laps, race_id=1)
    )
    actual_df = build_stints(unique_laps(laps_df.repartition(3)))
    assert_same_rows(
        collect_rows(actual_df.drop("race_id", "started_by", "avg_lap_time")), expected
    )

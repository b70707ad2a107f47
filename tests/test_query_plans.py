"""Tests that the physical query plans scale to large tables."""

from __future__ import annotations

import re

import pytest

from stintlab.plans.catalog import named_queries
from tests.comparing import count_jobs

# Maximum number of shuffles allowed per query. Only the first shuffle moves lap-level rows, except
# in queries that compare cars on the same lap, which need a second lap-level shuffle.
EXPECTED_SHUFFLES = {
    "fuel_corrected_laps": 0,
    "segment_stints": 1,
    "tire_set_stints": 1,
    "stint_metrics": 1,
    "lap_coverage": 1,
    "position_moves": 1,
    "race_laps": 1,
    "degradation_linear": 1,
    "degradation_quadratic": 1,
    "fitted_vs_actual": 1,
    "shortest_stints": 2,
    "undercut_effectiveness": 2,
    "position_changes": 2,
    "fastest_stint": 2,
    "stint_timeline": 2,
    "pit_windows": 2,
    "track_profile": 2,
    "race_gaps": 2,
    "overtakes_by_track": 4,
    "pareto_strategies": 2,
    "strategy_comparison": 2,
    "wear_curve_chart": 1,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLES[name]
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython|MapIn", plan
    )


@pytest.mark.parametrize(
    "name", ["optimal_pit_plan", "pit_plan_tradeoffs", "one_stop_windows"]
)
def test_pit_plan_queries_scan_laps_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("lap_times.parquet]") == 1
    assert "Join" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("compound_performance")
    assert "PushedFilters: [IsNotNull(lap_time), IsNotNull(tire_compound)]" in plan
    assert "ReadSchema: struct<lap_time:decimal(9,3),tire_compound:string>" in plan


def test_season_filter_is_applied_before_lap_shuffle(plan_of):
    plan_tree = plan_of("shortest_stints").split("\n\n")[0]
    assert plan_tree.rindex("+- Exchange") < plan_tree.index("LeftSemi")


@pytest.mark.parametrize(
    "name, scans",
    [
        ("shortest_stints", 2),
        ("strategy_comparison", 2),
        ("degradation_linear", 3),
        ("optimal_pit_plan", 3),
    ],
)
def test_skew_handling_caches_estimates_and_limits_scans(
    strained, hostile, capsys, name, scans
):
    query = named_queries()[name]
    assert count_jobs(strained, lambda: query(strained, hostile)) <= 4
    assert (
        count_jobs(strained, lambda: query(strained, hostile).explain("formatted")) == 0
    )
    assert 1 < capsys.readouterr().out.count("lap_times.parquet]") <= scans

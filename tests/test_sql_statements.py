"""Tests that each named query returns the same rows as its reference SQL.

Each query runs on the sample tables with the default plans, and on the edge-case (``hostile``)
tables with the plans for skewed keys and large dimension tables.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from stintlab.plans import (
    catalog,
    loads,
    loads_sql,
    models,
    pace,
    pace_sql,
    reports,
    reports_sql,
)
from tests.comparing import assert_matches_sql

ORDERED_QUERIES = {
    "shortest_stints",
    "tire_strategies",
    "undercut_effectiveness",
    "undercut_masters",
    "qualifying_vs_race",
    "compound_performance",
    "position_changes",
}


def _check_unique_and_drop(id_column: str, query: catalog.Query) -> catalog.Query:
    """Wrap a load query to assert that its surrogate keys are unique, then drop them.

    The generated values are arbitrary, so they cannot be compared with the reference SQL.
    """

    def wrapper(spark, input_dir):
        result_df = query(spark, input_dir)
        assert result_df.selectExpr(f"count(*) = count(DISTINCT {id_column})").first()[
            0
        ]
        return result_df.drop(id_column)

    return wrapper


def _cases() -> dict[str, tuple[Callable, str]]:
    cases = {
        "compound_reach": (pace.compound_reach, pace_sql.EXACT_COMPOUND_REACH),
        "upsert_races": (
            _check_unique_and_drop("race_id", loads.upsert_races),
            loads_sql.UPSERT_RACES_WITHOUT_IDS,
        ),
        "append_laps": (
            _check_unique_and_drop("lap_id", loads.append_laps),
            loads_sql.APPEND_LAPS_WITHOUT_IDS,
        ),
    }
    for query_module in catalog.AREAS:
        if query_module is not models:
            statements = vars(importlib.import_module(f"{query_module.__name__}_sql"))
            for name, query in catalog.named_queries(query_module).items():
                if name.upper() in statements:
                    cases[name] = (query, statements[name.upper()])
    # The top ten rows are a weak check of a report, so also compare the result without a limit.
    for name, query in catalog.named_queries(reports).items():
        if unlimited_sql := getattr(reports_sql, f"ALL_{name.upper()}", None):
            cases[f"all_{name}"] = (partial(query, k=None), unlimited_sql)
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, strained, data_dir, hostile
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, as one small Spark job leaves most cores idle."""
    inputs = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "hostile": (strained, hostile),
    }

    def compare(dataset: str, name: str) -> None:
        (session, input_dir), (query, sql) = inputs[dataset], CASES[name]
        is_ordered = name.removeprefix("all_") in ORDERED_QUERIES
        assert_matches_sql(query(session, input_dir), input_dir, sql, is_ordered)

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()

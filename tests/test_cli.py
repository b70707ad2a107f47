"""Tests for the CLI and the publishing jobs it runs."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import pytest

from stintlab import cli
from stintlab.plans.catalog import named_queries
from stintlab.sources.tables import TableReader
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


def list_visible_names(directory: Path) -> set[str]:
    return {
        path.name
        for path in directory.iterdir()
        if not path.name.startswith((".", "_"))
    }


def test_named_query_accepts_parameters_and_saves_result(sample, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["--save", output_path, "query", "shortest_stints", sample, "--set", "k=3"]
    )
    assert len(pd.read_parquet(output_path)) == 3


def test_sql_binds_numeric_and_string_parameters(sample, capsys):
    statement = (
        "SELECT :n + 1 AS n, count(*) AS found FROM drivers WHERE driver_id = :code"
    )
    cli.main(["sql", sample, statement, "--set", "n=41", "--set", "code=QX1"])
    assert re.search(r"\|42 *\|1 *\|", capsys.readouterr().out)


def test_export_writes_expected_csv_files(sample, tmp_path):
    cli.main(["export-csv", sample, str(tmp_path), "2023"])
    assert list_visible_names(tmp_path) == {
        "output_tire_strategies.csv",
        "output_undercut_masters.csv",
    }
    assert len(pd.read_csv(tmp_path / "output_tire_strategies.csv")) == 20


def test_rerun_overwrites_reports_even_with_empty_result(sample, tmp_path):
    cli.main(["reports", sample, str(tmp_path), "2023"])
    assert sorted(pd.read_parquet(tmp_path / "shortest_stints").list_order) == list(
        range(1, 11)
    )
    cli.main(["reports", sample, str(tmp_path), "1900"])
    assert pd.read_parquet(tmp_path / "shortest_stints").empty
    assert len(list_visible_names(tmp_path)) == 5


def test_dashboard_refresh_publishes_all_datasets_and_timestamp(sample, tmp_path):
    cli.main(["refresh-dashboard", sample, str(tmp_path)])
    race_datasets = "race_stints race_laps stint_timeline lap_time_trace compound_usage cards".split()
    lookup_datasets = [
        "race_list",
        "driver_list",
        *(f"{name}_files" for name in race_datasets),
    ]
    assert list_visible_names(tmp_path) == {
        *race_datasets,
        *lookup_datasets,
        "last_refresh",
    }
    (refreshed_at,) = pd.read_parquet(tmp_path / "last_refresh").minute
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", refreshed_at)


def test_imported_warehouse_is_backfilled_and_queries_match_source(
    spark, sample, tmp_path
):
    warehouse_dir = str(tmp_path)
    cli.main(["import-warehouse", sample, warehouse_dir])
    for command in ("rebuild-stints", "fill-fastest-laps", "record-champions"):
        cli.main([command, warehouse_dir])

    warehouse = TableReader(spark, warehouse_dir)
    assert warehouse.seasons.where("champion_driver_id IS NULL").isEmpty()
    assert not warehouse.race_results.where("fastest_lap_time > 0").isEmpty()
    for name in ("shortest_stints", "race_stints", "track_profile"):
        query = named_queries()[name]
        assert_same_rows(
            collect_rows(query(spark, warehouse_dir)),
            collect_rows(query(spark, sample)),
        )


def test_check_feed_writes_validation_results(sample, tmp_path):
    cli.main(["check-feed", sample, sample, str(tmp_path)])
    expected = {
        "accepted_laps",
        "rejected_laps",
        "constraint_violations",
        "lap_control_totals",
    }
    assert list_visible_names(tmp_path) == expected


def test_unknown_query_exits_and_lists_available_queries(sample, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", sample])
    assert "shortest_stints" in capsys.readouterr().err


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())

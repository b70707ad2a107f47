"""Scalability tests: task count, not task size, grows with input, and lap data movement is minimal."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stintlab import schemas
from stintlab.ingest import rules, steps
from stintlab.ingest.projections import project_laps, deduplicate_feed_laps
from stintlab.operators.laps import unique_laps
from stintlab.operators.skew import TASK_BYTES_SETTING
from stintlab.plans.catalog import named_queries
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import import_warehouse
from stintlab.streaming.feed_jobs import timing_board
from tests.building import create_df, rows, write_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    laps = [
        (
            race_id,
            "AAA",
            lap_number,
            10 - lap_number,
            "SOFT" if lap_number < 4 else "HARD",
        )
        for race_id in range(30)
        for lap_number in range(1, 9)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        drivers=rows("driver_id driver_name", ("AAA", "Ann")),
        races=rows(
            "race_id round_number", *[(n, n) for n in range(30)], season_id=2023
        ),
        lap_times=rows("race_id driver_id lap_number position tire_compound", *laps),
        raw_laps=rows(
            "round_number driver_code lap_number position compound", *laps, year=2023
        ),
    )


def assert_tasks_scale_with_input(spark, query) -> None:
    """Assert that halving the target task size doubles the shuffle partitions used for sorting."""
    session, task_counts = spark.newSession(), []
    for task_bytes in (200, 100):
        session.conf.set(TASK_BYTES_SETTING, task_bytes)
        plan = query(session)._jdf.queryExecution().executedPlan().toString()
        task_counts.append(int(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)[-1]))
    assert task_counts[1] >= 2 * task_counts[0] - 1
    expected = collect_rows(query(spark))
    assert expected
    assert_same_rows(collect_rows(query(session)), expected)


def test_timing_board_task_count_scales_with_input(spark, tables):
    def build_timing_board(session):
        laps_df = TableReader(session, tables).read(schemas.RAW_LAPS)
        return timing_board(deduplicate_feed_laps(project_laps(laps_df)))

    assert_tasks_scale_with_input(spark, build_timing_board)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_load_stages_only_new_or_rejected_laps(request, session, tables, tmp_path):
    spark = request.getfixturevalue(session)
    specs = (schemas.RACES, schemas.DRIVERS, schemas.LAP_TIMES)
    warehouse = import_warehouse(spark, tables, str(tmp_path), specs)
    incoming_laps = [
        (1, 1),
        (2, 1.5),
        (3, 65),
        (3, 65),
        (4, -63),
        (6, 9),
        (7, 63),
        *[(5, 9)] * 50,
    ]
    driver_key = {"year": 2023, "round_number": 1, "driver_code": "AAA"}
    laps_df = create_df(
        spark, schemas.RAW_LAPS, rows("seq lap_number", *incoming_laps, **driver_key)
    )
    load_result = steps.append_laps(
        warehouse, laps_df, steps.resolve_race_scope(warehouse, laps_df)
    )

    appended_df = warehouse.lap_times.read().filter(
        f"lap_id > {load_result.last_lap_id}"
    )
    assert_same_rows(collect_rows(appended_df, "lap_number"), zip([-63, 9, 63, 65]))
    reasons = collect_rows(load_result.rejected, "seq", "reason")
    assert_same_rows(reasons, [(2, "duplicate"), (6, "duplicate")])
    assert spark.read.parquet(*load_result.rejected.inputFiles()).count() == 6


def test_pit_windows_task_count_scales_with_input(spark, tables):
    query = named_queries()["pit_windows"]
    assert_tasks_scale_with_input(spark, lambda session: query(session, tables))


def test_segment_stints_task_count_scales_with_input(spark, tables):
    query = named_queries()["segment_stints"]
    assert_tasks_scale_with_input(spark, lambda session: query(session, tables))


def test_pit_windows_partitions_are_not_coalesced_by_aqe(spark, tables):
    session = spark.newSession()
    query = named_queries()["pit_windows"]
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    (file_uri,) = TableReader(spark, tables).lap_times.inputFiles()
    session.conf.set("spark.sql.shuffle.partitions", 10 * num_partitions)
    session.conf.set(
        TASK_BYTES_SETTING,
        Path(urlparse(file_uri).path).stat().st_size // num_partitions,
    )

    assert (
        unique_laps(TableReader(session, tables).lap_times).rdd.getNumPartitions()
        >= num_partitions
    )
    expected = [(race_id, "SOFT", "HARD", 3, 1, 4.0, 1) for race_id in range(30)]
    assert_same_rows(collect_rows(query(session, tables)), expected)


def test_segment_stints_numbers_stints_and_laps_in_single_sort(spark, tmp_path):
    laps = [
        (1, None),
        (2, None),
        (5, "SOFT"),
        (5, "HARD"),
        (9, "SOFT"),
        (10, "SOFT"),
        (12, None),
    ]
    lap_records = rows("lap_number tire_compound", *laps, race_id=1, driver_id="AAA")
    numbered_df = named_queries()["segment_stints"](
        spark, write_tables(tmp_path, lap_times=lap_records)
    )

    assert (
        numbered_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    )
    assert_same_rows(
        collect_rows(numbered_df, "lap_number", "stint_number", "lap_in_stint"),
        [(1, 1, 1), (2, 1, 2), (5, 2, 1), (9, 2, 2), (10, 2, 3), (12, 3, 1)],
    )


def test_season_laps_use_round_number_as_leading_sort_key(spark, tables):
    reader = TableReader(spark, tables)
    races_df = rules.with_event_year(reader.races)
    validated_df = rules.validate_laps(
        reader.read(schemas.RAW_LAPS), races_df, reader.drivers
    )
    bitmaps_df = rules.build_stored_lap_bitmaps(reader.lap_times).join(
        races_df, "race_id"
    )
    new_or_rejected_df = rules.filter_new_or_rejected_laps(
        validated_df, bitmaps_df.selectExpr("*", "driver_id AS driver_code")
    )
    plan = new_or_rejected_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Sort \[(\w+)#.* seq#", plan) == ["round_number"]
    assert new_or_rejected_df.isEmpty()

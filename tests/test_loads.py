"""Test warehouse state after loads and repairs, including idempotency and failure recovery."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pytest

from stintlab import cli, files, schemas
from stintlab.analysis.dashboard import AGGRESSIVE_CARD
from stintlab.analysis.wear import fit_lines
from stintlab.ingest import audits, full_load, reload, steps, upkeep
from stintlab.plans.catalog import named_queries
from stintlab.session import run_concurrently
from stintlab.sources.landing import to_landing_format, write_landing_files
from stintlab.sources.table import Table
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import WarehouseWriter, import_warehouse
from stintlab.streaming.warehouse_jobs import LIVE_WEAR_LINES, LOAD_BURSTS
from tests.building import build_driver_laps, create_df, rows, write_tables
from tests.comparing import assert_same_rows, collect_rows

QUARANTINE_TABLES = (
    schemas.REJECTED_SCHEDULE,
    schemas.REJECTED_ENTRANTS,
    schemas.REJECTED_RESULTS,
    schemas.REJECTED_LAPS,
    schemas.REJECTED_DETAILS,
)
ORPHAN_RACE_ID = 12

WarehouseSnapshot = dict[str, list[dict]]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop_after_laps(part: str) -> None:
    if part == "laps":
        raise SimulatedJobFailure


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write source tables where round 1 is partially loaded, 2 is new, and 3 and 4 fail to load."""
    return write_tables(
        tmp_path_factory.mktemp("source"),
        teams=rows("team_id team_name country", ("HERON", "Heron", "Elsewhere")),
        drivers=rows(
            "driver_id driver_name nationality team_id", ("AAA", "Ann", "Yon", "HERON")
        ),
        races=rows(
            "race_id season_id round_number race_name circuit_name country",
            (7, 2023, 1, "Old Name", "Old Place", "Elsewhere"),
            (8, 2022, 1, "Last Year", "Dune Ring", None),
        ),
        race_results=rows("race_id driver_id final_position points", (7, "AAA", 2, 18)),
        lap_times=[
            *build_driver_laps(7, "AAA", (70, 1, "SOFT", 1)),
            *build_driver_laps(8, "AAA", (71, 1, "HARD", 1), (72, 1, "HARD", 2)),
            *build_driver_laps(8, "AAA", (71, 1, "HARD", 1), (99, 1, "HARD", 2)),
            *build_driver_laps(ORPHAN_RACE_ID, "AAA", (73, 1, "WET", 1)),
        ],
        driver_details=rows(
            "driver_id driver_name", ("BBB", "Bo B."), ("ZZZ", "Zed"), ("AAA", None)
        ),
        raw_schedule=rows(
            "round_number event_name location",
            (1, "Harbour Cup", "Port Avelune"),
            (2, "First Name", "Dune Ring"),
            (2, "Dune Cup", "Moved"),
            (3, "No Entrants", "Dune Ring"),
            (4, None, "Dune Ring"),
            year=2023,
            event_format="conventional",
        ),
        raw_entrants=rows(
            "round_number driver_code full_name team_name driver_number",
            (1, "AAA", "Respelled", "Heron", "5"),
            (1, "LONG", "Too Long", "Heron", "6"),
            (2, "AAA", "Ann", "", "5"),
            (2, "BBB", "Bo", "Apex Dynamics", " 07 "),
            (2, "BBB", "Bob", "apex dynamo", "8"),
            (4, "CCC", "Cy", "Never Loaded", "9"),
            year=2023,
        ),
        raw_results=rows(
            "round_number abbreviation position points",
            (1, "AAA", 1.0, 25.0),
            (1, "LONG", 2.0, 18.0),
            (2, "BBB", float("nan"), 0.0),
            year=2023,
        ),
        raw_laps=rows(
            "round_number driver_code lap_number lap_time compound",
            (1, "AAA", 1.0, 80_000_000, "SuperSoft"),
            (1, "AAA", 2.0, 81_000_000, "SOFT"),
            (1, "AAA", 2.0, 99_000_000, "SOFT"),
            (1, "XXX", 1.0, 82_000_000, "SOFT"),
            (2, "BBB", 1.0, 83_000_000, "x" * 13),
            (2, "BBB", 1.0, 84_000_000, "INTERMEDIATE"),
            (2, "BBB", None, 85_000_000, "SOFT"),
            (4, "CCC", 1.0, 86_000_000, "SOFT"),
            year=2023,
            sector1_time=20_000_000,
            tire_life=3.0,
        ),
    )


@pytest.fixture(scope="module")
def fresh_copy(spark, source, tmp_path_factory):
    """Return a factory that copies the warehouse in its initial, pre-load state."""
    base_warehouse = import_warehouse(
        spark, source, str(tmp_path_factory.mktemp("imported"))
    )

    def copy_warehouse() -> WarehouseWriter:
        warehouse_dir = tmp_path_factory.mktemp("warehouse")
        shutil.copytree(base_warehouse.folder, warehouse_dir, dirs_exist_ok=True)
        return WarehouseWriter(spark, str(warehouse_dir))

    return copy_warehouse


@pytest.fixture(scope="module")
def loaded(
    spark, source, fresh_copy
) -> tuple[WarehouseWriter, list[tuple], WarehouseSnapshot]:
    """Ingest one season and return the warehouse, the load report rows and a table snapshot."""
    warehouse = fresh_copy()
    report_df = full_load.ingest_season(spark, source, warehouse.folder, 2023)
    return (
        warehouse,
        collect_rows(report_df.drop("year", "race_id")),
        snapshot_warehouse(warehouse),
    )


def snapshot_warehouse(warehouse: WarehouseWriter) -> WarehouseSnapshot:
    def read_sorted_rows(spec):
        return sorted(warehouse.table(spec).read().toArrow().to_pylist(), key=repr)

    specs = (*schemas.WAREHOUSE_TABLES, *QUARANTINE_TABLES)
    tables = run_concurrently(
        warehouse.spark, *[partial(read_sorted_rows, spec) for spec in specs]
    )
    return {spec.name: table for spec, table in zip(specs, tables)}


def values(
    snapshot: WarehouseSnapshot, table_name: str, column_names: str
) -> set[tuple]:
    return {
        tuple(row[name] for name in column_names.split())
        for row in snapshot[table_name]
    }


def mask_generated_columns(snapshot: WarehouseSnapshot) -> dict[str, list[str]]:
    null_overrides = dict.fromkeys(["created_at", "result_id", "lap_id", "stint_id"])
    return {
        name: sorted(repr(row | null_overrides) for row in table)
        for name, table in snapshot.items()
    }


def test_failed_events_are_reported_without_blocking_other_events(loaded):
    _, report_rows, snapshot = loaded
    assert sorted(report_rows) == [
        (1, "loaded", 1, 1, 2, 1, 1, 2),
        (2, "loaded", 2, 1, 1, 1, 1, 2),
        (3, "failed", 0, 0, 0, 0, 0, 0),
        (4, "failed", 0, 0, 0, 0, 0, 0),
    ]
    assert values(snapshot, "teams", "team_name") == {("Heron",), ("Apex Dynamics",)}


def test_each_upsert_updates_only_its_target_column(loaded):
    _, _, snapshot = loaded
    assert values(snapshot, "races", "race_id race_name circuit_name") == {
        (7, "Harbour Cup", "Old Place"),
        (8, "Last Year", "Dune Ring"),
        (ORPHAN_RACE_ID + 1, "Dune Cup", "Dune Ring"),
    }
    assert values(
        snapshot, "drivers", "driver_id driver_name team_id driver_number"
    ) == {
        ("AAA", "Ann", None, None),
        ("BBB", "Bo B.", "APEX_DYNAM", 7),
    }
    assert values(snapshot, "race_results", "driver_id final_position points") == {
        ("AAA", 1, 18),
        ("BBB", None, 0),
    }


def test_existing_laps_take_precedence_and_stints_include_new_laps(loaded):
    _, _, snapshot = loaded
    assert (7, 2, 75.5) in values(
        snapshot, "stints", "race_id stint_length avg_lap_time"
    )
    assert (
        len(values(snapshot, "lap_times", "lap_id")) == len(snapshot["lap_times"]) == 8
    )
    assert sum(lap["created_at"] is not None for lap in snapshot["lap_times"]) == 2


def test_rejected_rows_are_quarantined_intact_with_reason(loaded):
    _, _, snapshot = loaded
    assert values(snapshot, "rejected_laps", "lap_time reason") == {
        (99_000_000, "duplicate"),
        (82_000_000, "unknown_driver"),
        (83_000_000, "long_compound"),
        (85_000_000, "missing_key"),
    }
    assert values(snapshot, "rejected_entrants", "full_name reason") == {
        ("Too Long", "code_long")
    }
    assert values(snapshot, "rejected_results", "points reason") == {
        (18.0, "unknown_driver")
    }
    assert values(snapshot, "rejected_details", "driver_id reason") == {
        ("AAA", "name_null")
    }


def test_season_load_is_idempotent(spark, source, loaded):
    warehouse, _, initial_snapshot = loaded
    report_df = full_load.ingest_season(spark, source, warehouse.folder, 2023)
    assert set(collect_rows(report_df, "laps_added")) == {(0,)}
    assert snapshot_warehouse(warehouse) == initial_snapshot


def test_backfill_retry_after_failure_before_stints_matches_uninterrupted_load(
    spark, source, fresh_copy, loaded
):
    warehouse = fresh_copy()
    with pytest.raises(SimulatedJobFailure):
        full_load.ingest_backfill(
            spark, source, warehouse.folder, progress=stop_after_laps
        )
    partial_snapshot = snapshot_warehouse(warehouse)
    assert (len(partial_snapshot["lap_times"]), len(partial_snapshot["stints"])) == (
        8,
        3,
    )

    full_load.ingest_backfill(spark, source, warehouse.folder)
    assert mask_generated_columns(
        snapshot_warehouse(warehouse)
    ) == mask_generated_columns(loaded[2])


def test_csv_feed_loads_into_empty_warehouse(spark, source, tmp_path):
    feed_dir = str(tmp_path / "feed")
    warehouse_dir = str(tmp_path / "warehouse")
    for spec in (
        schemas.RAW_SCHEDULE,
        schemas.RAW_ENTRANTS,
        schemas.RAW_RESULTS,
        schemas.RAW_LAPS,
    ):
        landing_df = to_landing_format(TableReader(spark, source).read(spec), "csv")
        write_landing_files(landing_df, files.join(feed_dir, f"{spec.name}.csv"), "csv")
    full_load.ingest_race(
        spark, feed_dir, warehouse_dir, 2023, "DUNE CUP", file_format="csv"
    )
    reader = TableReader(spark, warehouse_dir)
    assert collect_rows(reader.stints, "race_id", "driver_id", "avg_lap_time") == [
        (1, "BBB", 84.0)
    ]
    assert reader.qualifying_results.isEmpty()


def test_reload_overwrites_entire_rows_and_is_idempotent(spark, source, fresh_copy):
    warehouse = fresh_copy()
    report_df = reload.reload_race(
        spark, source, warehouse.folder, 2023, "port avelune"
    )
    snapshot = snapshot_warehouse(warehouse)

    assert collect_rows(report_df) == [(2023, 1, 7, 1, 2, 1, 2)]
    assert (7, "Port Avelune", None) in values(
        snapshot, "races", "race_id circuit_name country"
    )
    assert values(snapshot, "teams", "team_id country") == {("HERON", None)}
    assert values(snapshot, "drivers", "driver_name nationality") == {
        ("Respelled", None)
    }
    assert values(snapshot, "race_results", "result_id points") == {(1, 25)}
    laps = values(snapshot, "lap_times", "race_id lap_time sector1_time tire_compound")
    assert {lap for lap in laps if lap[0] == 7} == {
        (7, 80, None, "SOFT"),
        (7, 81, None, "SOFT"),
    }
    assert values(snapshot, "stints", "race_id") == {(8,), (ORPHAN_RACE_ID,)}

    reload.reload_race(
        spark, source, warehouse.folder, 2023, "port avelune", with_stints=True
    )
    rerun_snapshot = snapshot_warehouse(warehouse)
    assert (7, 80.5) in values(rerun_snapshot, "stints", "race_id avg_lap_time")
    assert {**rerun_snapshot, "stints": None} == {**snapshot, "stints": None}


def test_laps_are_appended_once_when_race_is_duplicated(spark, source, fresh_copy):
    warehouse = fresh_copy()
    laps_df = TableReader(spark, source).read(schemas.RAW_LAPS)
    duplicate_race = rows(
        "race_id season_id round_number race_name", (9, 2023, 1, "Twin")
    )
    warehouse.races.append(create_df(spark, schemas.RACES, duplicate_race))
    load_result = steps.append_laps(
        warehouse, laps_df, steps.resolve_race_scope(warehouse, laps_df)
    )
    appended_df = warehouse.lap_times.read().filter(
        f"lap_id > {load_result.last_lap_id}"
    )
    assert collect_rows(appended_df, "race_id", "lap_number") == [(7, 2)]


def test_enrich_drivers_returns_count_per_outcome(spark, source, loaded):
    details_df = TableReader(spark, source).driver_details
    assert steps.enrich_drivers(loaded[0], details_df) == (1, 1, 1)


def test_append_qualifying_keeps_lowest_id_per_race_and_driver_and_is_idempotent(
    spark, fresh_copy
):
    warehouse = fresh_copy()
    batch = rows(
        "qualifying_id race_id driver_id",
        (5, 7, "AAA"),
        (4, 7, "AAA"),
        (4, 7, "AAA"),
        (3, None, "AAA"),
        (2, 7, "aaa"),
    )
    for _ in range(2):
        steps.append_qualifying(
            warehouse, create_df(spark, schemas.QUALIFYING_RESULTS, batch)
        )
    assert collect_rows(
        warehouse.qualifying_results.read(), "qualifying_id", "season_id"
    ) == [(4, 2023)]
    assert_same_rows(
        collect_rows(
            warehouse.table(schemas.REJECTED_QUALIFYING).read(),
            "qualifying_id",
            "reason",
        ),
        [(5, "duplicate"), (3, "unknown_race"), (2, "unknown_driver")],
    )

    colliding_id_batch = rows("qualifying_id race_id driver_id", (4, 8, "AAA"))
    steps.append_qualifying(
        warehouse, create_df(spark, schemas.QUALIFYING_RESULTS, colliding_id_batch)
    )
    assert (
        len(set(collect_rows(warehouse.qualifying_results.read(), "qualifying_id")))
        == 2
    )


def test_season_without_results_has_null_champion(spark, fresh_copy):
    warehouse = fresh_copy()
    reader = TableReader(spark, warehouse.folder)
    upkeep.record_champions(
        warehouse, upkeep.season_standings(reader.race_results, reader.races)
    )
    champions = collect_rows(warehouse.seasons.read(), "year", "champion_driver_id")
    assert_same_rows(champions, [(2022, None), (2023, "AAA")])


def test_interrupted_repair_does_not_lose_or_duplicate_laps(fresh_copy, monkeypatch):
    def raise_failure(*_):
        raise SimulatedJobFailure

    warehouse = fresh_copy()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "update", raise_failure)
        upkeep.remove_reloaded_laps(warehouse)
    assert warehouse.lap_times.read().count() == 6

    for _ in range(2):
        upkeep.remove_reloaded_laps(warehouse)
    assert_same_rows(
        collect_rows(warehouse.lap_times.read(), "lap_id"), [(1,), (2,), (3,), (6,)]
    )
    removed_df = warehouse.table(upkeep.REMOVED_LAPS).read()
    assert_same_rows(
        collect_rows(removed_df, "lap_id", "kept_lap_id", "conflicting"),
        [(4, 2, False), (5, 3, True)],
    )


STINT_READERS = (
    "race_stints fastest_stint shortest_stints tire_strategies stint_length_summary stint_timeline "
    "longest_stint most_aggressive compound_usage dashboard_selection dashboard_refresh "
    "run_strategy_reports export_csv"
).split()


@pytest.mark.parametrize("change", ["reload", "stopped load"])
def test_stint_queries_reflect_current_laps(
    spark, source, fresh_copy, tmp_path, change
):
    warehouse_dir = fresh_copy().folder
    if change == "reload":
        reload.reload_race(spark, source, warehouse_dir, 2023, "port avelune")
    else:
        with pytest.raises(SimulatedJobFailure):
            full_load.ingest_backfill(
                spark, source, warehouse_dir, progress=stop_after_laps
            )
    no_stints_dir = str(tmp_path / "copy")
    shutil.copytree(
        warehouse_dir, no_stints_dir, ignore=shutil.ignore_patterns("*stints")
    )

    def assert_results_match(query_name: str) -> None:
        query_kwargs = (
            {"race_ids": (), "driver_ids": ()}
            if query_name == "dashboard_selection"
            else {}
        )
        query = partial(named_queries()[query_name], spark, **query_kwargs)
        assert_same_rows(
            collect_rows(query(warehouse_dir)), collect_rows(query(no_stints_dir))
        )

    run_concurrently(
        spark,
        *[partial(assert_results_match, query_name) for query_name in STINT_READERS],
    )
    lengths_df = TableReader(spark, warehouse_dir).sql(
        "SELECT stint_length FROM stints WHERE race_id = 7"
    )
    assert collect_rows(lengths_df) == [(2,)]
    assert ("stints", "missing", 7, 1) in collect_rows(
        audits.audit_stints_races(TableReader(spark, warehouse_dir))
    )


def test_load_prunes_unrelated_year_and_block_partitions(spark, source, fresh_copy):
    warehouse_dir = fresh_copy().folder
    unrelated_partitions = [
        "lap_times/season_id=2023/block=1",
        "stints/season_id=2023/block=1",
    ]
    unrelated_partitions += [
        f"{spec.name}/year=2022/block=0" for spec in QUARANTINE_TABLES[:4]
    ]
    corrupt_files = [
        Path(warehouse_dir, partition, "part-0.parquet")
        for partition in unrelated_partitions
    ]
    files.write_number(
        spark, f"{warehouse_dir}/_block_size_round_number", schemas.WAREHOUSE_BLOCK
    )
    for file in corrupt_files:
        file.parent.mkdir(parents=True)
        # Deliberately corrupted for the test: reading this file would fail.
        file.write_text("not parquet")
    report_df = full_load.ingest_race(spark, source, warehouse_dir, 2023, "harbour cup")
    assert collect_rows(report_df, "laps_added", "laps_rejected") == [(1, 2)]
    assert all(file.exists() for file in corrupt_files)


def test_streaming_tables_update_after_load_and_reload(
    spark, source, fresh_copy, tmp_path
):
    warehouse = fresh_copy()
    output_dir = str(tmp_path)

    def run_streams_and_get_revisions() -> dict[int, int]:
        for job in ("wear", "monitor"):
            cli.main(["stream", job, source, warehouse.folder, output_dir])
        wear_lines_df, bursts_df = (
            Table(spark, output_dir, spec).read()
            for spec in (LIVE_WEAR_LINES, LOAD_BURSTS)
        )
        laps_df = warehouse.lap_times.read()
        fitted_df = wear_lines_df.drop("revision")
        assert_same_rows(
            collect_rows(fitted_df),
            collect_rows(fit_lines(laps_df), *fitted_df.columns),
        )
        ingested_counts_df = (
            laps_df.filter("created_at IS NOT NULL").groupBy("race_id").count()
        )
        assert_same_rows(
            collect_rows(bursts_df, "race_id", "row_count"),
            collect_rows(ingested_counts_df),
        )
        return dict(collect_rows(wear_lines_df, "race_id", "revision"))

    extra_lap_df = create_df(
        spark, schemas.LAP_TIMES, build_driver_laps(7, "ZZZ", (90, 2, "WET", 1))
    ).drop("lap_id")
    warehouse.lap_times.append(extra_lap_df.selectExpr("*", "2023 AS season_id"))
    assert run_streams_and_get_revisions() == {7: 0, 8: 0, 12: 0}
    full_load.ingest_season(spark, source, warehouse.folder, 2023)
    assert run_streams_and_get_revisions() == {7: 1, 8: 0, 12: 0, 13: 1}
    reload.reload_race(spark, source, warehouse.folder, 2023, "port avelune")
    assert run_streams_and_get_revisions() == {7: 2, 8: 0, 12: 0, 13: 1}


def test_season_to_dashboard_end_to_end(spark, source):
    cards_df = named_queries()["season_to_dashboard"](spark, source)
    assert_same_rows(
        collect_rows(cards_df),
        [
            (
                1,
                "Fastest Stint",
                "Harbour Cup",
                "Respelled - SOFT",
                "Avg Lap: 80.50s",
                2,
                1,
            ),
            (1, "Longest Stint", "Harbour Cup", "Respelled - SOFT", "2 laps", 2, 1),
            (
                1,
                AGGRESSIVE_CARD,
                "Harbour Cup",
                "Respelled",
                "Avg stint: 2.0 laps",
                2,
                1,
            ),
            (
                2,
                "Fastest Stint",
                "Dune Cup",
                "Bo B. - INTERMEDIATE",
                "Avg Lap: 84.00s",
                1,
                1,
            ),
            (2, "Longest Stint", "Dune Cup", "Bo B. - INTERMEDIATE", "1 laps", 1, 1),
            (
                2,
                "Most Aggressive Strategy",
                "Dune Cup",
                "Bo B.",
                "Avg stint: 1.0 laps",
                1,
                1,
            ),
        ],
    )

"""Tests for partitioned tables and the warehouse directory."""

from __future__ import annotations

import shutil
import threading
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stintlab import schemas
from stintlab.ingest.upkeep import compact_facts
from stintlab.session import publish
from stintlab.sources.table import (
    BLOCK_SIZE_SETTING,
    NULL_PARTITION,
    IncompletePartitionSwapError,
    Table,
    open_for_writing,
)
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import (
    WarehouseWriter,
    create_warehouse,
    import_warehouse,
)
from tests.building import create_df, rows
from tests.comparing import assert_same_rows, collect_rows

DISTANT_BLOCK_RACE_ID = 3 * schemas.WAREHOUSE_BLOCK
PARTITIONED_LAP_SCHEMA = schemas.columns(
    season_id=schemas.INT,
    race_id=schemas.BIGINT,
    lap_number=schemas.INT,
    driver_id=schemas.STRING,
)


def create_laps_df(spark, *races):
    return create_df(
        spark,
        PARTITIONED_LAP_SCHEMA,
        rows("season_id race_id", *races, lap_number=1, driver_id="AAA"),
    )


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path), schemas.LAP_TIMES)
    table.append(
        create_laps_df(
            spark,
            (2022, 1),
            (2023, 2),
            (2023, 3),
            (2023, DISTANT_BLOCK_RACE_ID),
            (None, None),
        )
    )
    return table


def test_append_assigns_higher_ids_and_created_at(spark, table):
    previous_max_id = table.append(create_laps_df(spark, (2023, 4), (2024, 5)))
    stored_rows = collect_rows(table.read(), "race_id", "lap_id", "created_at")
    assert {
        race_id for race_id, lap_id, _ in stored_rows if lap_id > previous_max_id
    } == {4, 5}
    assert len({lap_id for _, lap_id, _ in stored_rows}) == 7
    assert all(created_at for _, _, created_at in stored_rows)


@pytest.mark.parametrize("lookups", [0, 64])
def test_update_rewrites_only_affected_partition(spark, table, monkeypatch, lookups):
    monkeypatch.setattr("stintlab.sources.table.MAX_FOLDER_LOOKUPS", lookups)
    files_before = list_data_files(table.path)
    updates_df = create_laps_df(spark, (2023, 2)).withColumn("lap_number", F.lit(9))
    table.update(updates_df, table.scope(updates_df, ["race_id"]))

    rewritten_partitions = {
        file.parent for file in files_before ^ list_data_files(table.path)
    }
    assert rewritten_partitions == {Path(table.path, "season_id=2023", "block=0")}
    assert_same_rows(
        collect_rows(table.read(), "race_id", "lap_number"),
        [(1, 1), (2, 9), (3, 1), (DISTANT_BLOCK_RACE_ID, 1), (None, 1)],
    )


def test_ids_stay_unique_when_high_water_mark_is_missing(spark, table):
    Path(table.path, "_highest_id").unlink()
    table.append(create_laps_df(spark, (2023, 4)))
    table.append(table.no_rows())
    table.append(create_laps_df(spark, (2023, 4)))
    assert len(set(collect_rows(table.read(), "lap_id"))) == 7


def test_block_size_persists_across_sessions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BLOCK_SIZE_SETTING, "10")
    laps_df = create_laps_df(session, (2023, 25), (2023, -1))
    Table(session, str(tmp_path), schemas.LAP_TIMES).append(laps_df)
    assert Table(spark, str(tmp_path), schemas.STINTS).blocks_of([25]) == [2]
    assert TableReader(spark, str(tmp_path), race_ids=[25, -1]).lap_times.count() == 2


def test_update_can_leave_partition_empty(spark, table):
    table.update(
        table.no_rows(),
        table.scope(create_laps_df(spark, (2022, 1), (2023, 2)), ["race_id"]),
    )
    assert_same_rows(
        collect_rows(table.read(), "race_id"), [(3,), (DISTANT_BLOCK_RACE_ID,), (None,)]
    )
    table.update(table.read().filter("race_id = 3"))
    assert collect_rows(table.read(), "race_id") == [(3,)]
    assert table.highest_id() == table.read().first()["lap_id"]


def test_partitions_are_truncated_concurrently(table, monkeypatch):
    barrier = threading.Barrier(4, timeout=20)
    write_empty = table._write_empty

    def write_after_barrier(partitions):
        barrier.wait()
        write_empty(partitions)

    monkeypatch.setattr(table, "_write_empty", write_after_barrier)
    table.update(table.no_rows())
    assert table.read().isEmpty()


def test_scan_of_many_partitions_lists_only_requested_seasons(table, monkeypatch):
    monkeypatch.setattr("stintlab.sources.table.MAX_FOLDER_LOOKUPS", 1)
    seasons = (2023, 2024, NULL_PARTITION)
    blocks = (0, NULL_PARTITION)
    scanned_df = table.scan(
        [f"season_id={season}/block={n}" for season in seasons for n in blocks]
    )
    assert not [file for file in scanned_df.inputFiles() if "season_id=2022" in file]
    assert_same_rows(
        collect_rows(scanned_df, "season_id", "race_id"),
        [(2023, 2), (2023, 3), (None, None)],
    )
    assert table.scan(["season_id=2024/block=0", "season_id=2024/block=1"]).isEmpty()


def test_compaction_merges_files_for_one_season_and_preserves_rows(
    spark, tmp_path, table
):
    warehouse = WarehouseWriter(spark, str(tmp_path))
    warehouse.races.append(create_laps_df(spark, (2022, 1), (2023, 2)))
    table.append(create_laps_df(spark, (2022, 1), (2023, 2)))
    rows_before = collect_rows(table.read())

    compact_facts(warehouse, 2023)
    assert len(list_data_files(Path(table.path, "season_id=2023", "block=0"))) == 1
    assert len(list_data_files(Path(table.path, "season_id=2022"))) == 2
    assert_same_rows(collect_rows(table.read()), rows_before)


def test_failed_update_preserves_existing_rows(table):
    rows_before = collect_rows(table.read())
    failing_expr = F.when(
        F.col("race_id") == 3, F.raise_error("a task fails")
    ).otherwise(F.lit(2))
    with pytest.raises(PySparkException):
        table.update(table.read().withColumn("lap_number", failing_expr))
    assert_same_rows(collect_rows(table.read()), rows_before)


def test_append_ignores_orphaned_temporary_files(spark, table):
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202301010000_0001_m_000000"
    )
    shutil.copytree(
        Path(table.path, "season_id=2022"), orphaned_task_dir / "season_id=1999"
    )
    table.append(create_laps_df(spark, (2024, 5)))
    assert table.read().count() == 6


def test_interrupted_partition_swap_fails_reads_until_writer_recovers_it(
    spark, tmp_path, table
):
    rows_before = collect_rows(table.read())
    staging_dir = Path(table.path, ".spark-staging-killed")
    shutil.copytree(Path(table.path, "season_id=2022"), staging_dir / "season_id=2022")
    Path(table.path, "season_id=2023").rename(staging_dir / "season_id=2023")

    assert open_for_writing(spark, str(tmp_path), table.spec).read().count() == 2
    (staging_dir / "_SUCCESS").touch()
    with pytest.raises(IncompletePartitionSwapError):
        TableReader(spark, str(tmp_path)).lap_times.count()
    assert_same_rows(
        collect_rows(open_for_writing(spark, str(tmp_path), table.spec).read()),
        rows_before,
    )


def test_season_and_race_filters_prune_partitions(spark, tmp_path, table):
    for file in list_data_files(Path(table.path, "season_id=2022")):
        # Deliberately corrupted for the test: reading this file would fail.
        file.write_text("not parquet")
    season_laps_df = TableReader(spark, str(tmp_path), season=2023).lap_times
    assert_same_rows(
        collect_rows(season_laps_df, "race_id"), [(2,), (3,), (DISTANT_BLOCK_RACE_ID,)]
    )
    race_laps_df = TableReader(
        spark, str(tmp_path), race_ids=[DISTANT_BLOCK_RACE_ID]
    ).lap_times
    assert collect_rows(race_laps_df, "race_id") == [(DISTANT_BLOCK_RACE_ID,)]


def test_reset_creates_empty_typed_tables_and_preserves_unrelated_files(
    spark, tmp_path, table
):
    (tmp_path / "notes.txt").write_text("keep me")
    warehouse = create_warehouse(spark, str(tmp_path))

    expected = [
        (s.name, column, 0)
        for s in schemas.WAREHOUSE_TABLES
        for column in s.schema.names
    ]
    assert_same_rows(collect_rows(warehouse.describe()), expected)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    for spec in schemas.WAREHOUSE_TABLES:
        stored_dtypes = dict(spark.read.parquet(warehouse.table(spec).path).dtypes)
        assert all(
            stored_dtypes[field.name] == field.dataType.simpleString()
            for field in spec.schema
        )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    unrelated_file = tmp_path / "drivers" / "portrait.jpg"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), schemas.DRIVERS).recreate()
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path), "drivers")
    assert unrelated_file.exists()


def test_import_copies_rows_unchanged_and_is_idempotent(spark, hostile, tmp_path):
    specs = (schemas.RACES, schemas.LAP_TIMES)
    for _ in range(2):
        import_warehouse(spark, hostile, str(tmp_path), specs)
    for spec in specs:
        imported_df = TableReader(spark, str(tmp_path)).read(spec)
        source_df = TableReader(spark, hostile).read(spec)
        assert_same_rows(collect_rows(imported_df), collect_rows(source_df))


def test_import_rejects_same_source_and_target(spark, hostile):
    with pytest.raises(ValueError, match="read from"):
        import_warehouse(spark, hostile, f"file:{hostile}/")


def test_update_lists_files_once_before_and_once_after_write(spark, table, monkeypatch):
    monkeypatch.setattr(table, "scan", Mock(wraps=table.scan))
    updates_df = create_laps_df(spark, (2023, 2))
    table.update(updates_df, table.scope(updates_df, ["race_id"]))
    assert table.scan.call_count == 2

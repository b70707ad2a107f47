"""Tests for streaming jobs with late data, duplicate deliveries, restarts and failures."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stintlab import schemas
from stintlab.schemas import LAP_TIMES, RAW_ENTRANTS, RAW_LAPS, RAW_RESULTS
from stintlab.sources.feed import read_feed
from stintlab.sources.table import BLOCK_SIZE_SETTING, FEW_BLOCKS, Table
from stintlab.sources.tables import TableReader
from stintlab.sources.warehouse import import_warehouse
from stintlab.streaming import feed_jobs, refresh, warehouse_jobs
from tests.building import (
    build_driver_laps,
    fuel_penalty,
    rows,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.hostile import DST_TRANSITION

EVENT = {"year": 2023, "round_number": 1}


class FileStreamSource:
    """An input directory and a stream that reads one file from it per micro-batch."""

    def __init__(self, spark, base_dir: Path, spec: schemas.TableSpec) -> None:
        self.folder = base_dir / spec.name
        self.spec = spec
        self.folder.mkdir()
        self.stream = refresh.read_file_stream(
            spark, str(self.folder), spec, files_per_batch=1
        )

    def deliver(self, records: list[dict]) -> None:
        file_count = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_count}.parquet"
        write_parquet_file(path, self.spec, records)
        # Files are read oldest first. Set distinct mtimes, as writes can share a clock tick.
        os.utime(path, (file_count + 1, file_count + 1))


@pytest.fixture
def live(tmp_path) -> str:
    return str(tmp_path / "live")


def feed_laps(*laps: tuple) -> list[dict]:
    """Build raw lap records for one driver from (seq, lap number, seconds, compound) tuples."""
    raw_laps = [
        (seq, lap, int(seconds * 1e6), compound) for seq, lap, seconds, compound in laps
    ]
    return rows(
        "seq lap_number lap_time compound", *raw_laps, driver_code="AAA", **EVENT
    )


def test_late_lap_splits_and_renumbers_stints_and_correction_merges_them(
    spark, tmp_path, live
):
    source = FileStreamSource(spark, tmp_path, RAW_LAPS)

    def ingest_and_get_stints(*laps):
        source.deliver(feed_laps(*laps))
        feed_jobs.start_stints(source.stream, live).awaitTermination()
        stints_df = Table(spark, live, feed_jobs.LIVE_STINTS).read()
        return sorted(
            collect_rows(stints_df, "stint_number", "tire_compound", "stint_length")
        )

    assert ingest_and_get_stints((1, 1, 80, "SOFT"), (9, 3, 82, "SOFT")) == [
        (1, "SOFT", 2)
    ]
    split_stints = ingest_and_get_stints((8, 2, 81, "HARD"), (9, 3, 82, "SOFT"))
    assert split_stints == [(1, "SOFT", 1), (2, "HARD", 1), (3, "SOFT", 1)]
    assert ingest_and_get_stints((2, 2.9, 81, "SOFT"), (3, None, 81, "WET")) == [
        (1, "SOFT", 3)
    ]


def test_late_lap_updates_only_its_driver_and_preserves_latest_lap(
    spark, tmp_path, live
):
    source = FileStreamSource(spark, tmp_path, RAW_LAPS)
    other_driver_lap = {**EVENT, "seq": 9, "driver_code": "BBB", "lap_number": 1}
    source.deliver(
        [*feed_laps((5, 1, 70, "SOFT"), (7, 3, 0, "HARD")), other_driver_lap]
    )
    source.deliver(feed_laps((1, 1, 85, "SOFT"), (6, 2, -4, "SOFT")))
    source.deliver([])
    feed_jobs.start_timing_board(source.stream, live).awaitTermination()
    board_df = Table(spark, live, feed_jobs.TIMING_BOARD).read()
    assert_same_rows(
        collect_rows(board_df),
        [
            (2023, 1, "AAA", 3, 85, 3, None, "HARD", None, 1),
            (2023, 1, "BBB", 1, None, 1, None, None, None, 0),
        ],
    )


def test_lower_seq_replaces_stored_lap_and_quarantines_duplicate(spark, tmp_path, live):
    reference_dir = write_tables(
        tmp_path / "known",
        races=rows("race_id season_id round_number", (1, 2023, 1)),
        raw_entrants=rows("driver_code full_name", ("AAA", "Ann"), **EVENT),
    )
    source = FileStreamSource(spark, tmp_path, RAW_LAPS)
    source.deliver(feed_laps((5, 1, 99, "SOFT"), (6, None, 80, "SOFT")))
    source.deliver(
        feed_laps((2, 1, 80, "SOFT"), (1, 1, 70, "x" * 13), (6, None, 80, "SOFT"))
    )
    reference_data = read_feed(spark, reference_dir), TableReader(spark, reference_dir)
    feed_jobs.start_lap_ingest(source.stream, live, *reference_data).awaitTermination()

    assert collect_rows(
        Table(spark, live, schemas.ACCEPTED_LAPS).read(), "seq", "lap_time"
    ) == [(2, 80)]
    assert_same_rows(
        collect_rows(Table(spark, live, schemas.REJECTED_LAPS).read(), "seq", "reason"),
        [(1, "long_compound"), (5, "duplicate"), (6, "missing_key")],
    )


def test_result_waits_for_matching_entrant_and_corrections_update_only_position(
    spark, tmp_path, live
):
    entrants = FileStreamSource(spark, tmp_path, RAW_ENTRANTS)
    results = FileStreamSource(spark, tmp_path, RAW_RESULTS)
    build_results = partial(rows, "seq abbreviation position points", **EVENT)
    table = Table(spark, live, feed_jobs.LIVE_RESULTS)

    results.deliver(build_results((8, "AAA", 4.0, 12.0), (9, None, 1.0, 25.0)))
    feed_jobs.start_results_ingest(
        entrants.stream, results.stream, live
    ).awaitTermination()
    assert table.read().isEmpty()

    entrants.deliver(rows("driver_code", ["AAA"], ["BBB"], [None], **EVENT))
    results.deliver(build_results((3, "AAA", 2.0, 18.0), (8, "AAA", 4.0, 12.0)))
    feed_jobs.start_results_ingest(
        entrants.stream, results.stream, live
    ).awaitTermination()
    assert collect_rows(table.read()) == [(2023, 1, "AAA", 4, 18, None, 2)]


def test_faster_late_lap_excludes_slow_laps_from_wear_fit(
    spark, tmp_path, live, monkeypatch
):
    monkeypatch.setattr(refresh, "COMPACT_EVERY", 2)
    build_laps = partial(
        rows, "tire_life lap_time", race_id=1, lap_number=70, tire_compound="SOFT"
    )
    source = FileStreamSource(spark, tmp_path, LAP_TIMES)
    source.deliver(build_laps((2, 82), (2, 82), (9, 87)))
    source.deliver(build_laps((1, 80), (None, 60)))
    warehouse_jobs.start_wear_line_refresh(source.stream, live).awaitTermination()

    wear_lines_df = Table(spark, live, warehouse_jobs.LIVE_WEAR_LINES).read()
    assert_same_rows(collect_rows(wear_lines_df), [(1, "SOFT", 3, 2, 78.0, 2.0, 1)])
    assert len(list(Path(live, "live_wear_lines_received").rglob("*.parquet"))) == 1


def test_batch_retry_after_log_write_is_idempotent(
    strained, tmp_path, live, monkeypatch
):
    def build_rows_at(*minutes):
        return [
            {"race_id": 1, "created_at": DST_TRANSITION + timedelta(minutes=m)}
            for m in minutes
        ]

    def run_load_monitor():
        warehouse_jobs.start_load_monitor(source.stream, live).awaitTermination()
        bursts_df = Table(strained, live, warehouse_jobs.LOAD_BURSTS).read()
        bursts = sorted(collect_rows(bursts_df, "first_at", "last_at", "row_count"))
        return [
            ((end - start) // timedelta(minutes=1), count)
            for start, end, count in bursts
        ]

    source = FileStreamSource(strained, tmp_path, LAP_TIMES)
    source.deliver(build_rows_at(0, 30, 61, 61, 200))
    assert run_load_monitor() == [(30, 2), (0, 2), (0, 1)]

    source.deliver(build_rows_at(45))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse_jobs, "load_bursts", lambda *_: 1 / 0)
        run_load_monitor()
    assert run_load_monitor() == [(61, 5), (0, 1)]


def test_strategy_advice_updates_when_conditions_turn_wet(spark, tmp_path, live):
    def build_stint(compound, start_lap, end_lap, base_time, wear_rate):
        return [
            (
                lap,
                round(base_time + wear_rate * age + fuel_penalty(lap), 3),
                compound,
                age,
            )
            for age, lap in enumerate(range(start_lap, end_lap + 1), start=1)
        ]

    def build_historical_laps(race_id, *laps):
        return build_driver_laps(
            race_id,
            "OLD",
            *[(time, 1, compound, age) for _, time, compound, age in laps],
        )

    def build_live_laps(code, laps):
        raw_laps = [
            (n, round(time * 1e6), compound, age) for n, time, compound, age in laps
        ]
        return rows(
            "lap_number lap_time compound tire_life",
            *raw_laps,
            driver_code=code,
            **EVENT,
        )

    history = write_tables(
        tmp_path / "history",
        raw_schedule=[{**EVENT, "location": "Dune Ring"}],
        races=rows("race_id circuit_name", (1, "Dune Ring"), (2, "Elsewhere")),
        lap_times=[
            *build_historical_laps(
                1,
                *build_stint("SOFT", 1, 8, 80, 0.2),
                *build_stint("HARD", 9, 20, 82, 0.05),
            ),
            *build_historical_laps(2, *build_stint("WET", 1, 30, 95, 0.1)),
        ],
    )
    source = FileStreamSource(spark, tmp_path, RAW_LAPS)
    opening_laps = build_stint("soft", 1, 4, 70, 0.2)
    source.deliver(
        [
            lap
            for code in ("AAA", "BBB", "CCC", "OUT")
            for lap in build_live_laps(code, opening_laps)
        ]
    )
    wet_laps = build_stint("full wet", 5, 10, 85, 0.1)
    no_stop_laps = build_stint("soft", 1, 10, 70, 0.2)[4:]
    source.deliver(
        [
            *build_live_laps("AAA", wet_laps),
            *build_live_laps("BBB", wet_laps),
            *build_live_laps("CCC", no_stop_laps),
        ]
    )
    schedule_df = read_feed(spark, history).schedule
    reader = TableReader(spark, history)
    feed_jobs.start_strategy_advice(
        source.stream, live, schedule_df, reader
    ).awaitTermination()

    current, history = (
        Table(spark, live, spec)
        .read()
        .select("revision", "driver_id", "conditions", "plan")
        for spec in (feed_jobs.STRATEGY_ADVICE, feed_jobs.ADVICE_HISTORY)
    )
    expected_dry = [
        (0, code, "dry", "SOFT:4>HARD:12") for code in ("AAA", "BBB", "CCC", "OUT")
    ]
    expected_wet = [
        (1, "AAA", "wet", "WET:10"),
        (1, "BBB", "wet", "WET:10"),
        (1, "CCC", "wet", "SOFT:0>WET:10"),
        (1, "OUT", "wet", "SOFT:0>WET:16"),
    ]
    assert_same_rows(collect_rows(current), expected_wet)
    assert_same_rows(collect_rows(history), expected_dry + expected_wet)


def test_single_lap_after_restart_writes_only_affected_partition(spark, tmp_path, live):
    def run_and_list_files() -> set[Path]:
        feed_jobs.start_stints(source.stream, live).awaitTermination()
        return set(Path(live).rglob("*.parquet"))

    source, (lap,) = FileStreamSource(spark, tmp_path, RAW_LAPS), feed_laps(
        (1, 1, 80, "SOFT")
    )
    source.deliver([{**lap, "seq": n, "round_number": n} for n in range(300)])
    files_before = run_and_list_files()
    source.deliver([{**lap, "seq": 300, "round_number": 40, "lap_number": 2}])
    files_after = run_and_list_files()

    assert {file.parent.name for file in files_before ^ files_after} == {"block=2"}
    rows_written = {
        file.parents[2].name: pq.read_metadata(file).num_rows
        for file in files_after - files_before
    }
    assert rows_written == {
        "live_stints_received": 1,
        "live_stints": schemas.LIVE_BLOCK,
    }


BACKLOG = range(0, 100_000, 1_000)


def max_blocks_per_table(base_dir: str) -> int:
    return max(
        len(list(table_dir.rglob("block=*"))) for table_dir in Path(base_dir).iterdir()
    )


def test_strategy_advice_limits_partition_count_for_backlog(spark, tmp_path, live):
    source, (lap,) = FileStreamSource(spark, tmp_path, RAW_LAPS), feed_laps(
        (1, 1, 80, "SOFT")
    )
    source.deliver([{**lap, "seq": n, "round_number": n} for n in BACKLOG])
    history_dir = write_tables(tmp_path / "history")
    schedule_df = read_feed(spark, history_dir).schedule
    reader = TableReader(spark, history_dir)
    feed_jobs.start_strategy_advice(
        source.stream, live, schedule_df, reader
    ).awaitTermination()

    advice_df = Table(spark, live, feed_jobs.ADVICE_HISTORY).read()
    assert_same_rows(collect_rows(advice_df, "round_number"), zip(BACKLOG))
    assert 1 < max_blocks_per_table(live) <= FEW_BLOCKS


def test_block_size_is_inferred_from_first_non_empty_batch_unless_configured(
    spark, live
):
    session = spark.newSession()
    table = Table(session, live, warehouse_jobs.LOAD_BURSTS)
    races_df = session.range(100_000).toDF("race_id")
    session.conf.set(BLOCK_SIZE_SETTING, "10")
    table.fit_blocks(races_df)
    assert table.block_size() == 10

    session.conf.unset(BLOCK_SIZE_SETTING)
    for batch_df in (races_df.limit(0), races_df, races_df.limit(1)):
        table.fit_blocks(batch_df)
    assert schemas.WAREHOUSE_BLOCK <= table.block_size() <= 2_048


def test_stints_log_excludes_sector_columns(spark, tmp_path, live):
    source = FileStreamSource(spark, tmp_path, RAW_LAPS)
    source.deliver(feed_laps((1, 1, 80, "SOFT")))
    feed_jobs.start_stints(source.stream, live).awaitTermination()
    (log_file,) = Path(live, "live_stints_received").rglob("*.parquet")
    assert set(schemas.SECTOR_COLUMNS).isdisjoint(pq.read_schema(log_file).names)


def test_results_ingest_limits_partition_count_and_applies_corrections(
    spark, tmp_path, live
):
    entrants = FileStreamSource(spark, tmp_path, RAW_ENTRANTS)
    results = FileStreamSource(spark, tmp_path, RAW_RESULTS)
    build_results = partial(
        rows, "seq round_number position", year=2023, abbreviation="AAA"
    )
    entrants.deliver(rows("round_number", *zip(BACKLOG), year=2023, driver_code="AAA"))
    results.deliver(build_results(*[(n, n, 1.0) for n in BACKLOG]))
    results.deliver(build_results((1, 0, 2.0)))
    feed_jobs.start_results_ingest(
        entrants.stream, results.stream, live
    ).awaitTermination()

    results_df = Table(spark, live, feed_jobs.LIVE_RESULTS).read()
    expected = [(n, 1 if n else 2) for n in BACKLOG]
    assert_same_rows(
        collect_rows(results_df, "round_number", "final_position"), expected
    )
    assert 1 < max_blocks_per_table(live) <= FEW_BLOCKS


STORED_LAP = {
    "lap_number": 70,
    "lap_time": 80,
    "tire_compound": "SOFT",
    "tire_life": 1,
    "created_at": DST_TRANSITION,
}


def test_late_laps_after_backlog_update_only_affected_wear_lines(
    strained, tmp_path, live
):
    source = FileStreamSource(strained, tmp_path, LAP_TIMES)
    late_race_ids = (BACKLOG[0], BACKLOG[2])
    for race_ids in (BACKLOG, late_race_ids):
        source.deliver(rows("race_id", *zip(race_ids), **STORED_LAP))
    warehouse_jobs.start_wear_line_refresh(source.stream, live).awaitTermination()

    wear_lines_df = Table(strained, live, warehouse_jobs.LIVE_WEAR_LINES).read()
    expected = [
        (race, 2, 1) if race in late_race_ids else (race, 1, 0) for race in BACKLOG
    ]
    assert_same_rows(collect_rows(wear_lines_df, "race_id", "n", "revision"), expected)
    assert 1 < max_blocks_per_table(live) <= FEW_BLOCKS


def test_load_monitor_reads_backlog_once_and_limits_partition_count(
    spark, tmp_path, live
):
    source = FileStreamSource(spark, tmp_path, LAP_TIMES)
    source.deliver(rows("race_id", *zip(BACKLOG), **STORED_LAP))
    query = warehouse_jobs.start_load_monitor(source.stream, live)
    query.awaitTermination()

    bursts_df = Table(spark, live, warehouse_jobs.LOAD_BURSTS).read()
    assert_same_rows(
        collect_rows(bursts_df, "race_id", "row_count"), [(race, 1) for race in BACKLOG]
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        BACKLOG
    )
    assert 1 < max_blocks_per_table(live) <= FEW_BLOCKS


def test_warehouse_sync_limits_partition_count_after_import(spark, tmp_path, live):
    laps = rows("race_id", *zip(BACKLOG), **STORED_LAP)
    source_dir = write_tables(tmp_path / "source", lap_times=laps)
    warehouse_dir = str(tmp_path / "warehouse")
    import_warehouse(spark, source_dir, warehouse_dir, [LAP_TIMES])
    warehouse_jobs.start_warehouse_sync(spark, warehouse_dir, live).awaitTermination()

    for spec in (warehouse_jobs.LIVE_WEAR_LINES, warehouse_jobs.LOAD_BURSTS):
        assert_same_rows(
            collect_rows(Table(spark, live, spec).read(), "race_id"), zip(BACKLOG)
        )
    assert 1 < max_blocks_per_table(live) <= FEW_BLOCKS

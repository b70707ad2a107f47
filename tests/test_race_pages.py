"""Tests that a race page reads only the published files for that race."""

from __future__ import annotations

from stintlab.analysis import publishing
from stintlab.sources import race_files
from tests.building import build_driver_laps, rows, write_tables
from tests.comparing import assert_same_rows, collect_rows


def test_race_page_reads_only_files_for_requested_race(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(race_files, "ROWS_PER_FILE", 25)
    laps = [(80, 1, "SOFT", 1), (None, 1, None, 2)]
    source_dir = write_tables(
        tmp_path / "source",
        drivers=rows("driver_id driver_name", ("AAA", "Ann"), ("BBB", "Bo")),
        lap_times=[
            x
            for race in range(200)
            for d in ("AAA", "BBB")
            for x in build_driver_laps(race, d, *laps)
        ],
    )
    output_dir = str(tmp_path / "published")
    published = publishing.publish_race_pages(spark, source_dir, output_dir)
    assert len(published["race_laps"].inputFiles()) >= 32

    page_df = publishing.race_page(spark, output_dir, 6)
    assert (page_df.count(), len(page_df.inputFiles())) == (8, 4)
    assert_same_rows(
        collect_rows(publishing.race_page(spark, output_dir, 6, ["BBB"])),
        [
            (6, dataset, *values)
            for dataset in ("race_stints", "race_laps")
            for values in ((2, "Bo", "SOFT", 1, 1, 80.0), (4, "Bo", None, 2, 2, None))
        ],
    )
    assert publishing.race_page(spark, output_dir, 999).isEmpty()


def test_race_page_is_empty_for_empty_warehouse(spark, tmp_path):
    publishing.publish_race_pages(
        spark, write_tables(tmp_path / "source"), str(tmp_path)
    )
    assert publishing.race_page(spark, str(tmp_path), 1).isEmpty()

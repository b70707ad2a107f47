"""Tests for landing files and CSV exports. All malformed records are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import itertools
from datetime import datetime

import pytest

from stintlab.schemas import (
    INT,
    MALFORMED_RECORDS,
    RAW_ENTRANTS,
    RAW_LAPS,
    RAW_SCHEDULE,
    STRING,
    columns,
)
from stintlab.sources.csv_export import read_csv_file, write_csv_file
from stintlab.sources.feed import lap_control_totals, read_feed, read_session
from stintlab.sources.landing import (
    FORMATS,
    to_landing_format,
    read_landing_files,
    write_landing_files,
)
from stintlab.sources.table import Table
from tests.building import create_df, rows, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.hostile import EDGE_CASE_STRINGS, EDGE_CASE_MICROS, EDGE_CASE_NUMBERS

TEXTS = (None, *EDGE_CASE_STRINGS, '"', '""', "a\rb", "\n", "\t", "\\N")
EVENT = {"year": 2023, "round_number": 1}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(strained, tmp_path, file_format):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    texts = [*TEXTS, *map("".join, itertools.product('"\\, \r\n\0a', repeat=3))]
    schedule = [
        {**EVENT, "location": text, "session_date": dst_gap_timestamp} for text in texts
    ]
    laps = [
        {**EVENT, "lap_time": t, "position": p}
        for t in EDGE_CASE_MICROS
        for p in EDGE_CASE_NUMBERS
    ]
    for spec, records in ((RAW_SCHEDULE, schedule), (RAW_LAPS, laps)):
        original_df = create_df(strained, spec, records)
        path = str(tmp_path / spec.name)
        write_landing_files(
            to_landing_format(original_df, file_format), path, file_format
        )
        parsed = read_landing_files(strained, path, spec, file_format)
        assert parsed.rows.dtypes == original_df.dtypes
        assert_same_rows(collect_rows(parsed.rows), collect_rows(original_df))


def test_malformed_csv_is_quarantined_once_regardless_of_column_pruning(
    spark, tmp_path
):
    (tmp_path / "raw_laps.csv").write_text(
        "year,round_number,seq,note,lap_time\n"
        "2023,1,1,fine,80.5\n"
        "2023,1,2,word for a time,no time\n"
        "2023,1,3,too,81,many\n"
        "2023,,4,no event,82\n"
    )
    quarantine = Table(spark, str(tmp_path), MALFORMED_RECORDS)
    for _ in range(2):
        laps_df = read_feed(spark, str(tmp_path), "csv", quarantine).laps
    assert collect_rows(laps_df, "seq") == [(1,)]
    assert collect_rows(laps_df, "lap_time", "compound", "tire_life") == [
        (80_500_000, None, None)
    ]
    raw_texts = [
        text.strip() for (text,) in collect_rows(quarantine.read(), "raw_text")
    ]
    assert len(raw_texts) == 3
    assert "2023,1,2,word for a time,no time" in raw_texts
    assert_same_rows(
        collect_rows(lap_control_totals(laps_df, quarantine.read())),
        [(2023, 1, 2, 1, 80_500_000, 0, 1, 1, 0), (2023, None, 1, 0, None, 0, 0, 0, 0)],
    )


def test_malformed_json_preserves_raw_text(spark, tmp_path):
    path = tmp_path / "laps.json"
    path.write_text('{"seq": 1, "year": 2023, "round_number": 1}\n{"seq": 2, "year\n')
    parsed = read_landing_files(spark, str(path), RAW_LAPS, "json")
    assert collect_rows(parsed.rows, "seq") == [(1,)]
    assert collect_rows(parsed.malformed, "feed", "raw_text") == [
        ("raw_laps", '{"seq": 2, "year')
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_defaults_apply_only_to_missing_columns(spark, tmp_path, file_format):
    entrants_df = create_df(
        spark, RAW_ENTRANTS, rows("team_name", [None], [""], **EVENT)
    )
    schema_variants = {
        "full": (entrants_df, [(None, None), ("", None)]),
        "bare": (
            entrants_df.drop("team_name", "driver_number"),
            [("Unknown", "0")] * 2,
        ),
    }
    for name, (input_df, expected) in schema_variants.items():
        write_landing_files(input_df, str(tmp_path / name), file_format)
        parsed = read_landing_files(
            spark, str(tmp_path / name), RAW_ENTRANTS, file_format
        )
        assert_same_rows(
            collect_rows(parsed.rows, "team_name", "driver_number"), expected
        )


def test_reads_parquet_directory_with_mixed_schemas(spark, tmp_path):
    entrants_df = create_df(spark, RAW_ENTRANTS, [EVENT])
    write_landing_files(entrants_df, str(tmp_path), "parquet")
    write_landing_files(entrants_df.drop("team_name"), str(tmp_path), "parquet")
    parsed = read_landing_files(spark, str(tmp_path), RAW_ENTRANTS)
    assert_same_rows(collect_rows(parsed.rows, "team_name"), [(None,), ("Unknown",)])


def test_read_session_filters_by_year_and_optional_event_name_or_location(
    spark, tmp_path
):
    feed_dir = write_tables(
        tmp_path,
        raw_schedule=rows(
            "year round_number event_name location",
            (2023, 1, "Émeraude", None),
            (2023, 2, "Padded", " Émeraude"),
            (2023, 3, None, "émeraude"),
            (2022, 2, "Émeraude", None),
        ),
        raw_laps=rows(
            "year round_number", (2023, 1), (2023, 2), (2023, 3), (2023, 4), (2022, 2)
        ),
    )
    for event, expected in (
        ("ÉMERAUDE", [1, 3]),
        ("nowhere", []),
        (None, [1, 2, 3, 4]),
    ):
        laps_df = read_session(spark, feed_dir, 2023, event).laps
        assert sorted(seq for (seq,) in collect_rows(laps_df, "seq")) == expected


def test_unknown_file_format_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown file format"):
        read_landing_files(spark, str(tmp_path), RAW_LAPS, "xml")


def test_export_writes_single_ordered_standard_csv_and_overwrites_on_rerun(
    spark, tmp_path
):
    schema = columns(text=STRING, place=INT)
    path = str(tmp_path / "report.csv")
    records = [
        {"text": text, "place": position}
        for position, text in enumerate(TEXTS, start=1)
    ]
    report_df = (
        create_df(spark, schema, records).repartition(3).orderBy("place").limit(100)
    )

    write_csv_file(report_df, path)
    assert collect_rows(read_csv_file(spark, path, schema)) == [
        (record["text"], record["place"], record["place"]) for record in records
    ]
    with open(path, encoding="utf-8", newline="") as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            t or "" for t in TEXTS
        ]

    write_csv_file(report_df.filter("place < 0"), path)
    assert (tmp_path / "report.csv").read_text() == "text,place\n"


def test_reads_csv_directory_with_mixed_schemas_and_years(spark, tmp_path):
    full_header = "seq,year,round_number,driver_code,team_name,full_name,driver_number"
    (tmp_path / "full [1].csv").write_text(
        f"{full_header}\n1,2023,1,AAA,Heron,Ann,5\n2,2022,1,OLD,,,\n"
    )
    (tmp_path / "bare.csv").write_text(
        "driver_code,seq,year,round_number\nBBB,3,2023,1\nC,x,y,z\n"
    )
    valid_df, malformed_df = read_landing_files(
        spark, str(tmp_path), RAW_ENTRANTS, "csv", year=2023
    )
    assert_same_rows(
        collect_rows(valid_df, "driver_code", "team_name", "driver_number"),
        [("AAA", "Heron", "5"), ("BBB", "Unknown", "0")],
    )
    assert collect_rows(malformed_df, "raw_text") == [("C,x,y,z",)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_landing_files_are_gzip_compressed(spark, tmp_path, file_format):
    laps_df = create_df(spark, RAW_LAPS, [EVENT] * 1_000)
    write_landing_files(
        to_landing_format(laps_df, file_format), str(tmp_path), file_format
    )
    compressed = b"".join(file.read_bytes() for file in tmp_path.glob("part-*"))
    assert 3 * len(compressed) < len(gzip.decompress(compressed))
    parsed = read_landing_files(spark, str(tmp_path), RAW_LAPS, file_format)
    assert_same_rows(collect_rows(parsed.rows), collect_rows(laps_df))

"""Edge-case tests for column functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stintlab.functions import compounds, conversions, labels, timing
from stintlab.schemas import BIGINT, DOUBLE, LAP_TIMES, SECONDS, STRING, columns
from tests.building import create_df, rows
from tests.comparing import assert_same_rows, collect_rows

NAN, INF = float("nan"), float("inf")

CASES = {
    "duration_seconds": (
        conversions.duration_seconds,
        BIGINT,
        {
            80_123_000: Decimal("80.123"),
            1_500: Decimal("0.002"),
            -1_500: Decimal("-0.002"),
            500: Decimal("0.001"),
            499: None,
            0: None,
            999_999_999_499: Decimal("999999.999"),
            999_999_999_500: None,
            -(2**63): None,
        },
    ),
    "whole_number": (
        conversions.whole_number,
        DOUBLE,
        {
            3.7: 3,
            -3.7: -3,
            0.0: 0,
            NAN: None,
            INF: None,
            2.0**31: None,
            -(2.0**31): -(2**31),
        },
    ),
    "nonzero_number": (
        conversions.nonzero_number,
        DOUBLE,
        {3.0: 3, 0.5: 0, 0.0: None, NAN: None},
    ),
    "championship_points": (
        conversions.championship_points,
        DOUBLE,
        {
            0.125: Decimal("0.13"),
            -0.125: Decimal("-0.13"),
            999.995: None,
            NAN: None,
            INF: None,
        },
    ),
    "integer_text": (
        conversions.integer_text,
        STRING,
        {
            "07": 7,
            " +7 ": 7,
            "-1": -1,
            "7.0": None,
            "7\n": None,
            "": None,
            "9" * 11: None,
        },
    ),
    "iso_date": (
        conversions.iso_date,
        STRING,
        {
            "2000-02-29": date(2000, 2, 29),
            "2001-02-29": None,
            "2000-2-9": None,
            "0000-01-01": None,
        },
    ),
    "team_slug": (
        conversions.team_slug,
        STRING,
        {
            "Apex Dynamics": "APEX_DYNAM",
            " é": "_É",
            "Straße 1234": "STRASSE_12",
            "": "",
        },
    ),
    "optional_team_slug": (
        conversions.optional_team_slug,
        STRING,
        {"a b": "A_B", "": None},
    ),
    "normalize_compound": (
        compounds.normalize_compound,
        STRING,
        {
            "SuperSoft": "SOFT",
            "hard-medium": "MEDIUM",
            "\xa0HARD": "HARD",
            "inter": "INTERMEDIATE",
            "full wet": "WET",
            "test_unknown": "TEST_UNKNO",
            "\t\xa0c 3\n": "C 3",
            "  ": "",
            "": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_conversion(spark, name):
    function, data_type, expected = CASES[name]
    input_df = create_df(
        spark,
        columns(value=data_type),
        [{"value": value} for value in [*expected, None]],
    )
    assert collect_rows(input_df.select(function("value"))) == [
        (v,) for v in [*expected.values(), None]
    ]


def test_compound_color_defaults_to_gray_for_nonstandard_names(spark):
    names_df = create_df(
        spark, columns(name=STRING), rows("name", ["SOFT"], ["WET"], ["Soft"], [None])
    )
    colors = collect_rows(names_df.select(compounds.compound_color("name")))
    assert colors == [("red",), ("blue",), ("gray",), ("gray",)]


def test_formatted_mean_rounds_half_up(spark):
    times_df = create_df(spark, columns(time=SECONDS), rows("time", [1.001], [1.009]))
    mean_df = times_df.agg(timing.mean_seconds("time").alias("mean"))
    assert collect_rows(mean_df.select(labels.format_metric("%ss", "mean", 2))) == [
        ("1.01s",)
    ]


def test_fuel_load_is_clamped_at_zero(spark):
    fuel_model = timing.FuelModel(start_kg=3, kg_per_lap=2, sec_per_kg=0.1)
    laps_df = create_df(
        spark, LAP_TIMES, rows("lap_number", [1], [2], [3], lap_time=80)
    )
    assert_same_rows(
        collect_rows(
            laps_df.select(fuel_model.kilograms(), fuel_model.corrected_micros())
        ),
        [(3.0, 79_700_000), (1.0, 79_900_000), (0.0, 80_000_000)],
    )


def test_is_quick_includes_107_percent_boundary(spark):
    times_df = spark.range(106, 109).withColumn("best", F.lit(100))
    assert collect_rows(times_df.select(timing.is_quick("id", "best"))) == [
        (True,),
        (True,),
        (False,),
    ]

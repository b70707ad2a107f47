"""Tests for the generic DataFrame operators against plain Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stintlab.operators import keyed, skew
from stintlab.operators.dominance import aggregate_dominators
from stintlab.operators.medians import median_and_mean, rounded_median
from stintlab.operators.ordering import number_rows
from stintlab.schemas import BIGINT, STRING, columns
from tests.building import create_df, rows
from tests.comparing import assert_same_rows, collect_rows

KEYED_SCHEMA = columns(key=STRING, fixed=STRING, updated=STRING)
STORED_ROWS = rows(
    "key fixed updated", ("a", "old", "old"), ("a", "twin", "old"), (None, "old", "old")
)
INCOMING_ROWS = rows("key fixed updated", ("a", "new", None), ("b", "new", "new"))

POINTS_SCHEMA = columns(id=BIGINT, key=STRING, x=BIGINT, y=BIGINT)


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Return skewed rows with a few small groups and two hot keys, one of which is null."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 90 + rng.choices("abcdef", k=60) + ["single"]
    rng.shuffle(keys)
    values = [
        (i, key, rng.randint(0, 12), rng.randint(0, 40)) for i, key in enumerate(keys)
    ]
    return rows("id key x y", *values)


def group_points(points: list[dict]) -> list[list[dict]]:
    groups = defaultdict(list)
    for point in sorted(points, key=lambda point: (point["x"], point["id"])):
        groups[point["key"]].append(point)
    return list(groups.values())


def test_upsert_overwrites_only_update_columns_even_with_null(spark):
    stored_df = create_df(spark, KEYED_SCHEMA, STORED_ROWS)
    incoming_df = create_df(spark, KEYED_SCHEMA, INCOMING_ROWS)
    assert_same_rows(
        collect_rows(keyed.upsert(stored_df, incoming_df, ["key"], ["updated"])),
        [
            ("a", "old", None),
            ("a", "twin", None),
            (None, "old", "old"),
            ("b", "new", "new"),
        ],
    )


def test_replace_by_key_sets_missing_columns_to_null(spark):
    stored_df = create_df(spark, KEYED_SCHEMA, STORED_ROWS)
    incoming_df = create_df(spark, KEYED_SCHEMA, INCOMING_ROWS).drop("updated")
    assert_same_rows(
        collect_rows(keyed.replace_by_key(stored_df, incoming_df, ["key"])),
        [("a", "new", None), (None, "old", "old"), ("b", "new", None)],
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    values = rows("id x y", (1, None, 1), (2, 2, 2), (3, 3, None), key="a")
    df = create_df(spark, POINTS_SCHEMA, values)
    assert collect_rows(keyed.first_per_key(df, ["key"], "id")) == [("a", 1, None, 1)]
    assert collect_rows(keyed.last_per_key(df, ["key"], "id")) == [("a", 3, 3, None)]


def test_row_numbers_are_consecutive_across_partitions(strained, points):
    numbered_df = number_rows(
        create_df(strained, POINTS_SCHEMA, points), [F.desc("x"), "id"], "place"
    )
    sorted_points = sorted(points, key=lambda point: (-point["x"], point["id"]))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        collect_rows(numbered_df, "id", "place"),
        [(p["id"], i) for i, p in enumerate(sorted_points, start=1)],
    )


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_rows(
            number_rows(
                create_df(spark, POINTS_SCHEMA, []), ["id"], "place", within=["key"]
            )
        )
        == []
    )


def test_split_hot_keys_keeps_groups_intact(strained, points):
    normal_df, hot_df = skew.split_hot_keys(
        create_df(strained, POINTS_SCHEMA, points), ["key"]
    )
    assert_same_rows(
        collect_rows(hot_df.groupBy("key").count()), [("hot", 150), (None, 90)]
    )
    assert normal_df.count() == 61


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_group_operators_match_python_with_and_without_skew_handling(
    request, session, points
):
    df = create_df(request.getfixturevalue(session), POINTS_SCHEMA, points)
    groups = group_points(points)

    assert_same_rows(
        collect_rows(
            skew.with_row_number(df, ["key"], ["x", "id"], "place"), "id", "place"
        ),
        [
            (point["id"], i)
            for group in groups
            for i, point in enumerate(group, start=1)
        ],
    )
    assert_same_rows(
        collect_rows(
            skew.with_lag(df, ["key"], ["x", "id"], "y", "before"), "id", "before"
        ),
        [
            (curr["id"], prev.get("y"))
            for group in groups
            for prev, curr in zip([{}, *group], group)
        ],
    )
    assert_same_rows(
        collect_rows(
            skew.with_group_aggregates(df, ["key"], total=F.sum("y")), "id", "total"
        ),
        [
            (point["id"], sum(p["y"] for p in group))
            for group in groups
            for point in group
        ],
    )
    assert_same_rows(
        collect_rows(skew.deduplicate_steps(df, ["key"], "x", "id"), "id"),
        [
            (curr["id"],)
            for g in groups
            for prev, curr in zip([{}, *g], g)
            if prev.get("x") != curr["x"]
        ],
    )


def test_aggregate_dominators_matches_pairwise_comparison(spark, points):
    result_df = aggregate_dominators(
        create_df(spark, POINTS_SCHEMA, points),
        ["key"],
        first=["x"],
        second=[F.desc("y")],
        rivals=(F.sum, F.lit(1)),
        lowest=(F.min, F.col("id")),
    )
    expected = []
    for group in group_points(points):
        for point in group:
            dominator_ids = [
                p["id"] for p in group if p["x"] < point["x"] and p["y"] > point["y"]
            ]
            expected.append(
                (
                    point["id"],
                    len(dominator_ids) or None,
                    min(dominator_ids, default=None),
                )
            )
    assert_same_rows(collect_rows(result_df, "id", "rivals", "lowest"), expected)


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "straddling": [-1, 0],
        "far apart": [-(10**12), 3, 10**9, 10**12],
        "ties": [7] * 5 + [9] * 5,
        None: [rng.randint(-300_000, 300_000) for _ in range(101)],
    }
    values = [{"key": key, "x": x} for key, group in groups.items() for x in group]
    result_df = median_and_mean(create_df(spark, POINTS_SCHEMA, values), ["key"], "x")
    assert_same_rows(
        collect_rows(result_df, "key", "n", "median", "mean"),
        [
            (k, len(v), float(statistics.median(v)), statistics.fmean(v))
            for k, v in groups.items()
        ],
    )


def test_rounded_median_skips_nulls_and_rounds_without_clipping(spark):
    df = spark.sql(
        "VALUES (1, 9D), (1, NULL), (1, 1000), (2, -4e15), (3, NULL) AS t(k, x)"
    )
    medians = dict(collect_rows(df.groupBy("k").agg(rounded_median("x", step=5))))
    assert medians == {1: 505, 2: pytest.approx(-4e15, rel=1e-4), 3: None}

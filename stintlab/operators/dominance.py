"""Aggregate over the rows that strictly dominate each row in two orderings, without a self-join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.operators.ordering import Order

Aggregate = tuple[Callable[[Column], Column], Column]


def aggregate_dominators(
    df: DataFrame,
    keys: Sequence[str],
    first: Order,
    second: Order,
    **aggregates: Aggregate,
) -> DataFrame:
    """For each row, aggregate the rows in its group that strictly precede it in both orderings.

    Each aggregate is a ``(function, value)`` pair whose function can merge its own partial
    results, such as ``sum`` or ``min``. The result is null for non-dominated rows. The input
    rows must be distinct.

    At the most significant bit where two ``second`` ranks differ, the lower has a 0 and the higher
    a 1. So for each bit, rows are partitioned by their higher bits, and rows with a 1 take a
    running aggregate, ordered by ``first``, of rows with a 0. This counts every dominating row
    exactly once, in O(n log n) for a group of n rows and with a single shuffle.
    """
    group_window = Window.partitionBy(*keys)
    ranked = df.withColumns(
        {
            "_first": F.dense_rank().over(group_window.orderBy(*first)),
            "_second": F.dense_rank().over(group_window.orderBy(*second)) - 1,
        }
    ).withColumn("_bits", F.length(F.bin(F.max("_second").over(group_window))))
    exploded = ranked.selectExpr(
        "*", "explode(sequence(0, _bits - 1)) AS _bit"
    ).selectExpr(
        "*",
        "shiftright(_second, _bit + 1) AS _above",
        "getbit(_second, _bit) = 1 AS _receives",
    )
    preceding_window = (
        Window.partitionBy(*keys, "_bit", "_above")
        .orderBy("_first")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_bit_set = F.col("_receives")
    partial_aggs = exploded.withColumns(
        {
            name: F.when(
                is_bit_set, agg_func(F.when(~is_bit_set, value)).over(preceding_window)
            )
            for name, (agg_func, value) in aggregates.items()
        }
    )
    return partial_aggs.groupBy(*df.columns).agg(
        *[
            agg_func(F.col(name)).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ]
    )

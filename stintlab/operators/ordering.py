"""Row numbering and top-k selection without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators.keyed import join_null_safe
from stintlab.session import checkpoint, stage

Order = Sequence[str | Column]

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame, order: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number sorted by ``order``, restarting for each ``within`` group.

    Rows are range-partitioned and sorted, and each partition is offset by the row counts of the
    preceding ones, so groups can be any size. The sorted rows are checkpointed because recomputing
    them could sample different range bounds. One count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        rows.orderBy(*within, *order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({name}, {ROW_OFFSET_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    numbered = sorted_df.withColumn(
        name,
        F.expr(
            f"array({offsets_sql})[{partition_id}] + {name} % {1 << ROW_OFFSET_BITS}"
        ),
    )
    if not within:
        return numbered
    group_starts = stage(numbered.groupBy(*within).agg(F.min(name).alias("_start")))
    group_row_number = F.col(name) - F.col("_start") + 1
    return (
        join_null_safe(numbered, group_starts, within)
        .withColumn(name, group_row_number)
        .drop("_start")
    )


def top_k(rows: DataFrame, order: Order, k: int | None) -> DataFrame:
    """Sort rows and keep the first ``k``, or all of them if ``k`` is None."""
    ordered = rows.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def best_per_group(
    rows: DataFrame, keys: Sequence[str], lowest: Order, values: Sequence[str]
) -> DataFrame:
    """Return ``values`` from each group's minimum row, comparing ``lowest`` lexicographically."""
    sort_key = F.struct(*lowest)
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*values), sort_key).alias("_best"))
    return best.select(*keys, "_best.*")

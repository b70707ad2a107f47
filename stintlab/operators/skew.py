"""Per-group operators that stay parallel on skewed data.

A window sends a whole group to one task. That is the cheapest plan for regular keys, but it fails
on a hot key, such as a lap duplicated a billion times. Each operator therefore first estimates
group sizes, reading only the key columns. Regular keys then use the window, and hot keys use a
plan that distributes their rows across the cluster. The estimate only selects the plan: both
plans process every row and return the same result.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.operators.keyed import first_per_key, join_null_safe
from stintlab.operators.ordering import Order, number_rows

Attach = Callable[..., DataFrame]

HOT_KEY_ROWS_SETTING = "spark.stintlab.crowdedGroupRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# On-disk input bytes sorted per task. Lap data is about fifteen times larger in memory.
TASK_BYTES_SETTING = "spark.stintlab.sortedBytesPerTask"
DEFAULT_TASK_BYTES = 8 << 20
MAX_PARTITIONS = 32_768

# Bounds the size of every broadcast below. A key beyond this limit is still fully processed by
# the window plan, and accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# The sampling fraction is chosen so that a key at the threshold is sampled about this many times.
_SAMPLES_PER_HOT_KEY = 100

# Recent estimates, cached by input and keys. A stale entry affects performance, not correctness.
_HOT_KEY_CACHE_SIZE = 64
_hot_key_cache: deque[tuple[tuple, pa.Table]] = deque(maxlen=_HOT_KEY_CACHE_SIZE)


def _estimate_input_sizes(df: DataFrame) -> list[int]:
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(inputs.apply(i).computeStats().sizeInBytes()) for i in range(inputs.size())
    ]


def repartition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input by ``keys`` so that each partition is cheap to sort.

    A subsequent window over the keys needs no extra shuffle. This is a no-op if a default
    shuffle is guaranteed to produce enough partitions, or if the input size is unknown.
    """
    spark = df.sparkSession
    unknown_size = spark._jconf.defaultSizeInBytes()
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    max_input_bytes = max(
        (size for size in _estimate_input_sizes(df) if size < unknown_size), default=0
    )
    num_partitions = min(max_input_bytes // bytes_per_task + 1, MAX_PARTITIONS)
    # AQE coalesces shuffle partitions by compressed size, down to one per core.
    min_partitions = min(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, *keys) if num_partitions > min_partitions else df
    )


def _estimate_hot_keys(keys_df: DataFrame, input_bytes: int) -> pa.Table:
    """Detect hot keys by sampling, caching the result by plan, schema, input size and threshold."""
    threshold = int(
        keys_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    cache_key = keys_df.semanticHash(), keys_df.schema.json(), input_bytes, threshold
    hot_keys = dict(_hot_key_cache.copy()).get(cache_key)
    if hot_keys is None:
        fraction = min(_SAMPLES_PER_HOT_KEY / threshold, 1.0)
        key_counts = (
            keys_df.sample(fraction=fraction, seed=0).groupBy(*keys_df.columns).count()
        )
        hot_key_counts = key_counts.filter(F.col("count") > threshold * fraction)
        hot_keys = (
            hot_key_counts.orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .drop("count")
            .toArrow()
        )
        _hot_key_cache.append((cache_key, hot_keys))
    return hot_keys


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with regular keys and the rows with hot keys (None if there are none).

    Unless the input is small enough to broadcast, the first call for it triggers a Spark job.
    """
    spark = df.sparkSession
    input_bytes = sum(_estimate_input_sizes(df))
    if input_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return df, None
    keys_df = df.select(*keys)
    hot_keys = _estimate_hot_keys(keys_df, input_bytes)
    if not hot_keys.num_rows:
        return df, None
    hot_keys_df = F.broadcast(spark.createDataFrame(hot_keys, keys_df.schema))
    return (
        join_null_safe(df, hot_keys_df, keys, "left_anti"),
        join_null_safe(df, hot_keys_df, keys, "left_semi"),
    )


def deduplicate_steps(
    df: DataFrame, keys: Sequence[str], step_col: str, order_col: str
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each non-null ``step_col`` in each group.

    The result is partitioned by ``keys`` and sorted by ``step_col``, so subsequent windows and
    aggregations over the same keys need no extra shuffle. Rows with hot keys are deduplicated
    before they are shuffled.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    if hot_df is not None:
        regular_df = regular_df.unionByName(
            first_per_key(hot_df, [*keys, step_col], order_col)
        )
    previous_step = F.lag(step_col).over(
        Window.partitionBy(*keys).orderBy(step_col, order_col)
    )
    is_duplicate = previous_step.eqNullSafe(F.col(step_col))
    flagged = repartition_for_sort(regular_df, keys).withColumn(
        "_is_copy", is_duplicate
    )
    return flagged.filter("NOT _is_copy").drop("_is_copy")


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Attach], DataFrame],
) -> DataFrame:
    """Apply a transformation that needs per-group aggregates on each row, in one or more steps.

    ``transform(df, attach)`` receives complete groups and calls ``attach(df, name=aggregate)`` to
    add group aggregates to every row. Regular keys use a window. Hot keys use a broadcast join
    with the aggregates, so their rows are never shuffled.
    """

    def attach_by_window(subset: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*keys)
        return subset.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def attach_by_broadcast(subset: DataFrame, **aggregates: Column) -> DataFrame:
        agg_df = subset.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return join_null_safe(subset, F.broadcast(agg_df), keys)

    regular_df, hot_df = split_hot_keys(df, keys)
    result = transform(repartition_for_sort(regular_df, keys), attach_by_window)
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, attach_by_broadcast))
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the given per-group aggregates to every row."""
    return apply_per_group(
        df, keys, lambda subset, attach: attach(subset, **aggregates)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, sorted by ``order``."""
    regular_df, hot_df = split_hot_keys(df, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    result = repartition_for_sort(regular_df, keys).withColumn(
        output_col, row_number.cast("long")
    )
    if hot_df is None:
        return result
    return result.unionByName(number_rows(hot_df, order, output_col, within=keys))


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Order, input_col: str, output_col: str
) -> DataFrame:
    """Add the value of ``input_col`` from the group's previous row, or null for its first row."""
    regular_df, hot_df = split_hot_keys(df, keys)
    previous_value = F.lag(input_col).over(Window.partitionBy(*keys).orderBy(*order))
    result = repartition_for_sort(regular_df, keys).withColumn(
        output_col, previous_value
    )
    if hot_df is None:
        return result
    numbered = number_rows(hot_df, [*keys, *order], "_row")
    shifted = numbered.select(
        *keys, (F.col("_row") + 1).alias("_row"), F.col(input_col).alias(output_col)
    )
    joined = join_null_safe(numbered, shifted, [*keys, "_row"], "left")
    return result.unionByName(joined.drop("_row"))

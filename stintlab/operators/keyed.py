"""Deduplicate, join and merge DataFrames by key.

The merge functions return the updated table. ``source`` must have at most one row per key, while
``target`` may have duplicate keys. Columns missing from ``source`` are null in inserted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key. Tied rows must be exact duplicates.

    This uses an aggregation, so a key's rows are combined before the shuffle, even for hot keys.
    """
    return _deduplicate_by_key(df, keys, order_col, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key; see :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, order_col, F.max_by)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum the non-key columns of several DataFrames per key, defaulting to 0.

    This combines counts like a chain of full outer joins, but in a single shuffle.
    """
    combined = union_all(dfs)
    value_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_cols]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys without disabling skew join optimization downstream.

    Spark splits skewed join partitions only if both sides come directly from a shuffle, which is
    not the case for a side already grouped by the join key. Grouping by a struct avoids that.
    """
    return df.select(F.struct(*keys).alias("_key")).distinct().select("_key.*")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``right``, which should have few duplicate keys."""
    return left.join(right.select(*keys), list(keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows that :func:`semi_join` drops. Null keys never match, so they are kept."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def flag_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``right``."""
    right_keys = distinct_keys(right, keys).withColumn(flag_col, F.lit(True))
    joined = left.join(right_keys, list(keys), "left")
    return joined.selectExpr(*left.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def update_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_cols`` in matched target rows with the source values, including nulls."""
    changes = source.select(*keys, F.struct(*update_cols).alias("_change"))
    matched = F.col("_change").isNotNull()
    values = {
        name: F.when(matched, F.col(f"_change.{name}")).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        target.join(changes, list(keys), "left")
        .withColumns(values)
        .select(*target.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert rows with new keys, and update only ``update_cols`` for existing keys.

    Uses an anti join and a left join because Spark cannot split skewed keys in a full outer join.
    """
    new_rows = anti_join(source, distinct_keys(target, keys), keys)
    updated = update_matches(target, source, keys, update_cols)
    return updated.unionByName(new_rows, allowMissingColumns=True)


def upsert_dimension(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Perform an :func:`upsert` in a single shuffle. Target keys must be unique and non-null."""
    combined = union_all(
        [target.selectExpr("*", "0 AS _age"), source.selectExpr("*", "1 AS _age")]
    )
    agg_funcs = {
        name: F.max_by if name in update_cols else F.min_by for name in target.columns
    }
    agg_exprs = [
        func(name, "_age").alias(name)
        for name, func in agg_funcs.items()
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*agg_exprs)


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key exists in ``source``, then insert all source rows."""
    return anti_join(target, source, keys).unionByName(source, allowMissingColumns=True)

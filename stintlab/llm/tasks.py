"""Helpers for running vectorized code in Spark tasks on size-limited Arrow slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.arrays import TextBatch, lengths_to_offsets
from stintlab.session import enable_skew_join_optimization

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and enable skew join optimization, unless already configured.

    In local mode, also add this package to the workers' ``PYTHONPATH``. On a cluster, ship it with
    ``--py-files``.
    """
    enable_skew_join_optimization(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * MAX_SLICE_BYTES))
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and _PACKAGE_ROOT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_ROOT])


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(_row_bytes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield slices within the byte and row limits. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(_row_bytes(values))
    start = 0
    while start < len(values):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(start + 1, min(max_end, start + max_rows))
        yield values[start:end]
        start = end


def _release_memory() -> None:
    """Release unused memory to the OS, since a worker outlives its task and may stay idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_array_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    **limits: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``column`` (see ``iter_slices``)."""
    configure_session(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(chunk) for batch in batches for chunk in iter_slices(batch, **limits)
        )
        _release_memory()

    # Mark as nondeterministic so the optimizer doesn't run the UDF for a filter and again after it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def text_bytes(text_col: str | Column = "text") -> Column:
    """Return a text column as UTF-8 bytes."""
    return (
        (F.col(text_col) if isinstance(text_col, str) else text_col)
        .cast("string")
        .cast("binary")
    )


def apply_text_udf(
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    text_col: str | Column = "text",
    **limits,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, treating nulls as empty."""
    return apply_array_udf(
        lambda values: func(TextBatch.of(values)),
        return_type,
        text_bytes(text_col),
        **limits,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.StructArray]], Iterable[pa.StructArray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of slices. It may yield any number of rows."""
    configure_session(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_slices(batch.to_struct_array())
        )
        yield from map(pa.RecordBatch.from_struct_array, func(chunks))
        _release_memory()

    return df.mapInArrow(process_batches, schema)

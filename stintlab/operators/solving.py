"""Run a small numeric solver on problems that Spark has already aggregated to one row each."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import stintlab

# Serialize the solver code with each task, so executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(stintlab)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    Otherwise AQE coalesces small partitions, which limits parallelism for expensive per-row work.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def solve_each(
    problems: DataFrame,
    passthrough_cols: Sequence[str],
    solve: Callable[[dict[str, Any]], Iterable[tuple]],
    result_schema: StructType,
) -> DataFrame:
    """Return one row per tuple that ``solve`` yields, prefixed with the input's ``passthrough_cols``.

    Rows are sent to Python in Arrow batches and converted to dictionaries one at a time.
    """
    schema = StructType(
        [*problems.select(*passthrough_cols).schema.fields, *result_schema.fields]
    )
    arrow_schema = to_arrow_schema(schema)
    names = schema.names

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_struct_array():
                problem = row.as_py()
                passthrough = [problem[name] for name in passthrough_cols]
                records.extend(
                    dict(zip(names, [*passthrough, *result]))
                    for result in solve(problem)
                )
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return problems.mapInArrow(solve_batches, schema)

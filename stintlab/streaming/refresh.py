"""Incremental refresh shared by all streaming jobs: log the input and recompute affected keys.

Timing data is corrected days later, and a late lap can split a stint or replace an earlier lap,
so no watermark is safe and operator state would grow without bound. Each job therefore stores its
input in a Parquet log next to its output. A micro-batch recomputes only the affected cars or
races, using the same functions as the batch jobs, and rewrites only their blocks. Each block holds
a few events, or more if the job starts with a backlog.
The output depends only on the data received, not on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlab import files
from stintlab.operators.keyed import distinct_keys, semi_join
from stintlab.schemas import BIGINT, TableSpec
from stintlab.session import cached
from stintlab.sources.landing import build_file_schema, drop_column_defaults
from stintlab.sources.table import KeyScope, open_for_writing

# Number of batches between compactions, which merge small files in the affected log partitions.
COMPACT_EVERY = 50


class AffectedKeys(NamedTuple):
    """The ``scope`` of the keys in batch ``batch_id``, and a superset of their logged rows."""

    nearby: DataFrame
    scope: KeyScope
    batch_id: int

    @property
    def rows(self) -> DataFrame:
        """All rows received so far for the affected keys."""
        return semi_join(self.nearby, self.scope.keys, self.scope.on)

    def summed_up(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compute ``aggregate(self.rows)`` for an aggregation that handles each key independently.

        A large key set is joined to the smaller aggregated result instead of to every row. Keys
        small enough to broadcast are still applied first, because Spark pushes that join down.
        """
        return semi_join(aggregate(self.nearby), self.scope.keys, self.scope.on)

    def revised(self, results: DataFrame) -> DataFrame:
        """Add a ``revision`` column set to the batch id."""
        return results.withColumn("revision", F.lit(self.batch_id))


def read_file_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(build_file_schema(spec))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return drop_column_defaults(reader.parquet(folder)).select(*spec.schema.names)


def start_incremental_refresh(
    stream: DataFrame,
    folder: str,
    name: str,
    input_spec: TableSpec,
    key_columns: Sequence[str],
    refresh: Callable[[AffectedKeys], None],
    digest: Callable[[DataFrame], DataFrame] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that calls ``refresh`` with the affected keys after each micro-batch.

    Args:
        stream: The input stream.
        folder: Location of the job's input log and checkpoint. Restarting with the same folder
            resumes from the checkpoint without losing or duplicating rows.
        name: Distinguishes this job's log and checkpoint from others in the folder.
        input_spec: The schema and partitioning of the input log.
        key_columns: The non-null key by which results are recomputed. It must include the columns
            used for partitioning.
        refresh: Writes the results for the affected keys. An interrupted batch is replayed, so it
            must be idempotent: overwrite rather than append.
        digest: Reduces a batch to the data that needs to be logged.
        interval: The trigger interval, such as ``"10 seconds"``. If omitted, the job processes
            all available input and stops.
    """
    spark = stream.sparkSession
    log_spec = input_spec.extended(f"{name}_received", batch_id=BIGINT).live()
    log = open_for_writing(spark, folder, log_spec)
    resuming = log.exists()

    def write_to_log(incoming: DataFrame, scope: KeyScope, batch_id: int) -> None:
        # Only the first batch after a restart can already be in the log. Rewrite instead of
        # appending, to replace any rows left by the interrupted attempt.
        is_replay = (
            resuming
            and not log.near(scope).filter(F.col("batch_id") >= batch_id).isEmpty()
        )
        if is_replay or batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            prior_rows = log.read(scope).filter(F.col("batch_id") < batch_id)
            log.update(prior_rows.unionByName(incoming), scope)
        else:
            log.append(incoming)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal resuming
        reduced = digest(batch_df) if digest else batch_df
        incoming = reduced.withColumn("batch_id", F.lit(batch_id).cast("long"))
        # Cache a reduced batch: it is small, and is read for both the keys and the log write.
        cache_context = cached(incoming) if digest else nullcontext()
        # Caching gives the keys size statistics, so a small key set is broadcast in log joins.
        with cache_context, cached(distinct_keys(incoming, key_columns)) as keys:
            log.fit_blocks(keys)
            scope = log.scope(keys, key_columns)
            if scope.partitions:
                write_to_log(incoming, scope, batch_id)
                refresh(AffectedKeys(log.near(scope).drop("batch_id"), scope, batch_id))
        resuming = False

    return start_foreach_batch(stream, folder, name, process_batch, interval)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch.

    See :func:`start_incremental_refresh` for the other arguments.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", files.join(folder, f"{name}_progress"))
    if interval:
        return writer.trigger(processingTime=interval).start()
    return writer.trigger(availableNow=True).start()

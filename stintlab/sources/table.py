"""A plain partitioned Parquet table that supports appends and partial updates.

Rows are partitioned by season and by *block*, a range of race ids or round numbers. An update
rewrites only the affected blocks, using Spark's dynamic partition overwrite: the new files are
staged and swapped in when the job commits, so a failed job leaves the old rows in place. A table
too small to partition has a single block, which gives it the same protection. Only one writer is
supported, and it must open the table with :func:`open_for_writing`.

The block size is saved in a metadata file next to the tables on the first write, and from then on
applies to all tables in that folder that share the same block column.
"""

from __future__ import annotations

import secrets
import threading
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stintlab import files
from stintlab.operators.keyed import first_per_key, semi_join, anti_join, union_all
from stintlab.schemas import INT, WAREHOUSE_BLOCK, TableSpec
from stintlab.session import (
    COMPRESSION,
    run_concurrently,
    enable_skew_join_optimization,
)

BLOCK_COLUMN = "block"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BLOCK_SIZE_SETTING = "spark.stintlab.blockSize"

# Block numbers wrap around at this limit, which bounds the number of partitions per season, and
# therefore the partition list that an update collects.
MAX_BLOCKS = 16_384

# Up to this many blocks are cheap to write and list, however few rows each one contains.
FEW_BLOCKS = 32
_MAX_DOUBLINGS = 40

# Above this many partitions, listing whole seasons in parallel is faster than per-folder lookups.
MAX_FOLDER_LOOKUPS = 64

# Truncating a partition is a single-task job, so this many are run concurrently.
_EMPTY_PARTITION_BATCH_SIZE = 16

# A load writes several tables concurrently, and they share the block size metadata file.
_block_size_lock = threading.RLock()


class IncompletePartitionSwapError(OSError):
    """A partition is missing because a writer is replacing it or was killed while doing so."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


@dataclass(frozen=True)
class KeyScope:
    """A key-based selection of rows, valid for any table with the same partitioning.

    It selects the rows that match ``keys`` on the join columns ``on``, all of which are stored in
    ``partitions``. ``span`` is a range predicate that they all satisfy, which lets Parquet skip
    most other rows through predicate pushdown.
    """

    keys: DataFrame
    on: tuple[str, ...]
    partitions: tuple[str, ...]
    span: Column


class Table:
    """The table defined by ``spec``, stored in a subfolder of ``folder`` named after it.

    Input rows only need the columns used for partitioning; other missing columns become null. A
    row without a serial id is new, and gets an id above all existing ones and a ``created_at``.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.spec = spec
        self.path = files.join(folder, spec.name)
        self._block_size_note = files.join(folder, f"_block_size_{spec.block_column}")
        self._highest_id_note = files.join(self.path, "_highest_id")
        self._levels = (
            [spec.season_column, BLOCK_COLUMN] if spec.season_column else [BLOCK_COLUMN]
        )
        self.layout_columns = [
            name for name in self._levels if name not in spec.schema.names
        ]
        layout_fields = [StructField(name, INT) for name in self.layout_columns]
        self._schema = StructType([*spec.schema.fields, *layout_fields])

    def exists(self) -> bool:
        """Return whether the table has been written. A missing table reads as empty."""
        return files.exists(self.spark, self.path)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self._schema)

    def block_size(self) -> int:
        """Return the saved block size, falling back to the size a first write would save."""
        with _block_size_lock:
            saved = files.read_number(self.spark, self._block_size_note)
            if not saved and self.exists():
                raise FileNotFoundError(
                    f"{self._block_size_note} is missing; import the tables"
                )
        return saved or int(
            self.spark.conf.get(BLOCK_SIZE_SETTING, str(self.spec.block_size))
        )

    def fit_blocks(self, initial_df: DataFrame) -> None:
        """Tune the block size of a new folder so that a backlog does not create many small files.

        The size doubles until the rows fit in a few blocks, or each block has as many races as a
        warehouse block, however sparse the ids are. A saved or configured size is left unchanged.
        """
        configured_size = self.spark.conf.get(BLOCK_SIZE_SETTING, None)
        if configured_size or files.read_number(self.spark, self._block_size_note):
            return
        column = self.spec.block_column
        min_size = self.block_size()
        sizes_expr = (
            f"transform(sequence(0, {_MAX_DOUBLINGS}), n -> shiftleft({min_size}L, n))"
        )
        distinct_values = initial_df.select(column).dropna().distinct()
        candidates = (
            distinct_values.selectExpr(column, f"explode({sizes_expr}) AS size")
            .groupBy("size")
            .agg(
                F.expr(f"approx_count_distinct({column} div size) AS blocks"),
                F.expr(
                    f"greatest({FEW_BLOCKS}, count(*) div {WAREHOUSE_BLOCK}) AS allowed"
                ),
            )
        )
        size = candidates.filter("blocks <= allowed").agg(F.min("size")).first()[0]
        with _block_size_lock:
            if size and not files.read_number(self.spark, self._block_size_note):
                files.write_number(self.spark, self._block_size_note, size)

    def blocks_of(self, values: Sequence[int]) -> list[int]:
        """Return the block numbers for the given race ids or round numbers."""
        size = self.block_size()
        return sorted({value // size % MAX_BLOCKS for value in values})

    def partitions_of(self, values: Sequence[int]) -> list[str]:
        """Return the partitions, in any season, that may contain the race ids or round numbers."""
        seasons = files.list_paths_newest_first(
            self.spark, files.join(self.path, f"{self._levels[0]}=*")
        )
        blocks = self.blocks_of(values)
        return [
            f"{season.split('/')[-1]}/{BLOCK_COLUMN}={n}"
            for season in seasons
            for n in blocks
        ]

    def scope(self, keys: DataFrame, on: Sequence[str]) -> KeyScope:
        """Build the scope for ``keys``, which must include the columns used for partitioning."""
        column = F.col(self.spec.block_column)
        partition_bounds = (
            keys.withColumn(BLOCK_COLUMN, self._block())
            .groupBy(*self._levels)
            .agg(F.min(column).alias("low"), F.max(column).alias("high"))
            .collect()
        )
        low = min((row.low for row in partition_bounds), default=0)
        high = max((row.high for row in partition_bounds), default=0)
        partitions = tuple(sorted(self._partition(row) for row in partition_bounds))
        return KeyScope(keys, tuple(on), partitions, column.between(low, high))

    def read(self, scope: KeyScope | None = None) -> DataFrame:
        """Read the declared columns and the season column, optionally filtered to ``scope``."""
        if scope is None:
            return self.scan().drop(BLOCK_COLUMN)
        return semi_join(self.near(scope), scope.keys, scope.on)

    def near(self, scope: KeyScope | None) -> DataFrame:
        """Read a superset of ``scope`` by partition pruning and a range filter, avoiding a join."""
        if scope is None:
            return self.read()
        return self.scan(scope.partitions).filter(scope.span).drop(BLOCK_COLUMN)

    def scan(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table, including all partition columns."""
        if any(self._unswapped()):
            raise IncompletePartitionSwapError(
                f"{self.path} is incomplete until its writer has run to the end"
            )
        if partitions is None:
            return self._read_folders([self.path])
        if len(partitions) <= MAX_FOLDER_LOOKUPS:
            return self._read_folders(
                [files.join(self.path, name) for name in partitions]
            )
        segments = [
            f"'{n}=' || coalesce(string({n}), '{NULL_PARTITION}')" for n in self._levels
        ]
        quoted_names = ", ".join(f"'{name}'" for name in partitions)
        parent_paths = {
            files.join(self.path, *name.split("/")[:-1]) for name in partitions
        }
        df = self._read_folders(sorted(parent_paths))
        return df.filter(f"concat_ws('/', {', '.join(segments)}) IN ({quoted_names})")

    def highest_id(self) -> int:
        """Return the maximum serial id, or 0, using only Parquet footer statistics."""
        if not (self.spec.serial_id and self.exists()):
            return 0
        # Only the DataSource V2 reader supports aggregate pushdown. A separate session keeps these
        # settings from affecting other queries.
        pushdown_session = self.spark.newSession()
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        df = pushdown_session.read.schema(self._schema).parquet(self.path)
        return df.agg(F.max(self.spec.serial_id)).first()[0] or 0

    def _last_id(self) -> int:
        """Return the saved serial id high-water mark, falling back to the maximum stored id."""
        saved = (
            files.read_number(self.spark, self._highest_id_note)
            if self.spec.serial_id
            else 0
        )
        return self.highest_id() if saved is None else saved

    def keep_identity(self, df: DataFrame, scope: KeyScope | None = None) -> DataFrame:
        """Join the existing serial id and ``created_at`` of each key onto recomputed rows.

        This makes rebuilding the same rows idempotent.
        """
        key = self.spec.key
        serial_id = self.spec.serial_id
        existing = self.near(scope).select(*key, serial_id, "created_at")
        return df.join(first_per_key(existing, key, serial_id), list(key), "left")

    def append(self, df: DataFrame) -> int:
        """Append rows and return the previous serial id high-water mark; new ids are above it."""
        last_id = self._last_id()
        self._write(df, last_id, "append")
        return last_id

    def append_new(self, df: DataFrame, scope: KeyScope | None = None) -> None:
        """Append only the rows whose key is not in the table yet, so reruns are idempotent.

        Pass a ``scope`` that covers all the rows to avoid reading the rest of the table.
        """
        self.append(anti_join(df, self.near(scope), self.spec.key))

    def update(self, df: DataFrame, scope: KeyScope | None = None) -> None:
        """Replace the rows in ``scope``, or all rows, with ``df``, which may derive from them."""
        if scope is None:
            self._swap_in(df, self.scan(), None)
        elif scope.partitions:
            existing = self.scan(scope.partitions)
            unaffected = anti_join(existing, scope.keys, scope.on)
            self._swap_in(union_all([unaffected, df]), existing, scope.partitions)

    def compact(self, partitions: Sequence[str]) -> None:
        """Compact the given partitions into as few files as their size warrants."""
        if self.exists():
            existing = self.scan(partitions)
            self._swap_in(existing, existing, partitions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from the table itself."""
        files.validate_output_folder(self.spark, self.path, f"{self._levels[0]}=")
        self._write(df, 0, "overwrite")

    def recreate(self) -> None:
        """Drop the table and write an empty file from which any reader can infer the schema."""
        self.overwrite(self.no_rows())
        self._write_empty([self._partition([0] * len(self._levels))])

    def finish_swap(self) -> None:
        """Complete any partition swap that was interrupted when a writer was killed.

        Spark deletes a partition's old folder before renaming the staged one. The staged files are
        already marked as complete by then, so they can safely be moved to the target path.
        """
        for staged_path, target_path in self._unswapped():
            files.move_if_absent(self.spark, staged_path, target_path)

    def _unswapped(self) -> Iterator[tuple[str, str]]:
        """Yield the staged and target paths of fully staged partitions whose target is missing."""
        marker_pattern = files.join(self.path, ".spark-staging-*", "_SUCCESS")
        for marker in files.list_paths_newest_first(self.spark, marker_pattern):
            staging_dir = marker.removesuffix("_SUCCESS")
            pattern = files.join(
                staging_dir, *[f"{column}=*" for column in self._levels]
            )
            for staged_path in files.list_paths_newest_first(self.spark, pattern):
                target_path = files.join(
                    self.path, staged_path.removeprefix(staging_dir)
                )
                if not files.exists(self.spark, target_path):
                    yield staged_path, target_path

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        if not existing_folders:
            return self.no_rows()
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*existing_folders).selectExpr(*self._schema.names)

    def _block(self) -> Column:
        if not self.spec.block_column:
            return F.lit(0)
        column = self.spec.block_column
        size = self.block_size()
        floor_div_expr = f"{column} div {size} - int({column} % {size} < 0)"
        return F.expr(f"int(pmod({floor_div_expr}, {MAX_BLOCKS}))")

    def _partition(self, values: Sequence[int | None]) -> str:
        return "/".join(
            f"{name}={NULL_PARTITION if value is None else value}"
            for name, value in zip(self._levels, values)
        )

    def _write_empty(self, partitions: Sequence[str]) -> None:
        empty_df = self.no_rows().drop(*self._levels)
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(files.join(self.path, partition))

    def _swap_in(
        self, df: DataFrame, old_df: DataFrame, partitions: Sequence[str] | None
    ) -> None:
        old_files = set(old_df.inputFiles())
        self._write(df, self._last_id(), "overwrite", "dynamic")

        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        stale_files = (
            old_files.intersection(self.scan(partitions).inputFiles())
            if old_files
            else ()
        )
        depth = len(self._levels)
        stale_dirs = {
            "/".join(file.split("/")[-1 - depth : -1]) for file in stale_files
        }
        to_truncate = sorted(
            stale_dirs if partitions is None else stale_dirs.intersection(partitions)
        )
        groups = [
            to_truncate[i::_EMPTY_PARTITION_BATCH_SIZE]
            for i in range(_EMPTY_PARTITION_BATCH_SIZE)
        ]
        run_concurrently(
            self.spark,
            *[partial(self._write_empty, group) for group in groups if group],
        )

    def _arrange(self, df: DataFrame, last_id: int) -> DataFrame:
        """Cast rows to the table schema, rebalance and sort them, and assign ids to new rows."""
        df = df.withColumn(BLOCK_COLUMN, self._block())
        input_columns = set(df.columns)
        typed = df.selectExpr(
            *[
                f"CAST({field.name if field.name in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._schema
            ]
        )
        # Rebalancing merges small output files and splits large ones.
        rebalanced = (
            typed.hint("rebalance", *self._levels) if self.spec.block_column else typed
        )
        sort_columns = dict.fromkeys([*self._levels, *self.spec.key])
        sorted_df = rebalanced.sortWithinPartitions(*sort_columns)
        serial_id = self.spec.serial_id
        if not serial_id:
            return sorted_df
        # Generate ids in the write stage, where a task retry cannot produce duplicates.
        new_id = f"{last_id + 1} + monotonically_increasing_id()"
        created_at = f"if({serial_id} IS NULL, localtimestamp(), created_at)"
        return sorted_df.withColumns(
            {
                serial_id: F.expr(f"coalesce({serial_id}, {new_id})"),
                "created_at": F.expr(created_at),
            }
        )

    def _write(
        self, df: DataFrame, last_id: int, mode: str, overwrite_mode: str = "static"
    ) -> None:
        """Write rows with new ids above ``last_id``, maintaining the block size and id metadata."""
        with _block_size_lock:
            if self.spec.block_column and not files.read_number(
                self.spark, self._block_size_note
            ):
                files.write_number(self.spark, self._block_size_note, self.block_size())
        prepared = self._arrange(df, last_id)
        if not self.spec.serial_id:
            self._save(prepared, mode, overwrite_mode)
            return
        # Invalidate the high-water mark first, so after a crash the next writer reads the footers.
        if self.exists():
            files.write_number(self.spark, self._highest_id_note, None)
        metrics = Observation()
        self._save(
            prepared.observe(metrics, F.max(self.spec.serial_id).alias("id")),
            mode,
            overwrite_mode,
        )
        if _wait_for_observation(metrics):
            max_id = max(last_id, metrics.get.get("id") or 0)
            files.write_number(self.spark, self._highest_id_note, max_id)

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        # Randomize the attempt id: jobs with the same id share a temporary folder, and a job
        # commits all finished tasks found there, including those of an earlier, killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*self._levels).parquet(self.path, compression=COMPRESSION)


def _wait_for_observation(observation: Observation, timeout_seconds: float = 5) -> bool:
    """Wait for an observation with a timeout, since a busy listener bus may drop its event."""
    future = observation._jo.future()
    deadline = time.monotonic() + timeout_seconds
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    return future.isCompleted()


def open_for_writing(spark: SparkSession, folder: str, spec: TableSpec) -> Table:
    """Open a table as its only writer, first completing any interrupted partition swap."""
    table = Table(spark, folder, spec)
    table.finish_swap()
    return table

"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stintlab import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SKEWED_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Parquet compression codec for tables and staged data.
COMPRESSION = "zstd"

# These settings are for performance and housekeeping only; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("stintlab")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless already configured.

    By default Spark skips it when the next operator could reuse the join's partitioning, so a race
    with a third of all laps ends up in a single task. Called whenever a table or feed is opened.
    """
    if spark.conf.get(SKEWED_JOIN_SETTING, None) is None:
        spark.conf.set(SKEWED_JOIN_SETTING, "true")


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local session may omit it, and falls
    back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stintlab-")
        fs, path = files.resolve(spark, checkpoint_dir)
        fs.deleteOnExit(path)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory in shared storage that is deleted when the application exits."""
    scratch_dir = files.join(
        configure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    fs, path = files.resolve(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def publish(rows: DataFrame, folder: str, name: str, **options: Any) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``rows`` and read it back."""
    path = files.join(folder, name)
    files.validate_output_folder(rows.sparkSession, path, "part-")
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    Unlike a checkpoint, the result is columnar and has accurate size statistics, so Spark
    broadcasts it in joins exactly when it is under the broadcast threshold.
    """
    path = files.join(create_scratch_dir(rows.sparkSession, "stage"), "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

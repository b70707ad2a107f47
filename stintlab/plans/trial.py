"""Scratch copies of stored tables, for running loads and repairs without modifying the source."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stintlab.schemas import TableSpec
from stintlab.session import create_scratch_dir
from stintlab.sources.warehouse import WarehouseWriter, import_warehouse


def create_trial_warehouse(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> WarehouseWriter:
    """Copy the given tables from ``folder`` into a new warehouse, leaving other tables empty."""
    return import_warehouse(
        spark, folder, create_scratch_dir(spark, "warehouse"), specs
    )

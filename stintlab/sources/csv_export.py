"""Read and write reports of bounded size as single, named CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintlab import files
from stintlab.session import create_scratch_dir
from stintlab.sources.landing import CSV_DIALECT, CSV_READ_OPTIONS


def write_csv_file(report: DataFrame, path: str) -> None:
    """Write a top-k report to a single UTF-8 CSV file with a header, preserving row order.

    A single task writes the file, so this is not suitable for results that grow with the data.
    """
    spark = report.sparkSession
    parts_dir = files.join(create_scratch_dir(spark, "csv"), "parts")
    report.coalesce(1).write.options(**CSV_DIALECT).csv(parts_dir, compression="none")
    (part_file,) = files.list_paths_newest_first(spark, files.join(parts_dir, "part-*"))
    files.copy_file(spark, part_file, path)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV file, adding each record's 1-based position as ``record_number``."""
    # A multiline CSV file is not splittable, so it is one partition and the ids are consecutive.
    records = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return records.withColumn(
        "record_number", (F.monotonically_increasing_id() + 1).cast("int")
    )

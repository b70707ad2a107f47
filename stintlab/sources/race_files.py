"""Published datasets indexed so that one race can be read without listing or scanning all files.

Rows are sorted by race and written to files of bounded size. An index table stores the minimum
and maximum race id of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.session import publish

ROWS_PER_FILE = 500_000


def _index_name(name: str) -> str:
    return f"{name}_files"


def publish_by_race(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the table ``name`` and its file index to ``folder``, and read the table back."""
    sort_columns = [
        column for column in ("race_id", "list_order") if column in rows.columns
    ]
    published_df = publish(
        rows.orderBy(*sort_columns), folder, name, maxRecordsPerFile=ROWS_PER_FILE
    )
    index = published_df.groupBy("_metadata.file_name").agg(
        F.min("race_id").alias("first_race"), F.max("race_id").alias("last_race")
    )
    publish(index, folder, _index_name(name))
    return published_df


def read_race(
    spark: SparkSession, folder: str, name: str, race_id: int | None
) -> DataFrame:
    """Read one race from a published table, returning an empty DataFrame for an unknown race."""
    path = files.join(folder, name)
    index = spark.read.parquet(files.join(folder, _index_name(name)))
    target_id = F.lit(race_id).cast("long")
    matching_files = index.filter(
        target_id.between(index.first_race, index.last_race)
    ).collect()
    # If no file matches, read any file to get the schema; an empty table has only one file.
    paths = [
        files.join(path, entry.file_name) for entry in matching_files or index.take(1)
    ] or [path]
    return spark.read.parquet(*paths).filter(F.col("race_id") == target_id)
